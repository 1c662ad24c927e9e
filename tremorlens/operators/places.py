"""Which articles are about places near an epicentre, and their share of the attention.

Places and epicentres are points in space.  A grid of cubes as wide as the radius brings
near ones together: whatever lies within the radius is in the same or a neighbouring
cube, at the poles and across the 180th meridian too.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.times import hours_between
from tremorlens.operators.align import window_hour_buckets

EARTH_RADIUS_KM = 6371.0
# Series of articles near quakes are laid out in parts of so many hours, the length of a window.
PART_HOURS = 144


def distance_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def earth_cube(width: float) -> list[Column]:
    """Which cube of ``width`` km a row's latitude and longitude lie in, axis by axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(a * EARTH_RADIUS_KM / width) for a in axes]


def _located(df: DataFrame) -> DataFrame:
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _cubes_around(width: float) -> Column:
    """A row for each of the 27 cubes in or beside which a row's latitude and longitude lie."""
    own = earth_cube(width)
    return F.explode(F.array(*(F.array(*(a + F.lit(s) for a, s in zip(own, step))) for step in product((-1, 0, 1), repeat=3))))


def local_articles(events: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Distinct (event_id, project, article) with a place at most ``radius_km`` from the epicentre.

    Events and places that lack a coordinate are left out.
    """
    width = max(float(radius_km), 1.0)
    near = _located(events).select("event_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), _cubes_around(width).alias("_cube"))
    laid = _located(places).select("project", "article", "latitude", "longitude", F.array(*earth_cube(width)).alias("_cube"))
    close = distance_km("_lat", "_lon", "latitude", "longitude") <= float(radius_km)
    return near.join(laid, "_cube").filter(close).select("event_id", "project", "article").distinct()


def _sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), F.count("views").alias("known"), F.sum("views").alias("views")]


def _in_window() -> Column:
    return (F.col("hour_ts") >= F.col("window_start")) & (F.col("hour_ts") <= F.col("window_end"))


def tied_hours(windows: DataFrame, rows: DataFrame, local: DataFrame) -> DataFrame:
    """Rows and views per event and hour of the articles that ``local`` ties to the event."""
    keyed = rows.withColumn("_bucket", F.date_trunc("hour", "hour_ts"))
    tied = keyed.join(local.join(window_hour_buckets(windows), "event_id"), ["project", "article", "_bucket"]).filter(_in_window())
    return tied.groupBy("event_id", "hour_ts").agg(*_sums())


def nearby_hours(events: DataFrame, windows: DataFrame, rows: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """``tied_hours`` of the articles with a place at most ``radius_km`` from the epicentre.

    Where quakes and places crowd, their pairs grow with the square of the data.  So pairs are
    never shuffled: the series of an article go to each cube with quakes around its places, and all
    quakes of a cube meet them there, where the views are summed at once.
    """
    width = max(float(radius_km), 1.0)
    part = lambda t: F.floor(F.unix_seconds(t) / (PART_HOURS * 3600))
    quakes = _located(events).select("event_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.array(*earth_cube(width)).alias("_cube"))
    laid = _located(places).select("project", "article", F.struct("latitude", "longitude").alias("_at"), _cubes_around(width).alias("_cube"))
    laid = laid.join(quakes.select("_cube").distinct(), "_cube", "left_semi").groupBy("project", "article", "_cube").agg(F.collect_set("_at").alias("_places"))
    series = rows.groupBy("project", "article", part("hour_ts").alias("_part")).agg(F.collect_list(F.struct("hour_ts", "views")).alias("_hours"))
    bounds = windows.select("event_id", "window_start", "window_end", F.explode(F.sequence(part("window_start"), part("window_end"))).alias("_part"))
    # A broadcast join would leave the articles of one quake in many tasks, and their sums would be shuffled one by one.
    met = series.join(laid, ["project", "article"]).join(quakes.join(bounds, "event_id").hint("merge"), ["_cube", "_part"])
    near = met.filter(F.exists("_places", lambda p: distance_km(F.col("_lat"), F.col("_lon"), p["latitude"], p["longitude"]) <= float(radius_km)))
    return near.select("event_id", "window_start", "window_end", F.inline("_hours")).filter(_in_window()).groupBy("event_id", "hour_ts").agg(*_sums())


def scoped_hours(windows: DataFrame, rows: DataFrame, local: DataFrame) -> DataFrame:
    """Views per event, hour and scope: 'local' for the articles that ``local`` ties to the event, else 'global'."""
    return split_by_scope(windows, rows, tied_hours(windows, rows, local))


def split_by_scope(windows: DataFrame, rows: DataFrame, tied: DataFrame) -> DataFrame:
    """Views per event, hour and scope, given the sums of the local articles (``tied``).

    ``rows`` has one row per project, article and hour.  All articles together are summed per
    hour first, and what is not local is the difference.  A scope without rows in an hour
    has none here either.
    """
    keyed = rows.withColumn("_bucket", F.date_trunc("hour", "hour_ts"))
    every = keyed.groupBy("_bucket", "hour_ts").agg(*_sums()).join(window_hour_buckets(windows), "_bucket").filter(_in_window())
    offset = hours_between(F.col("event_time"), F.col("hour_ts")).alias("hours_from_event")
    every = every.select("event_id", "hour_ts", offset, "rows", "known", "views")
    tied = tied.select("event_id", "hour_ts", *(F.col(c).alias(f"local_{c}") for c in ("rows", "known", "views")))
    both = every.join(tied, ["event_id", "hour_ts"], "left").fillna(0, ["local_rows", "local_known"])

    def scope(name: str, n: Column, known: Column, views: Column) -> Column:
        return F.struct(F.lit(name).alias("scope"), n.alias("rows"), F.when(known > 0, views).alias("total_views"))

    others = F.col("views") - F.coalesce("local_views", F.lit(0))
    scopes = F.array(
        scope("local", F.col("local_rows"), F.col("local_known"), F.col("local_views")),
        scope("global", F.col("rows") - F.col("local_rows"), F.col("known") - F.col("local_known"), others),
    )
    out = both.select("event_id", "hour_ts", "hours_from_event", F.explode(scopes).alias("s"))
    return out.filter("s.rows > 0").select("event_id", "s.scope", "hour_ts", "hours_from_event", "s.total_views")
