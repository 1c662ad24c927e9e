"""Jobs over landed API responses, quake feed documents and the watchlist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.functions.text import title_path_segment
from tremorlens.jobs import common
from tremorlens.operators.events import RAW_EVENT_COLUMNS
from tremorlens.functions.times import hour_stamp
from tremorlens.operators.events import event_windows
from tremorlens.operators.places import local_articles
from tremorlens.operators.series import HOUR_MICROS, missing_runs, needed_runs
from tremorlens.sources import api, feed
from tremorlens.sources.landed import read_table


def _bodies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_bodies")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_feed_docs", ["doc_id", "fetched_at", "feed_url", "http_status", "body"])


def api_items_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per hourly item of every accepted API response."""
    return api.flatten_items(_bodies(spark, root))


def api_pageview_ingest(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Append flattened items to the raw pageviews table; quarantine rejected bodies."""
    bodies = _bodies(spark, root)
    store = common.table_store(spark, "api_pageview_ingest", tables)
    store.append(api.rejected(bodies), "raw", "api_quarantine")
    store.append(api.flatten_items(bodies).select(*api.FLAT_COLUMNS), "raw", "pageview_pulls")
    return store.read_appended("raw", "pageview_pulls").select(*api.FLAT_COLUMNS)


def api_pull_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed response: whether it was accepted and which requested hours it lacks."""
    return api.pull_coverage(_bodies(spark, root))


def api_request_plan(spark: SparkSession, root: str, now: dt.datetime | None = None, base_url: str = api.DEFAULT_API_BASE) -> DataFrame:
    """One hourly request per watched title for a run at ``now``, two hours behind."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return api.request_plan(read_table(spark, root, "watchlist", ["project", "article"]), now, base_url)


def title_url_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct title of the pulls and the watchlist, percent-encoded as a path segment."""
    titles = common.pulls(spark, root, ["article"]).unionByName(read_table(spark, root, "watchlist", ["article"])).distinct()
    return titles.select("article", title_path_segment(F.col("article")).alias("encoded"))


def geojson_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per feature of every accepted feed document, with its position."""
    return feed.flatten_features(_docs(spark, root))


def quake_feed_ingest(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Append flattened features to the raw quake events table; quarantine rejected documents."""
    docs = _docs(spark, root)
    store = common.table_store(spark, "quake_feed_ingest", tables)
    store.append(feed.rejected(docs), "raw", "quake_feed_quarantine")
    store.append(feed.flatten_features(docs).select(*RAW_EVENT_COLUMNS), "raw", "quake_events_raw")
    return store.read_appended("raw", "quake_events_raw").select(*RAW_EVENT_COLUMNS)


def duplicate_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """API requests fetched more than once under different request ids."""
    return api.repeated_requests(_bodies(spark, root))


REFILL_API_BASE = "https://api.example.org/pageviews"


def gap_refill_plan(spark: SparkSession, root: str, base_url: str = REFILL_API_BASE) -> DataFrame:
    """One request per run of hours that a watched title's series lacks within the span of all pulls."""
    rows = common.pulls(spark, root, ["project", "article", "hour_ts", "agent", "access"])
    covered = rows.filter((F.col("agent") == "user") & (F.col("access") == "all-access"))
    hour = F.unix_micros(F.date_trunc("hour", "hour_ts"))
    first, last = covered.agg(F.min(hour), F.max(hour)).first()
    titles = read_table(spark, root, "watchlist", ["project", "article"])
    if first is None:
        first, last, titles = 0, 0, titles.filter(F.lit(False))
    runs = missing_runs(covered, titles, first, last)
    start, end = hour_stamp(F.col("start")), hour_stamp(F.col("end"))
    url = api.request_url(base_url, start, end).alias("url")
    return runs.select("project", "article", start.alias("start_stamp"), end.alias("end_stamp"), F.col("missing_hours").cast("bigint").alias("missing_hours"), url)


def quake_article_pull_plan(
    spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2024, 7, 1), radius_km: float = 100.0, base_url: str = REFILL_API_BASE, lag_hours: int = 2
) -> DataFrame:
    """The requests that complete the series of every article about a place near a quake, around that quake."""
    latest = common.latest(spark, root)
    places = read_table(spark, root, "article_places", ["project", "article", "latitude", "longitude"])
    wanted = local_articles(latest, places, radius_km).join(event_windows(latest), "event_id")
    rows = common.pulls(spark, root, ["project", "article", "hour_ts", "agent", "access"])
    covered = rows.filter((F.col("agent") == "user") & (F.col("access") == "all-access"))
    now = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    last = int(now.timestamp()) * 1_000_000 - lag_hours * HOUR_MICROS
    runs = needed_runs(wanted, covered, last)
    start, end = hour_stamp(F.col("start")), hour_stamp(F.col("end"))
    return runs.select("project", "article", start.alias("start_stamp"), end.alias("end_stamp"), "hours", "quakes", api.request_url(base_url, start, end).alias("url"))
