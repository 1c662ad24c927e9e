"""Surges in each article's own series, whether or not a quake explains them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.functions.times import hours_between
from tremorlens.operators.align import windows_join
from tremorlens.operators.attention import threshold_expr

TITLE = ["project", "article"]
HOUR_MICROS = 3_600_000_000


def article_surges(series: DataFrame, hours: int = 72, least: int = 48, k: float = 3.0) -> DataFrame:
    """One row per surge: its title, ``start_ts``, peak, hours above the threshold and area above the mean.

    ``series`` has one row per project, article and hour_ts with views that are not NULL.  An
    hour opens a surge if it is above the mean of the ``hours`` before it and at least ``k``
    deviations above, unless a surge of the same title opened up to ``hours`` before.
    """
    span = hours * HOUR_MICROS
    before = Window.partitionBy(*TITLE).orderBy(F.unix_micros("hour_ts")).rangeBetween(-span, -1)
    views = F.col("views")
    base = series.select(*TITLE, "hour_ts", "views", F.count(views).over(before).alias("n"), F.avg(views).over(before).alias("mean"), F.stddev_samp(views).over(before).alias("sd"))
    base = base.withColumn("threshold", threshold_expr(F.col("mean"), F.col("sd"), k))
    high = base.filter((F.col("n") >= least) & (views > F.col("mean")) & (views >= F.col("threshold")))
    # A title has at most one entry per hour here, and few hours are that high.
    found = high.groupBy(*TITLE).agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("hour_ts").alias("at"), "mean", "threshold"))).alias("high"))
    none = F.slice("high", 1, 0)
    opens = lambda kept, x: F.when((F.size(kept) == 0) | (x["at"] > F.element_at(kept, -1)["at"] + F.lit(span)), F.concat(kept, F.array(x))).otherwise(kept)
    surges = found.select(*TITLE, F.explode(F.aggregate("high", none, opens)).alias("s"))
    surges = surges.select(*TITLE, F.timestamp_micros("s.at").alias("start_ts"), "s.mean", "s.threshold")

    first = F.date_trunc("hour", "start_ts")
    buckets = surges.withColumn("_bucket", F.explode(F.sequence(first, F.timestamp_add("HOUR", F.lit(hours + 1), first), F.expr("INTERVAL 1 HOUR"))))
    rows = series.select(*TITLE, "hour_ts", "views", F.date_trunc("hour", "hour_ts").alias("_bucket")).join(buckets, [*TITLE, "_bucket"])
    since = F.unix_micros("hour_ts") - F.unix_micros("start_ts")
    return rows.filter(since.between(0, span)).groupBy(*TITLE, "start_ts").agg(
        F.max("views").alias("peak_hourly_views"),
        F.count_if(views >= F.col("threshold")).alias("hours_above_threshold"),
        F.sum(F.when(views > F.col("mean"), views - F.col("mean")).otherwise(0.0)).alias("spike_area_above_baseline"),
    )


def with_quakes(surges: DataFrame, windows: DataFrame, local: DataFrame) -> DataFrame:
    """``surges`` with the strongest quake before each start, of all quakes and of those ``local`` to the article.

    A quake can explain a surge that starts in its window, in the quake's hour or later.
    ``local`` has event_id, project and article.  Without such a quake the id is NULL.
    """
    strongest = F.max_by("event_id", F.struct("event_magnitude", "event_time", "event_id"))
    quakes = windows.select("event_id", "event_magnitude")
    starts = surges.select("start_ts").distinct()
    anywhere = windows_join(windows, starts, "start_ts").filter("hours_from_event >= 0").join(quakes, "event_id")
    anywhere = anywhere.groupBy("start_ts").agg(strongest.alias("strongest_quake_id"))
    # Titles meet their own local quakes only, so other quakes of the same days cost nothing.
    tied = local.join(windows, "event_id").join(surges.select(*TITLE, "start_ts"), TITLE)
    held = F.col("start_ts").between(F.col("window_start"), F.col("window_end")) & (hours_between(F.col("event_time"), F.col("start_ts")) >= 0)
    near = tied.filter(held).groupBy(*TITLE, "start_ts").agg(strongest.alias("local_quake_id"))
    return surges.join(anywhere, "start_ts", "left").join(near, [*TITLE, "start_ts"], "left").select(*surges.columns, "strongest_quake_id", "local_quake_id")
