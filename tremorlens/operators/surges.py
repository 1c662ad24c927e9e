"""How every title of some dump files responded to an event.

Dump files list every viewed page, so a title without a row in an hour had no views
then.  These zeros are not written out: the number of hours of each phase is known,
and the hours that a title lacks enter its mean, deviation, area and peak by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.operators.attention import threshold_expr

TITLE = ["project", "article"]


def title_surges(rows: DataFrame, hours: list[int], event_hour: int, k: float = 3.0) -> DataFrame:
    """Baseline and response of every (project, article), largest excess attention first.

    ``rows`` has project, article, hour_ts and views.  ``hours`` are the observed hours in
    epoch microseconds; those before ``event_hour`` are the baseline.  Without hours
    in both phases there are no rows.
    """
    before = sum(h < event_hour for h in hours)
    after = len(hours) - before
    if not before or not after:
        rows = rows.filter(F.lit(False))
    v, hour = F.col("v"), F.unix_micros("hour_ts")
    hourly = rows.groupBy(*TITLE, "hour_ts").agg(F.sum("views").alias("v")).withColumn("response", hour >= event_hour)
    title = Window.partitionBy(*TITLE)
    response = F.when(F.col("response"), v)
    hourly = hourly.withColumn("mean", F.coalesce(F.sum(F.when(~F.col("response"), v)).over(title), F.lit(0)) / F.lit(max(before, 1)))
    hourly = hourly.withColumn("seen_peak", F.max(response).over(title))
    # An absent hour can only hold the peak if no hour has more than zero views; only then are hours listed.
    dull = F.col("response") & (F.col("seen_peak") <= 0)
    mean = F.col("mean")
    stats = hourly.groupBy(*TITLE).agg(
        F.max("mean").alias("mean"),
        F.sum(F.when(~F.col("response"), (v - mean) * (v - mean)).otherwise(0.0)).alias("squares"),
        F.count_if(~F.col("response")).alias("baseline_rows"),
        F.count_if("response").alias("response_rows"),
        F.max("seen_peak").alias("seen_peak"),
        F.min(F.when(F.col("response") & (v == F.col("seen_peak")), hour)).alias("seen_peak_hour"),
        F.collect_set(F.when(dull, hour)).alias("dull_hours"),
        F.sum(F.when(F.col("response") & (v > mean), v - mean).otherwise(0.0)).alias("seen_area"),
    )
    absent = F.lit(after) - F.col("response_rows")
    deviation = F.when(F.lit(before > 1), F.sqrt((F.col("squares") + (F.lit(before) - F.col("baseline_rows")) * mean * mean) / max(before - 1, 1)))
    response_hours = F.array(*(F.lit(h).cast("bigint") for h in sorted(hours) if h >= event_hour)).cast("array<bigint>")
    first_absent = F.array_min(F.array_except(response_hours, "dull_hours"))
    peak_hour = (
        F.when((absent == 0) | (F.col("seen_peak") > 0), F.col("seen_peak_hour"))
        .when(F.col("seen_peak") == 0, F.least("seen_peak_hour", first_absent))
        .otherwise(first_absent)
    )
    peak = F.when(absent > 0, F.greatest("seen_peak", F.lit(0).cast("bigint"))).otherwise(F.col("seen_peak"))
    return stats.select(
        *TITLE,
        mean.alias("baseline_avg_views_per_hour"),
        deviation.alias("baseline_stddev_views_per_hour"),
        threshold_expr(mean, deviation, k).alias("spike_threshold"),
        peak.alias("peak_hourly_views"),
        F.timestamp_micros(peak_hour).alias("peak_hour"),
        (F.col("seen_area") + absent * F.greatest(-mean, F.lit(0.0))).alias("spike_area_above_baseline"),
    ).orderBy(F.desc("spike_area_above_baseline"))
