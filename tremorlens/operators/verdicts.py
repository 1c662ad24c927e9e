"""What spike verdicts would have been had they been taken earlier, from loads up to then.

A late load adds hours or corrects them.  For each article and hour only the change
that a load brings is kept, and the changes of all articles are summed by load time.  The
views known of an hour at some time are then one running sum, read off at each quake's
waiting times, so neither loads nor quakes are multiplied with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.operators.align import windows_join
from tremorlens.operators.attention import phase_metrics, threshold_expr
from tremorlens.operators.series import SERIES_KEY

DAY_MICROS = 86_400_000_000
FINAL = (1 << 63) - 1


def load_changes(pulls: DataFrame) -> DataFrame:
    """``hour_ts, at, rows, known, views``: how a load at ``at`` (epoch microseconds) changes an hour's sums.

    The latest load of a series hour counts, of equal load times the most views, as in
    ``series_dedup``.  Rows without a load time count as loaded before all others.
    """
    at = F.coalesce(F.unix_micros("ingest_time"), F.lit(-FINAL))
    loads = pulls.groupBy(*SERIES_KEY, at.alias("at")).agg(F.max("views").alias("views"))
    order = Window.partitionBy(*SERIES_KEY).orderBy("at")
    known, views = F.col("views").isNotNull().cast("bigint"), F.coalesce("views", F.lit(0))
    change = lambda c: (c - F.coalesce(F.lag(c).over(order), F.lit(0)))
    changes = loads.select("hour_ts", "at", change(F.lit(1).cast("bigint")).alias("rows"), change(known).alias("known"), change(views).alias("views"))
    return changes.groupBy("hour_ts", "at").agg(*(F.sum(c).alias(c) for c in ("rows", "known", "views")))


def verdicts_by_wait(windows: DataFrame, pulls: DataFrame, days: int, k: float = 3.0) -> DataFrame:
    """``event_id, wait_days, spike_detected`` after 1 to ``days`` days; a NULL wait is the final verdict.

    ``pulls`` holds the rows that count.  Only verdicts with hours in both phases are listed.
    """
    changes = load_changes(pulls)
    waits = F.explode(F.sequence(F.lit(1), F.lit(days + 1))).alias("wait")
    asked = windows_join(windows, changes.select("hour_ts").distinct()).select("event_id", "event_time", "hour_ts", "hours_from_event", waits)
    until = F.when(F.col("wait") <= days, F.unix_micros("event_time") + F.col("wait") * F.lit(DAY_MICROS)).otherwise(F.lit(FINAL))
    asked = asked.select("event_id", "hour_ts", "hours_from_event", "wait", until.alias("at"))
    # Rows with equal times are summed together, so a load at the very end of a wait still counts.
    so_far = Window.partitionBy("hour_ts").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(changes, allowMissingColumns=True)
    seen = both.select("event_id", "hour_ts", "hours_from_event", "wait", *(F.sum(c).over(so_far).alias(c) for c in ("rows", "known", "views")))
    hourly = seen.filter("event_id is not null and rows > 0").withColumn("total_views", F.when(F.col("known") > 0, F.col("views")))
    stats = phase_metrics(hourly, ["event_id", "wait"], k)
    threshold = threshold_expr(F.col("baseline_avg_views_per_hour"), F.col("baseline_stddev_views_per_hour"), k)
    return stats.select("event_id", F.when(F.col("wait") <= days, F.col("wait")).cast("bigint").alias("wait_days"), (F.col("peak_hourly_views") >= threshold).alias("spike_detected"))


def verdict_delay(verdicts: DataFrame, days: int) -> DataFrame:
    """Per whole day of waiting: how many final verdicts were undecided, confirmed, false alarms or missed."""
    final = verdicts.filter("wait_days is null and spike_detected is not null").select("event_id", F.col("spike_detected").alias("final"))
    early = verdicts.filter("wait_days is not null").select("event_id", "wait_days", F.col("spike_detected").alias("early"))
    each_day = final.select("event_id", "final", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(days).cast("bigint"))).alias("wait_days"))
    early_right = F.col("early") == F.col("final")
    counts = each_day.join(early, ["event_id", "wait_days"], "left").groupBy("wait_days").agg(
        F.count(F.lit(1)).alias("quakes"),
        F.count_if(F.col("early").isNull()).alias("undecided"),
        F.count_if(early_right).alias("confirmed"),
        F.count_if(~early_right & F.col("early")).alias("false_alarms"),
        F.count_if(~early_right & F.col("final")).alias("missed"),
    )
    # Without any final verdict the days are listed all the same.
    every = verdicts.sparkSession.range(1, days + 1).select(F.col("id").alias("wait_days"))
    return every.join(counts, "wait_days", "left").fillna(0)
