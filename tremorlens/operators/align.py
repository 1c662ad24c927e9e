"""Range join of quake windows with hourly rows, bucketed by hour.

Spark has no native interval join: a plain ``between`` condition without an
equality key plans as a nested-loop join over every pair.  Each closed
window is instead expanded into the UTC hours it touches (145 or 146 for a
144-hour window), the rows are keyed by the hour they fall in, and the
exact ``between`` stays as a residual condition.  A row belongs to exactly
one hour bucket, so nothing is duplicated, and the join is an ordinary
equi-join that Catalyst can broadcast or shuffle.

Adaptive execution broadcasts whichever side turns out small and splits busy
hours over several tasks where neither is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.times import hours_between

ALIGNED_COLUMNS = [
    "event_id",
    "event_time",
    "hour_ts",
    "hours_from_event",
    "project",
    "article",
    "views",
    "agent",
    "access",
]


def window_hour_buckets(windows: DataFrame) -> DataFrame:
    """One row per (window, UTC hour it touches); NULL bounds give no rows."""
    lo = F.date_trunc("hour", F.col("window_start"))
    hi = F.date_trunc("hour", F.col("window_end"))
    return windows.filter(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull() & (F.col("window_start") <= F.col("window_end"))
    ).select(
        "event_id",
        "event_time",
        "window_start",
        "window_end",
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("_bucket"),
    )


def covered_hours(windows: DataFrame) -> DataFrame:
    """Distinct UTC hour buckets touched by any window (bounded by the time span)."""
    return window_hour_buckets(windows).select("_bucket").distinct()


def restrict_to_windows(rows: DataFrame, windows: DataFrame, time_col: str = "hour_ts") -> DataFrame:
    """Keep rows whose hour bucket some window touches, before any shuffle.

    A left-semi join on the hour bucket against the distinct covered hours
    drops rows no window can use, so
    later deduplication and aggregation shuffle only the useful part.  The
    exact window bounds are still applied by the range join afterwards.
    """
    keyed = rows.withColumn("_bucket", F.date_trunc("hour", F.col(time_col)))
    return keyed.join(covered_hours(windows), on="_bucket", how="left_semi").drop("_bucket")


def windows_join(windows: DataFrame, rows: DataFrame, time_col: str = "hour_ts") -> DataFrame:
    """Pairs of (window, row) with window_start <= row time <= window_end.

    Output keeps the row's columns and adds event_id, event_time and the
    signed whole-hour offset ``hours_from_event`` (truncated toward zero).
    """
    buckets = window_hour_buckets(windows)
    t = F.col(time_col)
    keyed = rows.filter(t.isNotNull()).withColumn("_bucket", F.date_trunc("hour", t))
    joined = keyed.join(buckets, on="_bucket", how="inner").filter((t >= F.col("window_start")) & (t <= F.col("window_end")))
    return joined.drop("_bucket", "window_start", "window_end").withColumn(
        "hours_from_event", hours_between(F.col("event_time"), t)
    )


def event_pageview_alignment(windows: DataFrame, pulls: DataFrame, counted: bool = False) -> DataFrame:
    """Every pageview row attached to every window covering its hour (all agents).

    If ``counted``, one row for each window and hour instead, with the number of such rows as ``copies``.
    """
    if counted:
        hours = pulls.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("copies"))
        return windows_join(windows, F.broadcast(hours)).select("event_id", "hour_ts", "copies")
    rows = pulls.select("hour_ts", "project", "article", "views", "agent", "access")
    return windows_join(windows, rows).select(*ALIGNED_COLUMNS)
