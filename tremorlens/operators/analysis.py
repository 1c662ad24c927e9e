"""Analyses over the mart and the hourly series: rates, correlations, fits, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.session import cut_lineage

# Tasks over which the windows that start on one day are spread.
DAY_PARTS = 64


def spike_rate_by_band(mart: DataFrame) -> DataFrame:
    """Share of quakes with a spike per whole-magnitude band (NULL magnitude: NULL band)."""
    banded = mart.withColumn("band", F.floor("magnitude").cast("bigint"))
    out = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("spike_detected")).alias("spikes"),
        F.count_if(F.col("spike_detected").isNull()).alias("unknown"),
        F.count_if(F.col("data_completeness_flag")).alias("complete"),
        F.avg("peak_to_baseline_ratio").alias("mean_peak_ratio"),
    )
    known = F.col("events") - F.col("unknown")
    return out.select(
        "band",
        "events",
        "spikes",
        "unknown",
        "complete",
        F.when(known != 0, F.col("spikes") / known).alias("spike_rate"),
        "mean_peak_ratio",
    )


def _log_ratio_rows(mart: DataFrame) -> DataFrame:
    usable = mart.filter(F.col("magnitude").isNotNull() & (F.col("peak_to_baseline_ratio") > 0))
    return usable.select(F.col("magnitude").alias("x"), F.log(F.col("peak_to_baseline_ratio")).alias("y"))


def magnitude_log_ratio_correlation(mart: DataFrame) -> DataFrame:
    """Pearson correlation of magnitude and log peak ratio; NULL when n < 2 or a side is constant."""
    rows = _log_ratio_rows(mart)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("n", F.when(ok, F.col("_r")).alias("correlation"))


def log_ratio_fit(mart: DataFrame) -> DataFrame:
    """Least-squares line of log peak ratio on magnitude: slope, intercept, R^2."""
    rows = _log_ratio_rows(mart)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        "n",
        F.when(fit, F.col("_slope")).alias("slope"),
        F.when(fit, F.col("_icpt")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_r") * F.col("_r")).alias("r_squared"),
    )


def lagged_correlation(event_hours: DataFrame, views_by_hour: DataFrame, spine: DataFrame, max_lag: int = 72) -> DataFrame:
    """Pearson correlation of x(h) and y(h + L) for L = 0..max_lag over the hour spine.

    ``spine`` has one row per hour ``h``; ``event_hours`` has (h, x) and
    ``views_by_hour`` (h, y); hours absent from either count as 0.  Each
    spine hour is paired with the 73 later hours by an equi-join on the
    shifted hour, so the work is (hours x lags), never all pairs.
    """
    series = (
        spine.join(event_hours, "h", "left")
        .join(views_by_hour, "h", "left")
        .select("h", F.coalesce("x", F.lit(0)).cast("double").alias("x"), F.coalesce("y", F.lit(0)).cast("double").alias("y"))
    )
    lags = F.sequence(F.lit(0), F.lit(max_lag))
    shifted = series.select(
        F.explode(lags).alias("lag_hours"), "h", "x"
    ).withColumn("h2", F.timestamp_add("HOUR", F.col("lag_hours"), F.col("h")))
    later = series.select(F.col("h").alias("h2"), F.col("y"))
    pairs = shifted.join(later, "h2", "inner")
    agg = pairs.groupBy("lag_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    all_lags = series.sparkSession.range(0, max_lag + 1).select(F.col("id").cast("int").alias("lag_hours"))
    ok = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return all_lags.join(agg, "lag_hours", "left").select(
        F.col("lag_hours").cast("int"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.when(ok, F.col("_r")).alias("correlation"),
    )


def hour_spine(hours: DataFrame, column: str = "hour_ts") -> DataFrame:
    """Every whole hour from the least to the greatest value of ``column``.

    Bounded by the time span of the data, not by its row count.
    """
    bounds = hours.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 HOUR"))).alias("h")
    )


def _merged(spans: DataFrame, *keys: str) -> DataFrame:
    """The closed spans (``start``, ``end``) of each key combination, overlapping ones made one."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("start") > ended, F.lit(True)).cast("int"))
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return opened.withColumn("number", number).groupBy(*keys, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def overlap_groups(windows: DataFrame) -> DataFrame:
    """Connected components of overlapping closed windows (touching ends link).

    Windows are merged within parts of a day, the few spans left of each part
    within the day, and those of all days at last.  A day with very many quakes
    is thus spread over tasks, and the last step sees disjoint spans only.  Every
    window then finds the one merged span that holds its start.
    """
    known = windows.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    w = cut_lineage(known.select("event_id", "window_start", "window_end", F.to_date("window_start").alias("day")))
    part = F.pmod(F.xxhash64("event_id"), F.lit(DAY_PARTS)).alias("part")
    spans = w.select("day", part, F.col("window_start").alias("start"), F.col("window_end").alias("end"))
    merged = cut_lineage(_merged(_merged(_merged(spans, "day", "part"), "day")))
    by_day = merged.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    placed = w.join(by_day, "day").where(F.col("window_start").between(F.col("start"), F.col("end")))
    groups = placed.groupBy("start", "end").agg(F.min("event_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.select("event_id", "start").join(groups, "start").select(
        "event_id", "group_id", "group_size", F.col("start").alias("group_start"), F.col("end").alias("group_end")
    )
