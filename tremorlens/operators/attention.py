"""Per-quake attention: hourly sums, phases, baseline and response metrics.

``hourly`` below is one row per (event_id, hour_ts) with ``hours_from_event``
and ``total_views`` (NULL when every view of that hour is NULL).  Offsets
below zero are the baseline phase; zero and above are the response phase.
Hours without rows are absent, never zero-filled.

Aggregate before join: the join between windows and pageviews looks only at
``hour_ts``, so every user row of an hour counts toward every window that
covers the hour.  Summing the user rows per hour first therefore gives the
same per-event totals while shrinking the pageview side from one row per
pull item to one row per distinct hour before any window is expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.operators.align import windows_join

HOURLY_COLUMNS = ["event_id", "hour_ts", "hours_from_event", "total_views"]

MART_COLUMNS = [
    "event_id",
    "event_time",
    "magnitude",
    "depth_km",
    "baseline_avg_views_per_hour",
    "baseline_stddev_views_per_hour",
    "baseline_total_views",
    "post_event_total_views",
    "peak_hourly_views",
    "peak_hours_from_event",
    "peak_to_baseline_ratio",
    "spike_threshold",
    "hours_above_threshold",
    "spike_area_above_baseline",
    "spike_detected",
    "baseline_hours_observed",
    "response_hours_observed",
    "data_completeness_flag",
]


def _v() -> Column:
    return F.col("total_views")


def _offset() -> Column:
    return F.col("hours_from_event")


def _is_baseline() -> Column:
    return _offset() < 0


def _is_response() -> Column:
    return _offset() >= 0


def agent_filter(pulls: DataFrame, agent: str = "user") -> DataFrame:
    """Rows whose agent equals ``agent`` exactly; NULL agents are dropped."""
    return pulls.filter(F.col("agent") == F.lit(agent))


def hourly_series(pulls: DataFrame, agent: str = "user") -> DataFrame:
    """Sum of views per hour_ts over rows of one agent, repeats included."""
    return agent_filter(pulls, agent).groupBy("hour_ts").agg(F.sum("views").alias("total_views"))


def hourly_attention_from_series(windows: DataFrame, series: DataFrame) -> DataFrame:
    """(event_id, hour_ts, hours_from_event, total_views) from an hourly series.

    The series has one row per hour, however many pageviews there are, so it is
    broadcast.  The windows, with a row for each quake and hour, never are.
    """
    return windows_join(windows, F.broadcast(series)).select(*HOURLY_COLUMNS)


def hourly_attention_from_aligned(aligned: DataFrame, agent: str = "user") -> DataFrame:
    """(event_id, hour_ts, hours_from_event, total_views) from stored aligned rows."""
    return (
        aligned.filter(F.col("agent") == F.lit(agent))
        .groupBy("event_id", "hour_ts", "hours_from_event")
        .agg(F.sum("views").alias("total_views"))
        .select(*HOURLY_COLUMNS)
    )


def phase_split(hourly: DataFrame) -> DataFrame:
    """Label each event-hour 'baseline' (offset < 0) or 'response'."""
    return hourly.withColumn("phase", F.when(_is_baseline(), F.lit("baseline")).otherwise(F.lit("response")))


def baseline_stats(hourly: DataFrame) -> DataFrame:
    """Mean, sample deviation, total and observed hours of each baseline phase."""
    return (
        hourly.filter(_is_baseline())
        .groupBy("event_id")
        .agg(
            F.avg(_v()).alias("baseline_avg_views_per_hour"),
            F.stddev_samp(_v()).alias("baseline_stddev_views_per_hour"),
            F.sum(_v()).alias("baseline_total_views"),
            F.count(F.lit(1)).alias("baseline_hours_observed"),
        )
    )


def response_stats(hourly: DataFrame) -> DataFrame:
    """Total, peak, first offset and observed hours of each response phase.

    ``peak_hours_from_event`` is the smallest response offset, not the
    offset of the peak; see ``true_peak_hour`` for the latter.
    """
    return (
        hourly.filter(_is_response())
        .groupBy("event_id")
        .agg(
            F.sum(_v()).alias("post_event_total_views"),
            F.max(_v()).alias("peak_hourly_views"),
            F.min(_offset()).alias("peak_hours_from_event"),
            F.count(F.lit(1)).alias("response_hours_observed"),
        )
    )


def threshold_expr(mean, sd, k: float) -> Column:
    return mean + F.lit(float(k)) * sd


def spike_threshold(baseline: DataFrame, k: float = 3.0) -> DataFrame:
    """mean + k * sd per baseline row; NULL with a single baseline hour."""
    return baseline.select(
        "event_id",
        threshold_expr(F.col("baseline_avg_views_per_hour"), F.col("baseline_stddev_views_per_hour"), k).alias(
            "spike_threshold"
        ),
    )


def baseline_attach(hourly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each response hour with its event's baseline mean and deviation."""
    return hourly.filter(_is_response()).join(
        baseline.select("event_id", "baseline_avg_views_per_hour", "baseline_stddev_views_per_hour"),
        on="event_id",
        how="inner",
    ).select(
        "event_id",
        "hour_ts",
        "hours_from_event",
        "total_views",
        "baseline_avg_views_per_hour",
        "baseline_stddev_views_per_hour",
    )


def spike_area(hourly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Sum of (v - mean) over response hours with v above the baseline mean."""
    attached = baseline_attach(hourly, baseline)
    mean = F.col("baseline_avg_views_per_hour")
    excess = F.when(_v() > mean, _v() - mean).otherwise(F.lit(0.0))
    return attached.groupBy("event_id").agg(F.sum(excess).alias("spike_area_above_baseline"))


def hours_above_threshold(hourly: DataFrame, baseline: DataFrame, k: float = 3.0) -> DataFrame:
    """Response hours with v >= mean + k * sd; a NULL threshold counts none."""
    attached = baseline_attach(hourly, baseline)
    thr = threshold_expr(F.col("baseline_avg_views_per_hour"), F.col("baseline_stddev_views_per_hour"), k)
    return attached.groupBy("event_id").agg(
        F.max(thr).alias("spike_threshold"),
        F.count_if(_v() >= thr).alias("hours_above_threshold"),
    )


def peak_ratio_expr(peak, mean) -> Column:
    """peak / mean, NULL when the mean is 0 or either side is NULL."""
    return F.when(mean != 0, peak.cast("double") / mean)


def peak_to_baseline_ratio(baseline: DataFrame, response: DataFrame) -> DataFrame:
    both = baseline.join(response, on="event_id", how="inner")
    return both.select(
        "event_id",
        peak_ratio_expr(F.col("peak_hourly_views"), F.col("baseline_avg_views_per_hour")).alias("peak_to_baseline_ratio"),
    )


def spike_detected(baseline: DataFrame, response: DataFrame, k: float = 3.0) -> DataFrame:
    """peak >= threshold; NULL when either side is NULL."""
    both = baseline.join(response, on="event_id", how="inner")
    thr = threshold_expr(F.col("baseline_avg_views_per_hour"), F.col("baseline_stddev_views_per_hour"), k)
    return both.select("event_id", (F.col("peak_hourly_views") >= thr).alias("spike_detected"))


def data_completeness(baseline: DataFrame, response: DataFrame, min_hours: int = 48) -> DataFrame:
    """Flag events whose two phases both have at least ``min_hours`` observed hours."""
    both = baseline.join(response, on="event_id", how="inner")
    return both.select(
        "event_id",
        "baseline_hours_observed",
        "response_hours_observed",
        ((F.col("baseline_hours_observed") >= min_hours) & (F.col("response_hours_observed") >= min_hours)).alias(
            "data_completeness_flag"
        ),
    )


def true_peak_hour(hourly: DataFrame) -> DataFrame:
    """Offset and total of each event's largest response hour (earliest on ties).

    Chosen with ``max_by`` in one aggregation: largest total first, then the
    earliest hour (the negated epoch breaks ties toward earlier hours).
    """
    ranked = hourly.filter(_is_response() & _v().isNotNull())
    order = F.struct(_v(), -F.unix_micros(F.col("hour_ts")))
    best = ranked.groupBy("event_id").agg(F.max_by(F.struct(_offset(), _v()), order).alias("_b"))
    return best.select(
        "event_id",
        F.col("_b.hours_from_event").alias("true_peak_hours_from_event"),
        F.col("_b.total_views").alias("peak_hourly_views"),
    )


def phase_metrics(hourly: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    """Baseline and response statistics per group of ``keys``, both phases required.

    One shuffle on the keys: the baseline mean and deviation are attached to
    every hour of the group with a window over that same partitioning, and a
    single conditional aggregation then produces all phase statistics, the
    area above the mean and the hours above the threshold.
    """
    by_group = Window.partitionBy(*keys)
    with_base = hourly.withColumn("_mean", F.avg(F.when(_is_baseline(), _v())).over(by_group)).withColumn(
        "_sd", F.stddev_samp(F.when(_is_baseline(), _v())).over(by_group)
    )
    mean = F.col("_mean")
    thr = threshold_expr(mean, F.col("_sd"), k)
    return (
        with_base.groupBy(*keys)
        .agg(
            F.max("_mean").alias("baseline_avg_views_per_hour"),
            F.max("_sd").alias("baseline_stddev_views_per_hour"),
            F.sum(F.when(_is_baseline(), _v())).alias("baseline_total_views"),
            F.count_if(_is_baseline()).alias("baseline_hours_observed"),
            F.sum(F.when(_is_response(), _v())).alias("post_event_total_views"),
            F.max(F.when(_is_response(), _v())).alias("peak_hourly_views"),
            F.min(F.when(_is_response(), _offset())).alias("peak_hours_from_event"),
            F.count_if(_is_response()).alias("response_hours_observed"),
            F.sum(F.when(_is_response() & (_v() > mean), _v() - mean).otherwise(F.lit(0.0))).alias("spike_area_above_baseline"),
            F.count_if(_is_response() & (_v() >= thr)).alias("hours_above_threshold"),
        )
        .filter((F.col("baseline_hours_observed") > 0) & (F.col("response_hours_observed") > 0))
    )


def spike_mart(hourly: DataFrame, events: DataFrame, k: float = 3.0, min_hours: int = 48) -> DataFrame:
    """One row per event with both phases: the full set of spike metrics.

    ``events`` holds event_id, event_time, magnitude and depth_km, one row
    per event.
    """
    stats = phase_metrics(hourly, ["event_id"], k)
    mean_c = F.col("baseline_avg_views_per_hour")
    sd_c = F.col("baseline_stddev_views_per_hour")
    peak = F.col("peak_hourly_views")
    thr_c = threshold_expr(mean_c, sd_c, k)
    return stats.join(events.select("event_id", "event_time", "magnitude", "depth_km"), on="event_id", how="inner").select(
        "event_id",
        "event_time",
        "magnitude",
        "depth_km",
        "baseline_avg_views_per_hour",
        "baseline_stddev_views_per_hour",
        "baseline_total_views",
        "post_event_total_views",
        "peak_hourly_views",
        "peak_hours_from_event",
        peak_ratio_expr(peak, mean_c).alias("peak_to_baseline_ratio"),
        thr_c.alias("spike_threshold"),
        "hours_above_threshold",
        "spike_area_above_baseline",
        (peak >= thr_c).alias("spike_detected"),
        "baseline_hours_observed",
        "response_hours_observed",
        ((F.col("baseline_hours_observed") >= min_hours) & (F.col("response_hours_observed") >= min_hours)).alias(
            "data_completeness_flag"
        ),
    )


def scope_spikes(hourly: DataFrame, k: float = 3.0) -> DataFrame:
    """Spike metrics per (event_id, scope) from hours that have a scope; both phases required."""
    stats = phase_metrics(hourly, ["event_id", "scope"], k)
    mean, peak = F.col("baseline_avg_views_per_hour"), F.col("peak_hourly_views")
    thr = threshold_expr(mean, F.col("baseline_stddev_views_per_hour"), k)
    return stats.select(
        "event_id",
        "scope",
        "baseline_avg_views_per_hour",
        "baseline_stddev_views_per_hour",
        "post_event_total_views",
        "peak_hourly_views",
        peak_ratio_expr(peak, mean).alias("peak_to_baseline_ratio"),
        thr.alias("spike_threshold"),
        (peak >= thr).alias("spike_detected"),
        "baseline_hours_observed",
        "response_hours_observed",
    )


def spike_rates(mart: DataFrame) -> DataFrame:
    """Quakes, spikes and mean peak ratio per ``shift_weeks`` and whole-magnitude band."""
    rates = mart.groupBy("shift_weeks", F.floor("magnitude").alias("band")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("spike_detected").alias("spikes"),
        F.count_if(F.col("spike_detected").isNull()).alias("unknown"),
        F.avg("peak_to_baseline_ratio").alias("mean_peak_ratio"),
    )
    known = F.nullif(F.col("events") - F.col("unknown"), F.lit(0))
    return rates.select("shift_weeks", "band", "events", "spikes", "unknown", (F.col("spikes") / known).alias("spike_rate"), "mean_peak_ratio")


def response_curve(hourly: DataFrame, mart: DataFrame) -> DataFrame:
    """Mean and exact median of views over baseline per magnitude band and offset.

    Only quakes with complete data and a baseline above zero count.  The median comes
    from ranks in a sorted window, which spills to disk instead of holding a band's values.
    """
    usable = mart.filter(F.col("data_completeness_flag") & (F.col("baseline_avg_views_per_hour") > 0))
    usable = usable.select("event_id", F.floor("magnitude").alias("band"), "baseline_avg_views_per_hour")
    keys = ["band", "hours_from_event"]
    ratios = hourly.filter(_v().isNotNull()).join(usable, "event_id").withColumn("ratio", _v() / F.col("baseline_avg_views_per_hour"))
    group = Window.partitionBy(*keys)
    ranked = ratios.withColumn("_rank", F.row_number().over(group.orderBy("ratio"))).withColumn("_n", F.count(F.lit(1)).over(group))
    middle = F.abs(2 * F.col("_rank") - F.col("_n") - 1) <= 1
    # A quake has at most two hours with the same offset, the second of them counted here.
    again = F.lag("event_id").over(group.orderBy("event_id")) == F.col("event_id")
    return ranked.withColumn("_again", F.coalesce(again, F.lit(False))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(~F.col("_again")).alias("quakes"),
        F.avg("ratio").alias("mean_ratio"),
        F.avg(F.when(middle, F.col("ratio"))).alias("median_ratio"),
    )


def windows_as_events(windows: DataFrame) -> DataFrame:
    """Mart event columns taken from the windows table."""
    return windows.select(
        "event_id",
        "event_time",
        F.col("event_magnitude").alias("magnitude"),
        F.col("event_depth_km").alias("depth_km"),
    )
