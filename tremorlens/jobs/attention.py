"""Jobs of the staged quake tables and the attention spike mart.

Chain: raw feed rows -> latest revision per quake -> 144-hour windows ->
alignment with hourly pageviews -> per-quake hourly attention -> baseline
and response statistics -> spike mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.jobs import common
from tremorlens.operators import attention as att
from tremorlens.operators.align import event_pageview_alignment as align_rows
from tremorlens.operators.align import restrict_to_windows
from tremorlens.operators.article_spikes import article_spikes
from tremorlens.operators.article_surges import article_surges, with_quakes
from tremorlens.operators.attribution import attributed_hours
from tremorlens.operators.events import event_windows
from tremorlens.operators.events import latest_revision as latest_rows
from tremorlens.operators.events import revision_history
from tremorlens.operators.places import local_articles, nearby_hours, split_by_scope
from tremorlens.operators.quality import declared_tests, report_failures
from tremorlens.operators.sequences import quake_sequences, sequence_windows
from tremorlens.operators.series import series_dedup
from tremorlens.operators.verdicts import verdict_delay, verdicts_by_wait
from tremorlens.plans.models import build_aligned_table, publish_checked
from tremorlens.session import cut_lineage
from tremorlens.sources.landed import read_table


def _hourly(spark: SparkSession, root: str, windows: DataFrame | None = None) -> DataFrame:
    series = att.hourly_series(common.pulls(spark, root, ["hour_ts", "views", "agent"]))
    return att.hourly_attention_from_series(windows if windows is not None else common.windows(spark, root), series)


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Newest whole raw row of every quake, before any renaming."""
    return latest_rows(common.raw_events(spark, root))


def events_latest_build(spark: SparkSession, root: str) -> DataFrame:
    """Staged latest-events table, written as a keyed table and checked."""
    store = common.table_store(spark, "events_latest")
    return publish_checked(store, common.latest(spark, root), "stage", "events_latest", ["event_id", "event_time"], ["event_id"])


def event_windows_build(spark: SparkSession, root: str) -> DataFrame:
    """Staged windows table (72 hours each side), keyed and checked."""
    store = common.table_store(spark, "event_windows")
    return publish_checked(
        store, common.windows(spark, root), "stage", "event_windows", ["event_id", "window_start", "window_end"], ["event_id"]
    )


def event_pageview_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every pageview row attached to every covering window, stored by day."""
    store = common.table_store(spark, "event_pageview_window")
    windows = common.windows(spark, root)
    stored = build_aligned_table(store, align_rows(windows, common.pulls(spark, root)), windows)
    report_failures(
        declared_tests({"event_pageview_window": stored}, {"event_pageview_window": ["event_id", "hour_ts"]}, {}),
        "event_pageview_window",
    )
    return stored


def event_hourly_attention(spark: SparkSession, root: str) -> DataFrame:
    """User pageviews summed per quake and hour inside the quake's window."""
    return _hourly(spark, root)


def phase_split(spark: SparkSession, root: str) -> DataFrame:
    return att.phase_split(_hourly(spark, root))


def baseline_stats(spark: SparkSession, root: str) -> DataFrame:
    return att.baseline_stats(_hourly(spark, root))


def response_stats(spark: SparkSession, root: str) -> DataFrame:
    return att.response_stats(_hourly(spark, root))


def spike_threshold(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    return att.spike_threshold(att.baseline_stats(_hourly(spark, root)), k)


def spike_area(spark: SparkSession, root: str) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.spike_area(hourly, att.baseline_stats(hourly))


def hours_above_threshold(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.hours_above_threshold(hourly, att.baseline_stats(hourly), k)


def peak_to_baseline_ratio(spark: SparkSession, root: str) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.peak_to_baseline_ratio(att.baseline_stats(hourly), att.response_stats(hourly))


def spike_detected(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.spike_detected(att.baseline_stats(hourly), att.response_stats(hourly), k)


def data_completeness(spark: SparkSession, root: str, min_hours: int = 48) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.data_completeness(att.baseline_stats(hourly), att.response_stats(hourly), min_hours)


def baseline_attach(spark: SparkSession, root: str) -> DataFrame:
    hourly = _hourly(spark, root)
    return att.baseline_attach(hourly, att.baseline_stats(hourly))


def spike_mart(spark: SparkSession, root: str, k: float = 3.0, min_hours: int = 48) -> DataFrame:
    """The spike mart computed in one plan, without writing it.

    One windows DataFrame feeds both the range join and the event columns,
    so the latest-revision aggregation is planned once and its exchange
    reused.
    """
    windows = common.windows(spark, root)
    return att.spike_mart(_hourly(spark, root, windows), att.windows_as_events(windows), k, min_hours)


MART_NOT_NULL = ["event_id", "event_time", "baseline_avg_views_per_hour", "spike_detected"]


def event_attention_spike(spark: SparkSession, root: str, k: float = 3.0, min_hours: int = 48) -> DataFrame:
    """Flagship: per quake, baseline and response attention with spike metrics.

    The mart is written as a keyed table and checked (not-null, unique
    event_id); the rows returned are the stored ones.
    """
    store = common.table_store(spark, "event_attention_spike")
    mart = spike_mart(spark, root, k, min_hours)
    return publish_checked(store, mart, "mart", "event_attention_spike", MART_NOT_NULL, ["event_id"])


def true_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Offset of each quake's largest response hour (earliest on ties)."""
    hourly = _hourly(spark, root)
    mart_events = att.baseline_stats(hourly).select("event_id").join(
        att.response_stats(hourly).select("event_id"), on="event_id", how="inner"
    )
    peaks = att.true_peak_hour(hourly)
    return mart_events.join(peaks, on="event_id", how="left").select(
        "event_id", "true_peak_hours_from_event", "peak_hourly_views"
    )


def _user_views(spark: SparkSession, root: str) -> DataFrame:
    """Pulled rows of user views.  Only 'all-access' rows count, as these include the desktop and mobile ones."""
    rows = att.agent_filter(common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent", "access", "ingest_time"]))
    return rows.filter(F.col("access") == "all-access")


def deduped_rows(spark: SparkSession, root: str, windows: DataFrame) -> DataFrame:
    """User views in some window, one row per article and hour.

    Rows are dropped by parts of the series key before the shuffle, which
    leaves whole series to the deduplication.
    """
    return series_dedup(restrict_to_windows(_user_views(spark, root), windows))


def deduped_attention_spike(spark: SparkSession, root: str, k: float = 3.0, min_hours: int = 48) -> DataFrame:
    """Spike mart over deduplicated series: each view counts once, however often it was pulled."""
    windows = common.windows(spark, root)
    series = att.hourly_series(deduped_rows(spark, root, windows))
    hourly = att.hourly_attention_from_series(windows, series)
    return att.spike_mart(hourly, att.windows_as_events(windows), k, min_hours)


def article_event_spike(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Spike metrics per (quake, project, article)."""
    windows = common.windows(spark, root)
    rows = att.agent_filter(common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent"]))
    rows = restrict_to_windows(rows, windows)
    per_article = rows.groupBy("project", "article", "hour_ts").agg(F.sum("views").alias("total_views"))
    return article_spikes(windows, per_article, k)


def agent_filter(spark: SparkSession, root: str, agent: str = "user") -> DataFrame:
    """Raw pageview rows of one agent (human traffic by default)."""
    return att.agent_filter(common.pulls(spark, root), agent)


def event_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads, distinct revisions, update span and magnitude range per quake."""
    return revision_history(common.raw_events(spark, root))


def quake_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per quake: delay from the event to its first load and from updates to their loads."""
    from tremorlens.operators.events import load_latency

    return load_latency(common.raw_events(spark, root))


def local_attention_spike(spark: SparkSession, root: str, radius_km: float = 100.0, k: float = 3.0) -> DataFrame:
    """Spike metrics per quake for articles about places near the epicentre, and for all others."""
    latest = common.latest(spark, root).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    windows = event_windows(latest)
    places = read_table(spark, root, "article_places", ["project", "article", "latitude", "longitude"])
    rows = deduped_rows(spark, root, windows)
    hourly = split_by_scope(windows, rows, nearby_hours(latest, windows, rows, places, radius_km))
    return att.scope_spikes(hourly, k)


def placebo_spike_rates(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """How often a spike follows quakes, and how often the same times moved by up to ``weeks`` weeks."""
    shifts = F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("shift_weeks")
    moved = common.latest(spark, root).select("*", shifts).withColumn("event_time", F.timestamp_add("HOUR", F.col("shift_weeks") * 168, F.col("event_time")))
    # Each moved quake is an event of its own, so all shifts share one pass over the pageviews.
    windows = event_windows(moved.withColumn("event_id", F.concat_ws(":", "shift_weeks", "event_id")))
    series = att.hourly_series(deduped_rows(spark, root, windows))
    mart = att.spike_mart(att.hourly_attention_from_series(windows, series), att.windows_as_events(windows))
    return att.spike_rates(mart.withColumn("shift_weeks", F.substring_index("event_id", ":", 1).cast("bigint")))


def quake_response_curve(spark: SparkSession, root: str) -> DataFrame:
    """Attention relative to the baseline, hour by hour around a quake, per magnitude band."""
    windows = common.windows(spark, root)
    hourly = att.hourly_attention_from_series(windows, att.hourly_series(deduped_rows(spark, root, windows)))
    return att.response_curve(hourly, att.spike_mart(hourly, att.windows_as_events(windows)))


def overlapping_quake_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Hourly views after each quake, divided among the quakes whose response phases share the hour."""
    windows = common.windows(spark, root)
    hourly = att.hourly_attention_from_series(windows, att.hourly_series(deduped_rows(spark, root, windows)))
    return attributed_hours(hourly, att.windows_as_events(windows))


def quake_sequence_spike(spark: SparkSession, root: str, radius_km: float = 100.0, hours: int = 72) -> DataFrame:
    """Spike metrics per earthquake sequence, so that a main shock is not part of its aftershocks' baselines."""
    sequences = cut_lineage(quake_sequences(common.latest(spark, root), radius_km, hours))
    windows = sequence_windows(sequences)
    hourly = att.hourly_attention_from_series(windows, att.hourly_series(deduped_rows(spark, root, windows)))
    mart = att.spike_mart(hourly, att.windows_as_events(windows)).withColumnRenamed("event_id", "sequence_id").drop("magnitude")
    return mart.join(sequences, "sequence_id").select(
        *sequences.columns,
        "baseline_avg_views_per_hour",
        "baseline_stddev_views_per_hour",
        "spike_threshold",
        "peak_hourly_views",
        "peak_to_baseline_ratio",
        "hours_above_threshold",
        "spike_area_above_baseline",
        "spike_detected",
        "baseline_hours_observed",
        "response_hours_observed",
    )


def spike_verdict_delay(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """How many spike verdicts were already right after each day of waiting for late loads."""
    windows = common.windows(spark, root)
    verdicts = cut_lineage(verdicts_by_wait(windows, restrict_to_windows(_user_views(spark, root), windows), days))
    return verdict_delay(verdicts, days)


def article_surge_attribution(spark: SparkSession, root: str, radius_km: float = 100.0) -> DataFrame:
    """Every surge in an article's own series, with the strongest quakes that could explain it."""
    series = series_dedup(_user_views(spark, root)).filter(F.col("views").isNotNull()).select("project", "article", "hour_ts", "views")
    latest = common.latest(spark, root)
    places = read_table(spark, root, "article_places", ["project", "article", "latitude", "longitude"])
    return with_quakes(cut_lineage(article_surges(series)), event_windows(latest), local_articles(latest, places, radius_km))
