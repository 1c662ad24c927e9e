"""Model runs over the layered tables: full build, high-water run, affected refresh.

Tables (layer/name):
  stage/events_latest          keyed by event_id
  stage/event_windows          keyed by event_id
  stage/event_pageview_window  no key, partitioned by day of hour_ts, clustered by event_id
  mart/event_attention_spike   keyed by event_id

``full_build`` replaces every table.  ``high_water_run`` is the classic
cursor-based incremental strategy: each table filters its input on its own
stored maximum and then upserts (or appends, for the aligned table).  It
misses revisions of older quakes and re-appends the newest stored hour, by
design.  ``affected_refresh`` instead recomputes every quake touched by new
loads and replaces all of its rows, so the result always equals a full build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.operators import attention as att
from tremorlens.operators.align import ALIGNED_COLUMNS, event_pageview_alignment, window_hour_buckets
from tremorlens.operators.events import RAW_EVENT_COLUMNS, conform_latest, event_windows, events_latest, latest_revision
from tremorlens.operators.quality import declared_tests, report_failures
from tremorlens.operators.series import high_water_filter
from tremorlens.session import cut_lineage
from tremorlens.functions.times import timestamp_from_micros, utc_timestamp
from tremorlens.sources.store import DayPartitionedTable, TableStore, keyed_upsert, max_timestamp

LATEST = ("stage", "events_latest")
WINDOWS = ("stage", "event_windows")
ALIGNED = ("stage", "event_pageview_window")
MART = ("mart", "event_attention_spike")

# The declared column tests of the staged and mart tables.
STAGED_NOT_NULL = {
    "events_latest": ["event_id", "event_time"],
    "event_windows": ["event_id", "window_start", "window_end"],
    "event_pageview_window": ["event_id", "hour_ts"],
    "event_attention_spike": ["event_id", "event_time", "baseline_avg_views_per_hour", "spike_detected"],
}
STAGED_UNIQUE = {
    "events_latest": ["event_id"],
    "event_windows": ["event_id"],
    "event_attention_spike": ["event_id"],
}
# The declared column tests of the two raw source tables.
RAW_NOT_NULL = {
    "quake_events_raw": ["event_id", "event_time", "ingest_time"],
    "pageview_pulls": ["project", "article", "hour_ts", "ingest_time"],
}


def publish_checked(store: TableStore, df: DataFrame, layer: str, name: str, not_null: list[str], unique: list[str]) -> DataFrame:
    """Write ``df`` as the next snapshot of a keyed table, run its tests, return it."""
    stored = store.write_snapshot(df, layer, name)
    tests = declared_tests({name: stored}, {name: not_null}, {name: unique} if unique else {})
    report_failures(tests, f"{layer}.{name}")
    return stored


ALIGNED_SCHEMA = (
    "event_id string, event_time timestamp, hour_ts timestamp, hours_from_event bigint, "
    "project string, article string, views bigint, agent string, access string"
)


def aligned_table(store: TableStore) -> DayPartitionedTable:
    """The stored aligned rows: day partitions of hour_ts, replaced day by day."""
    return DayPartitionedTable(store.spark, store.path(*ALIGNED))


def window_days(windows: DataFrame) -> list[str]:
    """UTC days the windows touch.

    Computed from the windows alone (bounded by the time span), never from
    the pageview rows.
    """
    days = window_hour_buckets(windows).select(F.date_format("_bucket", "yyyy-MM-dd").alias("d")).distinct()
    return sorted(r.d for r in days.collect())


def build_aligned_table(store: TableStore, aligned: DataFrame, windows: DataFrame) -> DataFrame:
    """Write aligned rows partitioned by UTC day of hour_ts, sorted by event_id.

    Every day the windows touch, and every day already stored, is replaced.
    """
    table = aligned_table(store)
    days = sorted(set(window_days(windows)) | set(table.day_folders()))
    table.replace_days(aligned.select(*ALIGNED_COLUMNS), days, sort_within=["event_id"])
    return read_aligned(store)


def read_aligned(store: TableStore) -> DataFrame | None:
    table = aligned_table(store)
    if not table.exists():
        return None
    return table.read(ALIGNED_SCHEMA).select(*ALIGNED_COLUMNS)


@dataclass
class ModelTables:
    latest: DataFrame
    windows: DataFrame
    aligned: DataFrame
    mart: DataFrame


def full_build(store: TableStore, raw_events: DataFrame, pulls: DataFrame, k: float = 3.0, min_hours: int = 48) -> ModelTables:
    """Rebuild every staged and mart table from the raw tables, in dependency order.

    The mart is computed from an hourly pre-aggregate of the pageviews (the
    same numbers as reading the aligned table, far fewer rows to join).
    """
    latest = store.write_snapshot(events_latest(raw_events), *LATEST)
    windows = store.write_snapshot(event_windows(latest), *WINDOWS)
    aligned = build_aligned_table(store, event_pageview_alignment(windows, pulls), windows)
    hourly = att.hourly_attention_from_series(windows, att.hourly_series(pulls.select("hour_ts", "views", "agent")))
    mart = store.write_snapshot(att.spike_mart(hourly, att.windows_as_events(windows), k, min_hours), *MART)
    return ModelTables(latest, windows, aligned, mart)


def run_declared_tests(
    tables: ModelTables, raw_events: DataFrame | None = None, pulls: DataFrame | None = None, copies: dict[str, str] | None = None
) -> DataFrame:
    frames = {
        "events_latest": tables.latest,
        "event_windows": tables.windows,
        "event_pageview_window": tables.aligned,
        "event_attention_spike": tables.mart,
    }
    not_null = dict(STAGED_NOT_NULL)
    if raw_events is not None and pulls is not None:
        frames = {"quake_events_raw": raw_events, "pageview_pulls": pulls, **frames}
        not_null = {**RAW_NOT_NULL, **not_null}
    return declared_tests(frames, not_null, STAGED_UNIQUE, copies)


# High-water incremental run ----------------------------------------------------


def incremental_latest(store: TableStore, raw_events: DataFrame) -> DataFrame:
    """Rank only revisions updated at or after the stored maximum, then upsert."""
    target = store.read(*LATEST)
    mark = max_timestamp(target, "last_updated_time")
    if target is None or mark is None:
        return store.write_snapshot(events_latest(raw_events), *LATEST)
    delta = events_latest(raw_events.filter(F.col("updated_time") >= timestamp_from_micros(mark)))
    return store.write_snapshot(keyed_upsert(target, delta, ["event_id"]), *LATEST)


def incremental_windows(store: TableStore, latest: DataFrame, pre_hours: int = 72, post_hours: int = 72) -> DataFrame:
    """Upsert windows of latest events at or after the newest stored event time."""
    target = store.read(*WINDOWS)
    mark = max_timestamp(target, "event_time")
    if target is None or mark is None:
        return store.write_snapshot(event_windows(latest, pre_hours, post_hours), *WINDOWS)
    delta = event_windows(latest.filter(F.col("event_time") >= timestamp_from_micros(mark)), pre_hours, post_hours)
    return store.write_snapshot(keyed_upsert(target, delta, ["event_id"]), *WINDOWS)


def incremental_interval_append(store: TableStore, windows: DataFrame, pulls: DataFrame) -> DataFrame:
    """Append joined rows at or after the newest stored hour, with no key."""
    target = read_aligned(store)
    mark = max_timestamp(target, "hour_ts")
    if target is None or mark is None:
        return build_aligned_table(store, event_pageview_alignment(windows, pulls), windows)
    new_rows = event_pageview_alignment(windows, high_water_filter(pulls, mark))
    aligned_table(store).append(new_rows.select(*ALIGNED_COLUMNS), sort_within=["event_id"])
    return read_aligned(store)


def incremental_spike_mart(store: TableStore, windows: DataFrame, aligned: DataFrame, k: float = 3.0, min_hours: int = 48) -> DataFrame:
    """Recompute events at or after the newest stored event time from the aligned table."""
    target = store.read(*MART)
    mark = max_timestamp(target, "event_time")
    events = att.windows_as_events(windows)
    if target is None or mark is None:
        hourly = att.hourly_attention_from_aligned(aligned)
        return store.write_snapshot(att.spike_mart(hourly, events, k, min_hours), *MART)
    chosen = events.filter(F.col("event_time") >= timestamp_from_micros(mark))
    hourly = att.hourly_attention_from_aligned(aligned.join(chosen.select("event_id"), on="event_id", how="left_semi"))
    delta = att.spike_mart(hourly, chosen, k, min_hours)
    return store.write_snapshot(keyed_upsert(target, delta, ["event_id"]), *MART)


def high_water_run(store: TableStore, raw_events: DataFrame, pulls: DataFrame, k: float = 3.0, min_hours: int = 48) -> ModelTables:
    """Second model run with each table's own high-water cursor."""
    latest = incremental_latest(store, raw_events)
    windows = incremental_windows(store, latest)
    aligned = incremental_interval_append(store, windows, pulls)
    mart = incremental_spike_mart(store, windows, aligned, k, min_hours)
    return ModelTables(latest, windows, aligned, mart)


# Affected-event refresh ------------------------------------------------------------


def newly_loaded(since) -> Column:
    """The condition that tells new rows: ``since`` itself, or a load time at or after it."""
    return since if isinstance(since, Column) else F.col("ingest_time") >= utc_timestamp(since)


def affected_events(raw_events: DataFrame, pulls: DataFrame, new_windows: DataFrame, since) -> DataFrame:
    """Event ids with a newly loaded revision or a window that covers a newly loaded hour.

    Newly loaded hours are reduced to distinct hours before the bucketed
    window join, so the check costs one pass over the new loads.
    """
    revised = raw_events.filter(newly_loaded(since)).select("event_id")
    new_hours = pulls.filter(newly_loaded(since)).select("hour_ts").distinct()
    buckets = window_hour_buckets(new_windows)
    covered = (
        new_hours.withColumn("_bucket", F.date_trunc("hour", "hour_ts"))
        .join(buckets, on="_bucket", how="inner")
        .filter((F.col("hour_ts") >= F.col("window_start")) & (F.col("hour_ts") <= F.col("window_end")))
        .select("event_id")
    )
    return revised.unionByName(covered).distinct()


def affected_refresh(
    store: TableStore, raw_events: DataFrame, pulls: DataFrame, since, k: float = 3.0, min_hours: int = 48
) -> ModelTables:
    """Replace every staged and mart row of events touched by new loads.

    New rows are those loaded at or after ``since``, or those that ``since`` selects
    if it is a condition on both raw tables.  Events that lost a phase lose
    their mart row.  A rerun with no new loads selects no event and changes
    nothing.  If a table is absent, as after a first build that was stopped,
    all are built in full.
    """
    old_latest, old_windows, old_mart = store.read(*LATEST), store.read(*WINDOWS), store.read(*MART)
    if old_latest is None or old_windows is None or old_mart is None or not aligned_table(store).exists():
        return full_build(store, raw_events, pulls, k, min_hours)
    ids_raw = raw_events.filter(newly_loaded(since)).select("event_id").distinct()
    revised_latest = conform_latest(latest_revision(raw_events.join(ids_raw, "event_id", "left_semi").select(*RAW_EVENT_COLUMNS)))
    latest = store.write_snapshot(keyed_upsert(old_latest, revised_latest, ["event_id"]), *LATEST)
    windows_all = event_windows(latest)
    affected = store.spark.createDataFrame([], "event_id string").unionByName(
        affected_events(raw_events, pulls, windows_all, since)
    )
    affected = cut_lineage(affected)
    new_windows = windows_all.join(affected, "event_id", "left_semi")
    stale_windows = old_windows.join(affected, "event_id", "left_semi")

    # Only the days an affected quake's old or new window touches change.
    table = aligned_table(store)
    days = sorted(set(window_days(new_windows)) | set(window_days(stale_windows)))
    kept = table.read(ALIGNED_SCHEMA, days).join(affected, "event_id", "left_anti")
    # The span of the affected windows, as literals that prune the pageview scan.
    first, last = new_windows.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end"))).first()
    near = pulls.filter(F.col("hour_ts").between(F.timestamp_micros(F.lit(first or 0)), F.timestamp_micros(F.lit(last or 0))))
    fresh = event_pageview_alignment(new_windows, near).select(*ALIGNED_COLUMNS)
    table.replace_days(kept.unionByName(fresh), days, sort_within=["event_id"])
    aligned = read_aligned(store)

    touched = table.read(ALIGNED_SCHEMA, days).join(affected, "event_id", "left_semi")
    hourly = att.hourly_attention_from_aligned(touched)
    recomputed = att.spike_mart(hourly, att.windows_as_events(new_windows), k, min_hours)
    mart = store.write_snapshot(old_mart.join(affected, "event_id", "left_anti").unionByName(recomputed), *MART)
    # Last, so a run that starts again after a stop still knows the old windows.
    windows = store.write_snapshot(keyed_upsert(old_windows, new_windows, ["event_id"]), *WINDOWS)
    return ModelTables(latest, windows, aligned, mart)


def loaded_before(df: DataFrame, cutoff) -> DataFrame:
    return df.filter(F.col("ingest_time") < utc_timestamp(cutoff))


def report_tests(tables: ModelTables, context: str, raw_events=None, pulls=None) -> DataFrame:
    return report_failures(run_declared_tests(tables, raw_events, pulls), context)
