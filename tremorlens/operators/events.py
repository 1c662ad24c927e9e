"""Quake events: latest revision per event, conformed columns, analysis windows.

The raw feed table is append-only: one row per event revision per feed
load.  ``latest_revision`` keeps the newest whole row of every event with a
single aggregation (``max`` over an ordering struct).  Unlike a
``row_number`` window, the aggregation is combined map-side before the
shuffle, so an event with millions of revisions (a main shock) costs one
partial row per input partition instead of one giant sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "updated_time",
    "ingest_time",
    "latitude",
    "longitude",
    "depth_km",
    "magnitude",
    "magnitude_type",
    "place_description",
    "status",
    "raw_payload",
]

LATEST_EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "latitude",
    "longitude",
    "depth_km",
    "magnitude",
    "magnitude_type",
    "place_description",
    "status",
    "last_updated_time",
]

WINDOW_COLUMNS = [
    "event_id",
    "event_time",
    "window_start",
    "window_end",
    "window_hours",
    "event_magnitude",
    "event_depth_km",
]

# Revision order: newest update first (NULL below every time), then newest
# load, then the greatest payload text in code-point order.
REVISION_ORDER = ("updated_time", "ingest_time", "raw_payload")


def latest_revision(raw: DataFrame, key: str = "event_id", order=REVISION_ORDER) -> DataFrame:
    """The newest whole row of every ``key``, all columns unchanged.

    ``max`` of a struct compares field by field with NULL lowest, which is
    exactly the revision order.  Rows equal in every ordering field are
    copies, so the winner is well defined and independent of row order.
    """
    columns = raw.columns
    rest = [c for c in columns if c != key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return raw.groupBy(key).agg(winner).select(key, *[F.col(f"_w.{c}").alias(c) for c in columns if c != key])


def conform_latest(latest_raw: DataFrame) -> DataFrame:
    """Staged latest-events columns: payload and load time dropped, update time renamed."""
    return latest_raw.select(
        *[c for c in LATEST_EVENT_COLUMNS if c != "last_updated_time"],
        F.col("updated_time").alias("last_updated_time"),
    )


def events_latest(raw: DataFrame) -> DataFrame:
    """Staged latest-events table: one row per event_id from the raw feed rows."""
    return conform_latest(latest_revision(raw.select(*RAW_EVENT_COLUMNS)))


def event_windows(latest: DataFrame, pre_hours: int = 72, post_hours: int = 72) -> DataFrame:
    """Closed analysis window around each event, exact to the microsecond.

    NULL event times give NULL bounds (and later match no pageview hour).
    """
    t = F.col("event_time")
    return latest.select(
        "event_id",
        "event_time",
        F.timestamp_add("HOUR", F.lit(-pre_hours), t).alias("window_start"),
        F.timestamp_add("HOUR", F.lit(post_hours), t).alias("window_end"),
        F.lit(pre_hours + post_hours).cast("bigint").alias("window_hours"),
        F.col("magnitude").alias("event_magnitude"),
        F.col("depth_km").alias("event_depth_km"),
    )


def revision_history(raw: DataFrame) -> DataFrame:
    """Per event: rows, distinct payloads, update and load spans, magnitude range."""
    return raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("raw_payload").alias("revisions"),
        F.min("updated_time").alias("first_updated_time"),
        F.max("updated_time").alias("last_updated_time"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.max("ingest_time").alias("last_ingest_time"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
    )


def _hours(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def load_latency(raw: DataFrame) -> DataFrame:
    """Per quake: how long after the event and after each update its rows were loaded.

    ``first_load_hours`` is the time from the latest known event time to the
    first load of any revision; ``max_update_to_load_hours`` is the longest
    delay between a revision's update time and a load of that revision.
    Long delays are revisions that cursor-based refreshes on the update time
    skip.  Hours are fractional.
    """
    latest_time = F.max_by(F.col("event_time"), F.struct(*[F.col(c) for c in REVISION_ORDER]))
    return raw.groupBy("event_id").agg(
        latest_time.alias("event_time"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.max("ingest_time").alias("last_ingest_time"),
        F.max(_hours(F.col("updated_time"), F.col("ingest_time"))).alias("max_update_to_load_hours"),
    ).select(
        "event_id",
        "event_time",
        "first_ingest_time",
        "last_ingest_time",
        _hours(F.col("event_time"), F.col("first_ingest_time")).alias("first_load_hours"),
        "max_update_to_load_hours",
    )
