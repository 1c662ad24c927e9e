"""Data-quality jobs over the raw source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.functions.times import iso_utc_text
from tremorlens.jobs import common
from tremorlens.operators import quality
from tremorlens.operators.series import SERIES_KEY


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of the two raw source tables."""
    return quality.null_counts(common.pulls(spark, root), "pageview_pulls").unionByName(
        quality.null_counts(common.raw_events(spark, root), "quake_events_raw")
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Series keys found on more than one raw pageview row."""
    return quality.repeated_keys(common.pulls(spark, root, SERIES_KEY), SERIES_KEY)


def value_range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows with physically impossible values, one row per check."""
    pulls = common.pulls(spark, root, ["hour_ts", "views", "ingest_time"])
    events = common.raw_events(spark, root)
    hour = F.col("hour_ts")
    pull_checks = [
        ("negative_views", F.col("views") < 0),
        ("hour_not_aligned", hour != F.date_trunc("hour", hour)),
        ("load_before_hour", F.col("ingest_time") < hour),
    ]
    event_checks = [
        ("latitude_out_of_range", ~F.col("latitude").between(-90.0, 90.0)),
        ("longitude_out_of_range", ~F.col("longitude").between(-180.0, 180.0)),
        ("update_before_event", F.col("updated_time") < F.col("event_time")),
    ]
    return quality.range_failures(pulls, "pageview_pulls", pull_checks).unionByName(
        quality.range_failures(events, "quake_events_raw", event_checks)
    )


def source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Age of the newest load of each raw source, graded pass, warn or error."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = []
    for name, df in (("quake_events_raw", common.raw_events(spark, root)), ("pageview_pulls", common.pulls(spark, root, ["ingest_time"]))):
        newest = df.agg(F.max("ingest_time").alias("m"))
        parts.append(newest.select(*quality.freshness(F.col("m"), now, name)))
    return parts[0].unionByName(parts[1])


def iso_timestamp_export(spark: SparkSession, root: str) -> DataFrame:
    """Raw quake timestamps rendered as ISO-8601 text for export."""
    events = common.raw_events(spark, root)
    return events.select(
        "event_id",
        iso_utc_text(F.col("event_time")).alias("event_time"),
        iso_utc_text(F.col("updated_time")).alias("updated_time"),
        iso_utc_text(F.col("ingest_time")).alias("ingest_time"),
    )
