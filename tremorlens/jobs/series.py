"""Jobs over the raw pageview pulls: dedup, conflicts, rollups, gaps, late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlens.jobs import common
from tremorlens.operators import series


def pageview_series_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per series key, the most recently loaded value."""
    return series.series_dedup(common.pulls(spark, root))


def duplicate_pull_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Series hours reported with different view counts by overlapping pulls."""
    return series.pull_conflicts(common.pulls(spark, root, series.SERIES_KEY + ["views"]))


def daily_attention_rollup(spark: SparkSession, root: str) -> DataFrame:
    """User pageviews per project, article and UTC day."""
    return series.daily_rollup(common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent"]))


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per article: hours missing from its user series and the longest gap."""
    return series.gap_report(common.pulls(spark, root, ["project", "article", "hour_ts", "agent"]))


def late_load_report(spark: SparkSession, root: str, cutoff=common.DEFAULT_CUTOFF) -> DataFrame:
    """Per article: rows an hour-based high-water cursor skips because they came late."""
    pulls = common.pulls(spark, root, ["project", "article", "hour_ts", "views", "ingest_time"])
    return series.late_loads(pulls, cutoff, series.high_water_mark(pulls, cutoff))


def access_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Series hours whose all-access views differ from desktop plus mobile-web views."""
    return series.access_consistency(common.pulls(spark, root, series.SERIES_KEY + ["views", "ingest_time"]))


def watchlist_pull_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watched title: observed and missing hours of user pulls over the whole pull span."""
    from tremorlens.sources.landed import read_table

    pulls = common.pulls(spark, root, ["project", "article", "hour_ts", "agent"])
    return series.watch_coverage(pulls, read_table(spark, root, "watchlist", ["project", "article"]))
