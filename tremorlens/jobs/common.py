"""Shared table readers and parameters of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tremorlens.operators.events import RAW_EVENT_COLUMNS, event_windows, events_latest
from tremorlens.session import run_dir, use_utc
from tremorlens.sources.landed import read_table
from tremorlens.sources.store import TableStore

# Default split between a first and a second model run: rows loaded before
# 2024-04-01 00:00 UTC form the first run.
DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, 0, 0, 0)

PULL_COLUMNS = [
    "project",
    "article",
    "hour_ts",
    "views",
    "agent",
    "access",
    "ingest_time",
    "request_params",
    "response_complete",
    "raw_payload",
]


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_events_raw", RAW_EVENT_COLUMNS)


def pulls(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "pageview_pulls", columns or PULL_COLUMNS)


def latest(spark: SparkSession, root: str) -> DataFrame:
    return events_latest(raw_events(spark, root))


def windows(spark: SparkSession, root: str) -> DataFrame:
    return event_windows(latest(spark, root))


def table_store(spark: SparkSession, job: str, tables: str | None = None) -> TableStore:
    """The table store in the folder ``tables``; without one, a new store for one run of ``job``."""
    use_utc(spark)
    return TableStore(spark, tables or run_dir(spark, job))
