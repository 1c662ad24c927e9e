"""The table store: snapshots, upserts, lifecycle and day-partition replacement."""

from __future__ import annotations

import pytest

import datetime as dt

from tests.compare import normalise
from tremorlens.sources.store import DayPartitionedTable, keyed_upsert

SCHEMA = "event_id string, hour_ts timestamp, views bigint"


def _rows(spark, rows):
    # Rows below are made up for the tests.
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshots_upsert_and_uncommitted_versions(spark, store, tmp_path):
    store.write_snapshot(_rows(spark, [("a", dt.datetime(2024, 1, 1), 1), ("b", dt.datetime(2024, 1, 1), 2)]), "stage", "t")
    store.upsert(_rows(spark, [("b", dt.datetime(2024, 1, 2), 20), ("c", dt.datetime(2024, 1, 2), 3)]), "stage", "t", ["event_id"])
    got = {r.event_id: r.views for r in store.read("stage", "t").collect()}
    assert got == {"a": 1, "b": 20, "c": 3}
    # A version folder without Spark's commit marker is never read.
    (tmp_path / "tables" / "stage" / "t" / "v000009").mkdir()
    assert {r.event_id: r.views for r in store.read("stage", "t").collect()} == got


def test_upsert_twice_is_idempotent(spark):
    target = _rows(spark, [("a", None, 1), ("b", None, 2)])
    delta = _rows(spark, [("b", None, 5)])
    once = keyed_upsert(target, delta, ["event_id"])
    assert normalise(keyed_upsert(once, delta, ["event_id"]).collect()) == normalise(once.collect())


def test_day_partitions_are_replaced_one_by_one(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path / "aligned"))
    d1, d2, d3 = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 3, 5)
    table.replace_days(_rows(spark, [("a", d1, 1), ("b", d2, 2), ("c", d3, 3)]), ["2024-01-01", "2024-01-02", "2024-01-03"])
    assert sorted(table.day_folders()) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    # Replace day 2 with new rows and empty day 3; day 1 is untouched.
    table.replace_days(_rows(spark, [("b2", d2, 20)]), ["2024-01-02", "2024-01-03"])
    got = sorted((r.event_id, r.views) for r in table.read(SCHEMA).collect())
    assert got == [("a", 1), ("b2", 20)]
    assert [f.split("/")[-2] for f in table.day_folders()["2024-01-01"]] == ["v000001"]
    assert sorted(r.event_id for r in table.read(SCHEMA, ["2024-01-02"]).collect()) == ["b2"]


def test_appended_rows_join_their_days(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path / "aligned"))
    d1, d2 = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 5)
    table.replace_days(_rows(spark, [("a", d1, 1)]), ["2024-01-01", "2024-01-02"])
    table.append(_rows(spark, [("a", d1, 1), ("b", d2, 2)]))
    assert sorted(r.event_id for r in table.read(SCHEMA).collect()) == ["a", "a", "b"]
    assert len(table.day_folders()["2024-01-01"]) == 2
    # A later replacement drops what was appended before it.
    table.replace_days(_rows(spark, [("c", d1, 3)]), ["2024-01-01"])
    assert sorted(r.event_id for r in table.read(SCHEMA).collect()) == ["b", "c"]


def test_write_after_a_failed_write(spark, store):
    from pyspark.sql import functions as F

    rows = spark.range(3)
    store.write_snapshot(rows, "raw", "t")
    with pytest.raises(Exception, match="stopped midway"):
        store.write_snapshot(rows.select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")).cast("bigint").alias("id")), "raw", "t")
    assert store.read("raw", "t").count() == 3
    store.write_snapshot(spark.range(5), "raw", "t")
    assert store.read("raw", "t").count() == 5


def test_partitioned_table_without_rows_keeps_its_columns(spark, store):
    none = spark.createDataFrame([], "day string, n bigint")
    assert store.write_snapshot(none, "raw", "t", partition_by=["day"]).columns == ["n", "day"]
    store.append(spark.createDataFrame([("2024-01-01", 1)], none.schema), "raw", "t", partition_by=["day"])
    assert [tuple(r) for r in store.read("raw", "t").collect()] == [(1, "2024-01-01")]
