"""Monthly loads into a current mart and loads of gzip dump files, also after a stop."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F
from tremorlens.jobs import common, dumps
from tremorlens.sources.landed import read_table


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory) -> str:
    """The smallest tables, with the documents of two months."""
    root, out = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("landed"))
    for name in ("quake_events_raw", "pageview_pulls"):
        read_table(spark, root, name).write.parquet(f"{out}/{name}.parquet")
    for name in ("quake_feed_docs", "api_bodies"):
        docs = read_table(spark, root, name).filter(F.month("fetched_at").isin(3, 4))
        # A copy of one document that failed, made up for the test.
        failed = docs.orderBy("fetched_at").limit(1).withColumn("http_status", F.lit(503)).withColumn(docs.columns[0], F.lit(-1).cast("bigint"))
        docs.unionByName(failed).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture()
def archive(spark, tmp_path) -> tuple[str, str]:
    """Manifests and a folder of gzip files; line ends and contents are made up for the test."""
    (tmp_path / "files").mkdir()
    contents = {
        "pageviews-20240410-010000.gz": b"de A 1 0\r\nde B 2 0\rde C 3 0\n\nbad line\nen D 9 0\n",
        "pageviews-20240410-020000.gz": b"de A 5 0\r\n\r\nfr \xff 7 0",
        "pageviews-20240411-000000.gz": b"en only 1 0\n",
    }
    for name, data in contents.items():
        (tmp_path / "files" / name).write_bytes(gzip.compress(data))
    one, two, three = contents
    gone = "pageviews-20240412-000000.gz"
    listed = [(1, [one, two, one, gone]), (2, [one, "pageviews-20241310-000000.gz"]), (3, [two, None]), (4, [three, two]), (5, [])]
    rows = [(i, f"m{i}", None, None, "https://example.org/", files) for i, files in listed]
    schema = "manifest_id bigint, manifest_name string, event struct<name string>, window struct<pre_hours int>, base_url string, files array<string>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "dump_manifests.parquet"))
    return str(tmp_path), str(tmp_path / "files")


def test_archives_of_all_manifests(spark, archive, tmp_path):
    root, folder = archive
    tables = str(tmp_path / "tables")
    wanted = {
        (1, "pageviews-20240410-010000.gz", "loaded", 3, 6), (1, "pageviews-20240410-020000.gz", "loaded", 2, 12), (1, "pageviews-20240412-000000.gz", "missing", 0, 0),
        (2, "pageviews-20240410-010000.gz", "rejected", 0, 0), (2, "pageviews-20241310-000000.gz", "rejected", 0, 0),
        (3, "pageviews-20240410-020000.gz", "rejected", 0, 0), (3, None, "rejected", 0, 0),
        (4, "pageviews-20240411-000000.gz", "loaded", 0, 0), (4, "pageviews-20240410-020000.gz", "loaded", 2, 12),
    }
    for _ in range(2):
        found = dumps.manifest_archive_load(spark, root, folder, tables=tables)
        columns = ["manifest_id", "file_name", "status", "rows_loaded", "views_loaded"]
        assert sorted(map(str, map(tuple, found.select(*columns).collect()))) == sorted(map(str, wanted))
        # A repeated load replaces its own rows.
        assert spark.read.parquet(f"{tables}/raw/archived_pageviews").count() == 7
    english = dumps.manifest_archive_load(spark, root, folder, keep_en=True)
    assert {tuple(r) for r in english.filter("rows_loaded > 0").select("manifest_id", "rows_loaded", "views_loaded").collect()} == {(1, 1, 9), (4, 1, 1)}
