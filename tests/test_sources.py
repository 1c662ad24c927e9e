"""Dump lines, manifests, API responses and feed documents against Python statements."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests import pyref
from tests.compare import normalise
from tremorlens.jobs import dumps, feeds
from tremorlens.sources import dumps as dump_ops
from tremorlens.sources.landed import read_table


def _lines(spark, root):
    return [(r.file_name, bytes(r.line)) for r in read_table(spark, root, "dump_lines").collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_dump_parse_matches_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = dumps.dump_parse(spark, root).collect()
    assert normalise(got) == normalise(pyref.dump_parse_rows(_lines(spark, root)))


def test_decode_round_trips_and_replaces(spark, odd):
    got = dumps.dump_line_decode(spark, odd).collect()
    expected = [(n, raw.decode("utf-8", "replace")) for n, raw in _lines(spark, odd)]
    assert normalise(got) == normalise(expected)


def test_prefix_filter_splits_rows_exactly(spark, odd):
    every = dumps.dump_parse(spark, odd).count()
    dropped = dumps.project_prefix_filter(spark, odd).count()
    kept = dumps.project_prefix_filter(spark, odd, keep=True).count()
    assert dropped + kept == every


def test_handmade_dump_lines(spark):
    # Made-up dump lines covering each parsing rule.
    lines = [
        b"de Erdbeben 42 0",
        "fr Séisme 7".encode(),
        b"it Neg -3 0",
        b"es A\xffB 5 0",
        b"en Earthquake 900 0",
        b"en.wikipedia California 10 0",
        b"fr OnlyTwo",
        b"",
        b"ja Title x 0",
        b"ja Title 5.0 0",
        b"de  Gap 3",
        b"\t de Tabbed 4 \r\n",
        b"xx Big 99999999999999999999 0",
        b"xx Under 1_000 0",
        b"xx Exp 12e3 0",
    ]
    df = spark.createDataFrame([("pageviews-20190706-030000.gz", bytearray(x)) for x in lines], "file_name string, line binary")
    rows = dump_ops.prefix_filter(dump_ops.parse_lines(dump_ops.decode_lines(df))).collect()
    got = sorted((r.project, r.article, r.views) for r in rows)
    assert got == sorted([("de", "Erdbeben", 42), ("fr", "Séisme", 7), ("it", "Neg", -3), ("es", "A\ufffdB", 5), ("de", "Tabbed", 4)])
    assert {r.date for r in rows} == {dt.date(2019, 7, 6)} and {r.hour for r in rows} == {3}
    kept = dump_ops.prefix_filter(dump_ops.parse_lines(dump_ops.decode_lines(df)), keep=True).collect()
    assert sorted((r.project, r.views) for r in kept) == [("en", 900), ("en.wikipedia", 10)]


def test_file_calendar_matches_python(spark, odd):
    got = {r.file_name: (r.date, r.hour, r.name_valid) for r in dumps.dump_file_calendar(spark, odd).collect()}
    for name, parts in got.items():
        assert parts == pyref.name_parts(name), name
    cal = dump_ops.file_calendar(
        spark.createDataFrame(
            [("pageviews-20190231-030000.gz",), ("other.gz",), ("Pageviews-20190706-030000.gz",), ("pageviews-20190706-250000.gz",),
             ("pageviews-20190706-030000.gz.tmp",)],
            "file_name string",
        )
    ).collect()
    assert [r.name_valid for r in cal] == [False, False, False, False, True]


def test_manifest_window_law(spark, sf01):
    names = {r.filename for r in dumps.manifest_from_window(spark, sf01).collect() if r.manifest_id == _main_id(spark, sf01)}
    listed = set(read_table(spark, sf01, "dump_manifests").filter("manifest_name = 'harlow_m68_pageviews'").first().files)
    assert names == listed and len(names) == 31


def _main_id(spark, root):
    return read_table(spark, root, "dump_manifests").filter("manifest_name = 'harlow_m68_pageviews'").first().manifest_id


def test_dry_run_counts_what_the_load_appends(spark, sf01):
    loaded = dumps.dump_manifest_ingest(spark, sf01, ingested_at=dt.datetime(2024, 7, 1))
    counted = dumps.dump_ingest_dry_run(spark, sf01).first().rows_processed
    assert loaded.count() == counted > 0
    assert {r.ingested_at for r in loaded.select("ingested_at").distinct().collect()} == {dt.datetime(2024, 7, 1)}


def test_watchlist_filter_matches_exact_pairs(spark, odd):
    rows = dumps.watchlist_filter(spark, odd).collect()
    watch = {(r.project, r.article) for r in read_table(spark, odd, "watchlist").collect()}
    parsed = dumps.dump_parse(spark, odd).collect()
    assert normalise(rows) == normalise([r for r in parsed if (r.project, r.article) in watch])


def test_top_titles_per_hour_matches_python(spark, odd):
    from collections import defaultdict

    sums = defaultdict(int)
    for name, project, article, views, day, hour in pyref.dump_parse_rows(_lines(spark, odd)):
        sums[(day, hour, project, article)] += views
    by_hour = defaultdict(list)
    for (day, hour, project, article), v in sums.items():
        by_hour[(day, hour)].append((-v, project.encode(), article.encode(), project, article, v))
    expected = []
    for (day, hour), items in by_hour.items():
        for rank, item in enumerate(sorted(items)[:10], start=1):
            expected.append((day, hour, rank, item[3], item[4], item[5]))
    assert normalise(dumps.top_articles_per_dump_hour(spark, odd).collect()) == normalise(expected)


def _json_norm(rows, json_cols):
    out = []
    for r in rows:
        r = list(r)
        for i in json_cols:
            r[i] = json.dumps(json.loads(r[i]), sort_keys=True) if r[i] is not None else None
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_api_items_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    bodies = [r.asDict() for r in read_table(spark, root, "api_bodies").collect()]
    got = _json_norm(feeds.api_items_flatten(spark, root).collect(), [9, 11])
    assert normalise(got) == normalise(pyref.api_rows(bodies))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_feed_features_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs = [r.asDict() for r in read_table(spark, root, "quake_feed_docs").collect()]
    got = _json_norm(feeds.geojson_flatten(spark, root).collect(), [13])
    assert normalise(got) == normalise(pyref.feed_rows(docs))


def test_title_encoding_round_trips(spark, odd):
    from urllib.parse import quote, unquote

    for r in feeds.title_url_encode(spark, odd).collect():
        assert r.encoded == quote(r.article, safe="-._~"), r.article
        assert unquote(r.encoded) == r.article
    from tremorlens.functions.text import title_path_segment
    from pyspark.sql import functions as F

    enc = spark.createDataFrame([("a b*~/,é+",)], "t string").select(title_path_segment(F.col("t"))).first()[0]
    assert enc == "a%20b%2A~%2F%2C%C3%A9%2B"


def test_request_plan_lags_two_hours(spark, odd):
    plan = feeds.api_request_plan(spark, odd, now=dt.datetime(2019, 7, 6, 3, 19, 53), base_url="https://api.example.org/pv")
    rows = plan.collect()
    assert {(r.start_stamp, r.end_stamp) for r in rows} == {("2019070501", "2019070601")}
    watch = {(r.project, r.article) for r in read_table(spark, odd, "watchlist").collect()}
    assert {(r.project, r.article) for r in rows} == watch and len(rows) == len(watch)
    assert all(r.url.startswith(f"https://api.example.org/pv/{r.project}/all-access/user/") for r in rows)


def test_source_freshness_grades(spark, tmp_path):
    from pyspark.sql import functions as F

    from tremorlens.jobs import quality

    # Made-up raw tables whose newest loads are 6, 7, 24 and 25 hours old.
    now = dt.datetime(2024, 7, 2, 12)
    grades = {}
    for age in (6, 7, 24, 25):
        root = tmp_path / f"age{age}"
        loaded = now - dt.timedelta(hours=age)
        spark.range(1).select(
            F.lit("x").alias("event_id"), F.lit(loaded).alias("event_time"), F.lit(loaded).alias("updated_time"),
            F.lit(loaded).alias("ingest_time"), F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"),
            F.lit(0.0).alias("depth_km"), F.lit(1.0).alias("magnitude"), F.lit("ml").alias("magnitude_type"),
            F.lit("p").alias("place_description"), F.lit("reviewed").alias("status"), F.lit("{}").alias("raw_payload"),
        ).write.parquet(str(root / "quake_events_raw.parquet"))
        spark.range(0).select(F.lit(loaded).alias("ingest_time")).write.parquet(str(root / "pageview_pulls.parquet"))
        rows = {r.source: r for r in quality.source_freshness(spark, str(root), now=now).collect()}
        grades[age] = rows["quake_events_raw"].status
        assert rows["pageview_pulls"].status == "error" and rows["pageview_pulls"].max_loaded_at is None
    assert grades == {6: "pass", 7: "warn", 24: "warn", 25: "error"}


def _py_parsed(spark, root):
    return pyref.dump_parse_rows(_lines(spark, root))


def test_malformed_line_filter_keeps_text_unchanged(spark, odd):
    expected = []
    for name, raw in _lines(spark, odd):
        if pyref.parse_line(raw) is not None:
            expected.append((name, raw.decode("utf-8", "replace")))
    assert normalise(dumps.malformed_line_filter(spark, odd).collect()) == normalise(expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_article_hourly_views_match_python(spark, data_dir, scale):
    from collections import defaultdict

    root = f"{data_dir}/{scale}"
    watched = {r.article for r in read_table(spark, root, "watchlist").collect() if r.project == "en.wikipedia"}
    sums = defaultdict(int)
    for name, project, article, views, day, hour in _py_parsed(spark, root):
        if project == "en.wikipedia" and article in watched and day is not None:
            sums[(article, dt.datetime(day.year, day.month, day.day, hour))] += views
    got = dumps.article_hourly_views(spark, root).collect()
    assert normalise(got) == normalise([(a, t, v) for (a, t), v in sums.items()])
    keys = [(r.ts_utc, r.article.encode()) for r in got]
    assert keys == sorted(keys)


def test_watchlist_dump_series_uses_one_manifest_with_english_rows(spark, sf01):
    from collections import defaultdict

    manifest = read_table(spark, sf01, "dump_manifests").filter("manifest_name = 'harlow_m68_pageviews'").first()
    listed = set(manifest.files)
    watched = {r.article for r in read_table(spark, sf01, "watchlist").collect() if r.project == "en.wikipedia"}
    sums = defaultdict(int)
    for name, project, article, views, day, hour in _py_parsed(spark, sf01):
        if name in listed and project == "en.wikipedia" and article in watched:
            sums[(article, dt.datetime(day.year, day.month, day.day, hour))] += views
    got = dumps.watchlist_dump_series(spark, sf01).collect()
    assert normalise(got) == normalise([(a, t, v) for (a, t), v in sums.items()])


def test_manifest_ingest_matches_python(spark, sf01):
    manifest = read_table(spark, sf01, "dump_manifests").filter("manifest_name = 'harlow_m68_pageviews'").first()
    listed = set(manifest.files)
    expected = [
        (project, article, views, day, hour)
        for name, project, article, views, day, hour in _py_parsed(spark, sf01)
        if name in listed and not project.startswith("en")
    ]
    got = dumps.dump_manifest_ingest(spark, sf01).drop("ingested_at").collect()
    assert normalise(got) == normalise(expected)


def test_gzip_dump_files_round_trip(spark, tmp_path):
    import gzip

    from pyspark.sql import functions as F

    from tremorlens.sources.landed import union_batches

    # Made-up dump files, one with an invalid byte and a trailing CR.
    first = tmp_path / "pageviews-20190706-030000.gz"
    second = tmp_path / "pageviews-20190706-040000.gz"
    first.write_bytes(gzip.compress(b"de Erdbeben 42 0\nes A\xffB 5 0\r\nfr OnlyTwo\n"))
    second.write_bytes(gzip.compress(b"it Neg -3 0\n"))
    lines = dump_ops.read_dump_files(spark, [str(first), str(second)])
    got = sorted((r.file_name, bytes(r.line)) for r in lines.collect())
    assert got == sorted([
        ("pageviews-20190706-030000.gz", b"de Erdbeben 42 0"),
        ("pageviews-20190706-030000.gz", b"es A\xffB 5 0\r"),
        ("pageviews-20190706-030000.gz", b"fr OnlyTwo"),
        ("pageviews-20190706-040000.gz", b"it Neg -3 0"),
    ])
    parsed = dump_ops.parse_lines(dump_ops.decode_lines(lines)).orderBy("hour", "project").collect()
    assert [(r.project, r.article, r.views, r.hour) for r in parsed] == [
        ("de", "Erdbeben", 42, 3), ("es", "A�B", 5, 3), ("it", "Neg", -3, 4)
    ]
    both = union_batches(lines, lines)
    assert both.count() == 2 * lines.count()
    assert both.filter(F.col("file_name").isNull()).count() == 0


def test_dump_files_of_a_folder_are_appended_to_an_existing_table(spark, tmp_path):
    import gzip

    # Made-up manifest and dump files; the second listed file has not arrived yet.
    names = ["pageviews-20190706-030000.gz", "pageviews-20190706-040000.gz"]
    manifest = [(1, "m", "http://dumps/", names)]
    spark.createDataFrame(manifest, "manifest_id bigint, manifest_name string, base_url string, files array<string>").write.parquet(str(tmp_path / "dump_manifests.parquet"))
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / names[0]).write_bytes(gzip.compress(b"de A 1 0\n"))
    (folder / "pageviews-20190706-050000.gz").write_bytes(gzip.compress(b"de Unlisted 9 0\n"))

    def load():
        rows = dumps.dump_manifest_ingest(spark, str(tmp_path), 1, tables=str(tmp_path / "tables"), dump_folder=str(folder)).collect()
        return sorted((r.article, r.views, r.hour) for r in rows)

    assert load() == [("A", 1, 3)]
    (folder / names[1]).write_bytes(gzip.compress(b"de B 2 0\n"))
    assert load() == [("A", 1, 3), ("A", 1, 3), ("B", 2, 4)]


def test_publish_as_view_or_table(spark, store):
    df = spark.createDataFrame([(1,)], "x int")
    store.publish(df, "mart", "demo", as_view=True)
    assert spark.sql("SELECT x FROM mart_demo").first().x == 1
    assert not store.exists("mart", "demo")
    store.publish(df, "mart", "demo")
    assert store.exists("mart", "demo") and spark.table("mart_demo").count() == 1
