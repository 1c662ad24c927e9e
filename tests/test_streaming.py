"""Streams end equal to the batch jobs, including after a stop and restart.

Each test lands a table as files in two waves: the stream runs after the
first wave, stops, and is started again from its checkpoint after the
second, which must neither skip nor repeat a file.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalise
from tremorlens.jobs import common, dumps, feeds
from tremorlens.sources.landed import read_table
from tremorlens.streaming import loads

PULL_SCHEMA = (
    "project string, article string, hour_ts timestamp, views bigint, agent string, access string, "
    "ingest_time timestamp, request_params string, response_complete boolean, raw_payload string"
)
QUAKE_SCHEMA = (
    "event_id string, event_time timestamp, updated_time timestamp, ingest_time timestamp, latitude double, "
    "longitude double, depth_km double, magnitude double, magnitude_type string, place_description string, "
    "status string, raw_payload string"
)


def _land_two_waves(df, folder, order_col, split_value, files=4):
    first = df.filter(F.col(order_col) < F.lit(split_value))
    second = df.filter(~(F.col(order_col) < F.lit(split_value)) | F.col(order_col).isNull())
    first.repartitionByRange(files, order_col).write.parquet(f"{folder}/wave1")
    return lambda: second.repartitionByRange(files, order_col).write.parquet(f"{folder}/wave2")


def _stream(spark, folder, schema, per_trigger=1):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_dump_stream_loads_every_file_once(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "dump_lines", ["file_name", "line"])
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = names[len(names) // 2]
    landing = str(tmp_path / "landing")
    first = lines.filter(F.col("file_name") < half)
    second = lines.filter(F.col("file_name") >= half)
    first.withColumn("_f", F.col("file_name")).repartition("_f").write.partitionBy("_f").parquet(f"{landing}/a")
    loads.dump_stream_ingest(_stream(spark, landing, "file_name string, line binary"), str(tmp_path / "t"), str(tmp_path / "c"))
    second.withColumn("_f", F.col("file_name")).repartition("_f").write.partitionBy("_f").parquet(f"{landing}/b")
    got = loads.dump_stream_ingest(_stream(spark, landing, "file_name string, line binary"), str(tmp_path / "t"), str(tmp_path / "c"))
    # A third start with nothing new adds nothing.
    got = loads.dump_stream_ingest(_stream(spark, landing, "file_name string, line binary"), str(tmp_path / "t"), str(tmp_path / "c"))
    expected = dumps.project_prefix_filter(spark, sf001).drop("file_name")
    assert normalise(got.drop("ingested_at").collect()) == normalise(expected.collect())


def test_feed_stream_keeps_latest_revision(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "quake_feed_docs", ["doc_id", "fetched_at", "feed_url", "http_status", "body"])
    schema = "doc_id bigint, fetched_at timestamp, feed_url string, http_status int, body string"
    later = _land_two_waves(docs, str(tmp_path / "landing"), "fetched_at", "2024-04-01", files=2)
    store = str(tmp_path / "tables")
    loads.feed_stream_latest(_stream(spark, str(tmp_path / "landing"), schema), store, str(tmp_path / "c"))
    later()
    got = loads.feed_stream_latest(_stream(spark, str(tmp_path / "landing"), schema), store, str(tmp_path / "c"))
    from tremorlens.operators.events import events_latest
    from tremorlens.operators.events import RAW_EVENT_COLUMNS

    expected = events_latest(feeds.geojson_flatten(spark, sf01).select(*RAW_EVENT_COLUMNS))
    assert normalise(got.collect()) == normalise(expected.collect())
