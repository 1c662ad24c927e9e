"""Streaming loads: dump files, API responses and quake feed documents.

``lines`` / ``bodies`` / ``docs`` are streaming DataFrames over landed files
(for example ``spark.readStream.schema(s).option("maxFilesPerTrigger", 1)
.parquet(folder)``), so each landed file is read exactly once across stops
and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.operators.events import conform_latest
from tremorlens.sources import api, feed
from tremorlens.sources.dumps import RAW_PAGEVIEW_COLUMNS, decode_lines, parse_lines, prefix_filter
from tremorlens.sources.store import list_children
from tremorlens.streaming.attention import LATEST_EVENT_SCHEMA, latest_winners
from tremorlens.streaming.changes import ChangingTable
from tremorlens.streaming.sinks import read_batches, run_available, write_batch

RAW_PAGEVIEW_SCHEMA = "project string, article string, views bigint, date date, hour bigint, ingested_at timestamp"
API_ROW_SCHEMA = (
    "project string, article string, hour_ts timestamp, views bigint, agent string, access string, "
    "ingest_time timestamp, request_params string, response_complete boolean, raw_payload string"
)
QUARANTINE_SCHEMA = "id bigint, reject_reason string, fetched_at timestamp"


def dump_stream_ingest(lines: DataFrame, table_path: str, checkpoint: str, keep_en: bool = False) -> DataFrame:
    """Parse landed dump lines as they arrive into the raw pageviews table.

    Each micro-batch is stamped with its processing time as ``ingested_at``.  Spark's own file
    sink records the files of finished batches, so a repeated batch adds nothing twice.
    Returns the table after every available file has been processed.
    """
    spark = lines.sparkSession
    rows = prefix_filter(parse_lines(decode_lines(lines)), "en", keep=keep_en)
    rows = rows.withColumn("ingested_at", F.current_timestamp()).select(*RAW_PAGEVIEW_COLUMNS)
    run_available(rows.writeStream.format("parquet").option("path", table_path), checkpoint)
    if not list_children(spark, table_path):
        return spark.createDataFrame([], RAW_PAGEVIEW_SCHEMA)
    return spark.read.schema(RAW_PAGEVIEW_SCHEMA).parquet(table_path)


def api_stream_ingest(bodies: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Flatten API responses as they arrive; rejected bodies go to the quarantine."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(api.flatten_items(batch).select(*api.FLAT_COLUMNS), table_path, batch_id)
        write_batch(api.rejected(batch).withColumnRenamed("request_id", "id"), quarantine_path, batch_id)
        batch.unpersist()

    run_available(bodies.writeStream.foreachBatch(process), checkpoint)
    return read_batches(bodies.sparkSession, table_path, API_ROW_SCHEMA)


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)


def feed_stream_latest(docs: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep the latest revision of every quake from feed documents as they arrive.

    The state store holds, per event, the greatest (updated_time,
    ingest_time, raw_payload, ...) struct seen so far; each micro-batch
    emits only events whose winner changed, and those rows are added to the
    keyed table.  A late document with an older revision never wins, and a
    replayed batch adds the same rows again.
    """
    table = ChangingTable(docs.sparkSession, table_path, LATEST_EVENT_SCHEMA, ["event_id"])
    winners = latest_winners(feed.flatten_features(docs))
    run_available(winners.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.add(conform_latest(batch))), checkpoint)
    return table.read()
