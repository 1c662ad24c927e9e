"""Helpers that put Arrow functions and stored tables into DataFrame jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlens.session import run_dir

# Size of the bitmap by which rows are chosen before a join: bits for each wanted key, and in all.
BITS_PER_KEY, MOST_BITS = 16, 1 << 28


def values(batch: pa.RecordBatch, name: str) -> Iterator:
    """The Python values of one column, made one at a time."""
    return (x.as_py() for x in batch.column(name))


def with_computed(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with ``columns`` (a DDL string) that ``compute`` derives from each Arrow batch.

    A column that ``df`` already has under one of these names is replaced.
    """
    added = StructType.fromDDL(columns)
    names = added.fieldNames()
    kept = [f for f in df.schema.fields if f.name not in names]
    source = [f.name for f in df.schema.fields]
    order = [source.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in order] + new, [f.name for f in kept] + names)

    return df.mapInArrow(run, StructType(kept + added.fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps and lost executors reread it."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame, column: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` is in ``column`` of ``wanted``, and a few others."""
    return split_by_matches(rows, key, wanted, column)[0]


def split_by_matches(rows: DataFrame, key: str, wanted: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: the possible matches of ``wanted``, and rows that surely match none.

    Only a bitmap of hashed keys is broadcast, so a join that follows need not
    shuffle the second part, however long its texts are.
    """
    bits = min(BITS_PER_KEY * max(wanted.count(), 1), MOST_BITS)
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(bits)) + 1
    maps = wanted.groupBy(F.bitmap_bucket_number(place(column)).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(column))).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("_bucket", F.bitmap_bucket_number(place(key))).join(F.broadcast(maps), "_bucket", "left")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return held.where(found).select(*rows.columns), held.where(~found).select(*rows.columns)
