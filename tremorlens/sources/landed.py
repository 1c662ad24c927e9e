"""Read landed source tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlens.session import use_utc


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping only ``columns`` when given.

    Selecting the columns right at the scan lets Parquet read just those
    column chunks; filters applied later are pushed into the same scan.
    """
    use_utc(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate load batches by column name, keeping duplicates."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch)
    return out
