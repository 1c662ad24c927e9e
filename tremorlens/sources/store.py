"""Layered Parquet tables (raw, stage, mart) with snapshot, append and upsert.

Parquet has no MERGE, and a job cannot overwrite a folder it is reading.
A keyed table is therefore a series of snapshot folders ``v000001``,
``v000002``, ...; a new snapshot is written next to the current one and
becomes current once Spark's commit has written its ``_SUCCESS`` marker.
Readers always pick the newest committed snapshot, so a failed write never
exposes a partly written table.  Appends add files to the current snapshot
(Spark's job commit makes them visible together); reset and drop are new,
empty snapshots, so no stored file is ever deleted.  One writer per table is
assumed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_FILE = "schema.json"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p, _ = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file (used to record finished work), empty unless ``text`` is given."""
    fs, p, _ = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def next_version(spark: SparkSession, path: str) -> str:
    """An unused version folder under ``path``; one left behind by a failed write is never taken again."""
    taken = [int(c[1:]) for c in list_children(spark, path) if c.startswith("v") and c[1:].isdigit()]
    return f"{path}/v{max(taken, default=0) + 1:06d}"


@dataclass
class TableStore:
    """Tables under ``root``/<layer>/<name>; ``root`` is a shared folder."""

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # Snapshot (keyed) tables -------------------------------------------------

    def _versions(self, layer: str, name: str) -> list[int]:
        base = self.path(layer, name)
        out = []
        for child in list_children(self.spark, base):
            if child.startswith("v") and child[1:].isdigit() and path_exists(self.spark, f"{base}/{child}/_SUCCESS"):
                out.append(int(child[1:]))
        return sorted(out)

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed snapshot; None when absent or dropped."""
        versions = self._versions(layer, name)
        if not versions:
            return None
        path = f"{self.path(layer, name)}/v{versions[-1]:06d}"
        if path_exists(self.spark, f"{path}/_DROPPED"):
            return None
        return path

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The newest committed snapshot, or None when the table is absent."""
        current = self.current_path(layer, name)
        if current is None:
            return None
        return self._read_version(current)

    def write_snapshot(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back."""
        target = next_version(self.spark, self.path(layer, name))
        # A partitioned table without rows has no file to read the schema from.
        last = partition_by or []
        schema = StructType([f for f in df.schema if f.name not in last] + [df.schema[c] for c in last])
        write_marker(self.spark, f"{target}-schema/{SCHEMA_FILE}", schema.json())
        _write(df, target, "error", partition_by, sort_within)
        return self._read_version(target)

    def _read_version(self, path: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(read_marker(self.spark, f"{path}-schema/{SCHEMA_FILE}")))
        return self.spark.read.schema(schema).parquet(path)

    def upsert(self, delta: DataFrame, layer: str, name: str, key: list[str]) -> DataFrame:
        """Replace rows whose key is in ``delta``, insert new keys, delete nothing."""
        current = self.read(layer, name)
        merged = delta if current is None else keyed_upsert(current, delta, key)
        return self.write_snapshot(merged, layer, name)

    # Append-only tables and lifecycle -------------------------------------

    def append(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> None:
        """Append rows to the current snapshot, keeping duplicates.

        An absent (or dropped) table gets its first snapshot from these rows.
        Spark's job commit makes the appended files visible together.
        """
        current = self.current_path(layer, name)
        if current is None:
            self.write_snapshot(df, layer, name, partition_by, sort_within)
            return
        _write(df, current, "append", partition_by, sort_within)

    def read_appended(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name)

    def create_if_absent(self, layer: str, name: str, schema: str) -> DataFrame:
        """Create an empty table with ``schema`` unless one exists; return the table."""
        current = self.read(layer, name)
        if current is not None:
            return current
        return self.write_snapshot(self.spark.createDataFrame([], schema), layer, name)

    def reset(self, layer: str, name: str, schema: str | None = None) -> DataFrame:
        """Make the table empty (a new, empty snapshot with the same schema)."""
        current = self.read(layer, name)
        use = schema or (current.schema if current is not None else None)
        if use is None:
            raise ValueError(f"{layer}.{name} does not exist and no schema was given")
        return self.write_snapshot(self.spark.createDataFrame([], use), layer, name)

    def drop(self, layer: str, name: str) -> None:
        """Mark the table absent.  Earlier snapshots stay on disk untouched.

        The drop is recorded as a new, empty snapshot carrying a ``_DROPPED``
        marker; readers treat a dropped current snapshot as no table.
        """
        current = self.current_path(layer, name)
        if current is None:
            return
        target = next_version(self.spark, self.path(layer, name))
        write_marker(self.spark, f"{target}/_DROPPED")
        write_marker(self.spark, f"{target}/_SUCCESS")

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def publish(self, df: DataFrame, layer: str, name: str, as_view: bool = False) -> DataFrame:
        """Publish a result in a layer, as a stored table or only as a view.

        Either way it is registered as the temporary view ``<layer>_<name>``
        for SQL; a view is recomputed on every use, a table is read back.
        """
        out = df if as_view else self.write_snapshot(df, layer, name)
        out.createOrReplaceTempView(f"{layer}_{name}")
        return out


def _write(df: DataFrame, target: str, mode: str, partition_by, sort_within) -> None:
    out = df
    if partition_by:
        # Ranges of (partition, cluster) columns go to one task each, so the
        # files of a partition hold separate ranges, each file sorted.
        order = [*partition_by, *(sort_within or [])]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def keyed_upsert(target: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Every target row whose key is not in ``delta``, plus every delta row.

    A delta row replaces the target row even when it is older.  Upserting
    the same delta twice gives the same table.
    """
    keys = delta.select(*key).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


def max_timestamp(df: DataFrame | None, column: str) -> int | None:
    """Greatest timestamp of ``column`` as epoch microseconds, None for absent/empty.

    Microseconds survive the trip through the driver unchanged, whatever the
    machine's time zone, and become a literal that Parquet can prune on.
    """
    if df is None:
        return None
    return df.agg(F.unix_micros(F.max(column))).first()[0]


@dataclass
class DayPartitionedTable:
    """An append-mostly table whose UTC-day partitions are appended to, or replaced one by one.

    Layout: ``<path>/v000001/<day_col>=YYYY-MM-DD/part-*.parquet``.  A version
    folder holds only the days written in that version and becomes visible
    once its ``_COMMITTED`` marker exists.  A day consists of the newest committed
    version that replaced it and the versions appended since.  Either kind of write
    therefore writes only its own rows, never the whole table, and a failed
    write leaves no trace readers could see.  A replaced day left without rows gets an ``_EMPTY`` marker.
    The data files do not carry the day column; it is derived from
    ``time_col`` when writing.
    """

    spark: SparkSession
    path: str
    time_col: str = "hour_ts"
    day_col: str = "hour_date"

    def _versions(self) -> list[int]:
        out = []
        for child in list_children(self.spark, self.path):
            if child.startswith("v") and child[1:].isdigit() and path_exists(self.spark, f"{self.path}/{child}/_COMMITTED"):
                out.append(int(child[1:]))
        return sorted(out)

    def day_folders(self) -> dict[str, list[str]]:
        """Current folders of every day, oldest first; empty days are left out."""
        chosen: dict[str, list[str]] = {}
        for v in self._versions():
            base = f"{self.path}/v{v:06d}"
            children = list_children(self.spark, base)
            for day in (c.split("=", 1)[1] for c in children if c.startswith(f"{self.day_col}=")):
                earlier = chosen.get(day, []) if "_APPENDED" in children else []
                folder = f"{base}/{self.day_col}={day}"
                chosen[day] = earlier if path_exists(self.spark, f"{folder}/_EMPTY") else [*earlier, folder]
        return {day: folders for day, folders in chosen.items() if folders}

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, schema, days: list[str] | None = None) -> DataFrame:
        """All rows (or those of ``days``) with the given schema."""
        folders = self.day_folders()
        wanted = [f for d in sorted(folders) if days is None or d in set(days) for f in folders[d]]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*wanted)

    def append(self, rows: DataFrame, sort_within: list[str] | None = None) -> None:
        """Add ``rows`` to their days, keeping every stored row."""
        target = self._write(rows, sort_within)
        write_marker(self.spark, f"{target}/_APPENDED")
        write_marker(self.spark, f"{target}/_COMMITTED")

    def replace_days(self, rows: DataFrame, days: list[str], sort_within: list[str] | None = None) -> None:
        """Make ``rows`` the complete content of ``days`` (days without rows become empty)."""
        target = self._write(rows, sort_within)
        written = {c.split("=", 1)[1] for c in list_children(self.spark, target) if c.startswith(f"{self.day_col}=")}
        for d in set(days) - written:
            write_marker(self.spark, f"{target}/{self.day_col}={d}/_EMPTY")
        write_marker(self.spark, f"{target}/_COMMITTED")

    def _write(self, rows: DataFrame, sort_within: list[str] | None) -> str:
        """Write ``rows`` by day into a new version folder that readers do not see yet."""
        target = next_version(self.spark, self.path)
        # Rebalance on the day before writing: the rows come out of a join
        # that multiplies them unevenly, and the shuffle gives every day a
        # few large files (adaptive execution splits heavy days over several
        # tasks and merges light ones) instead of one small file per task and
        # day.  No sampling pass is needed, unlike range partitioning.
        out = rows.withColumn(self.day_col, F.to_date(F.col(self.time_col))).hint("rebalance", self.day_col)
        out = out.sortWithinPartitions(self.day_col, *(sort_within or []))
        out.write.mode("error").partitionBy(self.day_col).parquet(target)
        return target
