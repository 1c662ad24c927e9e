"""Session settings and shared storage locations.

All timestamps in this library are UTC.  Stored tables, stream checkpoints
and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``; a local session without that setting gets a
fresh folder of its own (never done on a cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every time expression assumes it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which
    is also registered as the checkpoint folder.  A cluster session without
    it is an error: a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so tables and checkpoints survive executor loss"
        )
    path = tempfile.mkdtemp(prefix="tremorlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tremorlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between steps that re-read their own output, so a lost executor
    re-reads stored files instead of recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
