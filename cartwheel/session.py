"""Session-level settings the jobs rely on: shared storage and lineage cuts.

Jobs never invent machine-local folders. Everything they persist (published
tables, result files, checkpoints, stream state) lives under one shared root
that the cluster names through ``spark.checkpoint.dir``.  When a session has no
checkpoint folder (a bare local session), the warehouse folder
``spark.sql.warehouse.dir`` is used instead, which clusters also place on
shared storage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "cartwheel"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering a fallback if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse.rstrip("/"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Shared folder for published tables and files (``root`` wins if given)."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(configured.rstrip("/"), _SUBDIR)


def output_path(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    return posixpath.join(storage_root(spark, root), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable shared storage and return the re-read copy.

    A reliable checkpoint fixes partition contents and order, so anything
    derived from partition ids (global ranks) stays stable when tasks rerun
    after an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run and no longer needs."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
