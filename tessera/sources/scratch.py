"""Shared folders for intermediate tables, stream checkpoints and sinks.

Jobs that must cut lineage, keep streaming progress or write intermediate
text put it under the folder named by ``spark.checkpoint.dir``: on a cluster
that is shared storage every executor can reach, so the files survive the
loss of any executor. Every run takes a fresh sub-folder, so two runs never
see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raise if there is none."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared "
            "storage that all executors can reach"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing sub-folder of the shared root."""
    return f"{shared_root(spark)}/tessera/{purpose}-{uuid.uuid4().hex[:12]}"


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    It is computed once, its lineage ends there, and a lost executor costs
    nothing that was written.
    """
    path = new_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def use_default_storage(spark: SparkSession) -> None:
    """Name a scratch folder on Hadoop's default file system if none is configured.

    On a cluster that file system is shared storage. Where it is the local
    disk, only a local session may use it.
    """
    sc = spark.sparkContext
    if spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return
    conf = sc._jsc.hadoopConfiguration()
    default = sc._jvm.org.apache.hadoop.fs.FileSystem.get(conf)
    if default.getUri().getScheme() == "file" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage that all executors share")
    folder = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/tessera-{uuid.uuid4().hex[:12]}")
    sc.setCheckpointDir(default.makeQualified(folder).toString())
