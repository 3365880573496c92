"""Stream sources and exactly-once, batch-keyed sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.scratch import new_location
from tessera.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a stream of appended files.

    The input may be one Parquet file or a folder of files; with
    ``max_files_per_trigger`` every micro-batch takes that many files, in the
    order they arrived.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(tables_dir, name)).schema


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing that batch only."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that may not exist yet, or have no rows: None in both cases. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows written by :func:`write_batch` (optionally of batches before one id)."""
    df = read_if_written(spark, path)
    if df is not None and before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def merge_snapshot(
    spark: SparkSession,
    path: str,
    batch_id: int,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Fold a micro-batch's changes into a versioned snapshot table.

    The snapshot of batch ``n`` is ``merge(previous snapshot + changes)``
    where the previous snapshot is the newest one written by an earlier
    batch. It is written as version ``n``, so a replayed batch rewrites the
    same version from the same inputs and never counts twice.
    """
    earlier = read_batches(spark, path, before=batch_id)
    base = None
    if earlier is not None:
        last = earlier.agg(F.max("batch_id").alias("b")).first()["b"]
        if last is not None:
            base = earlier.where(F.col("batch_id") == last).drop("batch_id")
    rows = changes if base is None else base.unionByName(changes)
    write_batch(merge(rows), path, batch_id)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version written by :func:`merge_snapshot`."""
    df = read_batches(spark, path)
    if df is None:
        return None
    last = df.agg(F.max("batch_id").alias("b")).first()["b"]
    return df.where(F.col("batch_id") == last).drop("batch_id")


def run_to_end(query_builder, checkpoint: str, spark: SparkSession | None = None, expire_without_data: bool = True) -> None:
    """Start a stream with an ``availableNow`` trigger and wait until it has caught up.

    With ``expire_without_data`` false the query runs no extra batch just to
    advance the watermark and expire state; expired state is then dropped
    by the next batch that brings data. The setting is fixed when the query
    starts, so the session keeps its own value.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key) if spark is not None and not expire_without_data else None
    if previous is not None:
        spark.conf.set(key, "false")
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def locations(spark: SparkSession, purpose: str, out_dir: str | None, checkpoint: str | None):
    """Output and checkpoint folders: the given ones, or fresh ones under the shared root."""
    base = new_location(spark, purpose)
    return (out_dir or f"{base}/out").rstrip("/"), (checkpoint or f"{base}/checkpoint").rstrip("/")
