"""Streams that keep a table current while rows arrive.

* :func:`impression_dedup_stream` -- copy the impression log into a table
  holding each impression id once, whatever its lateness or copies.
* :func:`dot_product_stream` -- per-dataset dot products of vector-pair lines.
* :func:`sparse_product_stream` -- the products ``g/a * g/b`` of the cell
  groups, kept as per-batch increments ``dA * B + A' * dB`` as cells arrive.

De-duplication uses Spark's streaming ``dropDuplicates``: its state keeps
the keys seen so far in the checkpoint (no event time bounds these keys, so
the state grows with the number of distinct ids; a RocksDB state store keeps
it on disk). Outputs are written per micro-batch id, so a replayed batch
overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators.lines import parse_pair_lines
from tessera.sources.tables import TableSet
from tessera.streaming.io import (
    latest_snapshot,
    locations,
    merge_snapshot,
    read_batches,
    run_to_end,
    stream_table,
    table_schema,
    write_batch,
)


def impression_dedup_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every distinct impression once, with its fields as stored; no row is dropped for lateness."""
    out, ckpt = locations(spark, "impression-dedup", out_dir, checkpoint)
    imps = stream_table(spark, tables_dir, "impressions", table_schema(spark, tables_dir, "impressions"), max_files_per_trigger)
    unique = imps.dropDuplicates(["impression_id"])
    run_to_end(unique.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)), ckpt)
    rows = read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], table_schema(spark, tables_dir, "impressions"))
    return rows.drop("batch_id")


def _dot_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("bad_lines").alias("bad_lines"), F.sum("sum_xy").alias("sum_xy")
    )


def _dot_handler(out: str):
    def handle(df: DataFrame, batch_id: int) -> None:
        parsed = parse_pair_lines(df, distinct=False)
        changes = parsed.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(~F.col("valid")).alias("bad_lines"),
            F.coalesce(F.sum(F.col("x") * F.col("y")), F.lit(0.0)).alias("sum_xy"),
        )
        merge_snapshot(df.sparkSession, out, batch_id, changes, _dot_merge)

    return handle


def dot_product_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per dataset: distinct lines, invalid lines and the dot product (NULL once a line is invalid)."""
    out, ckpt = locations(spark, "dot-stream", out_dir, checkpoint)
    lines = stream_table(spark, tables_dir, "pair_lines", table_schema(spark, tables_dir, "pair_lines"), max_files_per_trigger)
    unique = lines.dropDuplicates(["file", "line_no"])
    run_to_end(unique.writeStream.foreachBatch(_dot_handler(out)), ckpt)
    snap = latest_snapshot(spark, out)
    if snap is None:
        return spark.createDataFrame([], "dataset string, n_lines long, bad_lines long, dot double")
    return snap.select(
        "dataset",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.when(F.col("bad_lines") == 0, F.col("sum_xy")).alias("dot"),
    )


def _sum_cells(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("v").alias("v"))


def _product_handler(info: DataFrame, out: str):
    fits = C.group_shapes(info, "a", "b").where("fits").select("group_name")

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        classified = C.classify_cells(df, info)
        write_batch(classified.where(F.col("reason") != C.OK).select("matrix", "i", "j", "v", "reason"), f"{out}/quarantine", batch_id)
        valid = classified.where(F.col("reason") == C.OK).select("matrix", "i", "j", "v")
        write_batch(_sum_cells(valid, ["matrix", "i", "j"]), f"{out}/cells", batch_id)
        # Read again, so that the products below don't add up the batch's cells anew.
        stored = read_batches(spark, f"{out}/cells")
        if stored is None:
            return
        new_cells = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = read_batches(spark, f"{out}/cells", before=batch_id)
        old = None if earlier is None or earlier.isEmpty() else _sum_cells(earlier, ["matrix", "i", "j"])
        d_a = C.group_operand(new_cells, "a").join(fits, "group_name", "left_semi")
        d_b = C.group_operand(new_cells, "b").join(fits, "group_name", "left_semi")
        a_after = d_a if old is None else _sum_cells(
            C.group_operand(old, "a").join(fits, "group_name", "left_semi").unionByName(d_a), ["group_name", "i", "j"]
        )
        delta = C.matmul_cells(a_after, d_b, ["group_name"])
        if old is not None:
            # Only inner indices touched by the new A cells matter for dA * B_before.
            touched = d_a.select("group_name", F.col("j").alias("i")).distinct()
            b_before = C.group_operand(old, "b").join(fits, "group_name", "left_semi").join(touched, ["group_name", "i"], "left_semi")
            delta = _sum_cells(delta.unionByName(C.matmul_cells(d_a, b_before, ["group_name"])), ["group_name", "i", "j"])
        write_batch(delta, f"{out}/product", batch_id)

    return handle


def sparse_product_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Products of ``g/a`` and ``g/b`` per cell group, kept current as cells arrive.

    Each batch quarantines invalid cells and writes, under its batch id,
    only its own changes: its valid cells (repeats added) and the product
    increment ``dA * B_before + A_after * dB``. The operands and the product
    are the sums of these increments, so a batch costs work in proportion to
    what it touches, and a replayed batch rewrites the same increments.
    """
    out, ckpt = locations(spark, "sparse-product-stream", out_dir, checkpoint)
    info = TableSet(spark, tables_dir).matrix_info
    cells = stream_table(spark, tables_dir, "matrix_cells", table_schema(spark, tables_dir, "matrix_cells"), max_files_per_trigger)
    run_to_end(cells.writeStream.foreachBatch(_product_handler(info, out)), ckpt)
    increments = read_batches(spark, f"{out}/product")
    if increments is None:
        return spark.createDataFrame([], "group_name string, i long, j long, v double")
    first, last = increments.agg(F.min("batch_id"), F.max("batch_id")).first()
    # One increment has every entry once.
    product = increments if first == last else _sum_cells(increments, ["group_name", "i", "j"])
    return product.select("group_name", "i", "j", "v")
