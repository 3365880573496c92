"""Click attribution over the impression and click streams.

Both logs are read as streams and late rows (logged more than two hours
after their event time) are dropped. Each log is de-duplicated within its
watermark, impressions and clicks are joined by impression id where the
click time lies from one minute before to one hour after the impression
time, and the joined rows are de-duplicated per impression. That yields,
exactly once each:

* ``+1 impression`` for every distinct on-time impression;
* ``+1 click`` for the first attributed click of an impression;
* one attribution row per distinct on-time click inside the window.

Everything runs in Spark's own stateful operators (no Python per key), and
state is bounded by the watermarks: the watermark trails the largest event
time by a little more than the two-hour lateness limit, the join keeps an impression until the
watermark passes one hour after it, and the de-duplication state expires
after the lateness limit. Rows arrive in ``logged_at`` order and an on-time
row is logged within two hours of its event time, so no on-time row is ever
older than the watermark, and the totals after all input are the same
however the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import seconds_between
from tessera.operators.clicks import is_late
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

# Spark drops rows at the watermark as well as behind it, and a row logged exactly
# two hours late is on time, so the watermark trails a little further behind.
LATENESS = "2 hours 1 second"
# Attribution window: a click counts from this long before to this long after its impression.
CLICK_BEFORE = "1 minute"
CLICK_AFTER = "1 hour"


def _on_time_streams(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None):
    imps = stream_table(spark, tables_dir, "impressions", table_schema(spark, tables_dir, "impressions"), max_files_per_trigger)
    clicks = stream_table(spark, tables_dir, "click_log", table_schema(spark, tables_dir, "click_log"), max_files_per_trigger)
    i = (
        imps.where(~is_late())
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["impression_id"])
        .select("impression_id", F.col("ts").alias("impression_ts"), "referrer", "ad_id")
    )
    c = (
        clicks.where(~is_late() & F.col("impression_id").isNotNull())
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["click_id"])
        .select("click_id", F.col("impression_id").alias("click_impression_id"), F.col("ts").alias("click_ts"))
    )
    return i, c


def _attributed(i: DataFrame, c: DataFrame) -> DataFrame:
    window = F.expr(
        f"click_impression_id = impression_id "
        f"AND click_ts >= impression_ts - INTERVAL {CLICK_BEFORE} "
        f"AND click_ts <= impression_ts + INTERVAL {CLICK_AFTER}"
    )
    return i.join(c, window)


def rate_deltas(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``referrer, ad_id, impression_ts, impressions, clicks`` increments, each fact once."""
    i, c = _on_time_streams(spark, tables_dir, max_files_per_trigger)
    first_clicks = (
        _attributed(i, c)
        .select("impression_id", "impression_ts", "referrer", "ad_id")
        .dropDuplicatesWithinWatermark(["impression_id"])
    )
    imp_rows = i.select("referrer", "ad_id", "impression_ts", F.lit(1).alias("impressions"), F.lit(0).alias("clicks"))
    click_rows = first_clicks.select(
        "referrer", "ad_id", "impression_ts", F.lit(0).alias("impressions"), F.lit(1).alias("clicks")
    )
    return imp_rows.unionByName(click_rows)


def attributed_pairs(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every distinct on-time click joined to its impression inside the attribution window."""
    i, c = _on_time_streams(spark, tables_dir, max_files_per_trigger)
    return _attributed(i, c).select(
        "click_id",
        "impression_id",
        "referrer",
        "ad_id",
        "impression_ts",
        "click_ts",
        seconds_between("click_ts", "impression_ts").alias("delay_s"),
    )


def _run(spark, stream: DataFrame, purpose, out_dir, checkpoint, handle) -> str:
    out, ckpt = locations(spark, purpose, out_dir, checkpoint)
    # Every row is given out in the batch that brings it, so none is needed to expire state.
    run_to_end(stream.writeStream.foreachBatch(lambda df, batch_id: handle(df, batch_id, out)), ckpt, spark, expire_without_data=False)
    return out


def _rates(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )


def _with_rate(df: DataFrame, keys) -> DataFrame:
    return df.select(
        *keys,
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        (F.col("clicks").cast("double") / F.col("impressions")).alias("rate"),
    )


def _rate_handler(df: DataFrame, batch_id: int, out: str) -> None:
    keys = ["referrer", "ad_id"]
    counts = df.select(*keys, "impressions", "clicks")
    merge_snapshot(df.sparkSession, f"{out}/rates", batch_id, _rates(counts, keys), lambda rows: _rates(rows, keys))


def ctr_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Click-through rate per (referrer, ad_id) from the streamed logs, late rows dropped,
    clicks counted only within one minute before to one hour after their impression."""
    out = _run(
        spark, rate_deltas(spark, tables_dir, max_files_per_trigger), "ctr-stream", out_dir, checkpoint,
        _rate_handler,
    )
    snap = latest_snapshot(spark, f"{out}/rates")
    if snap is None:
        return spark.createDataFrame([], "referrer string, ad_id long, impressions long, clicks long, rate double")
    return _with_rate(snap, ["referrer", "ad_id"])


def _attributed_handler(df: DataFrame, batch_id: int, out: str) -> None:
    write_batch(df, f"{out}/attributed", batch_id)


def attributed_clicks_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every on-time click joined to its impression when it falls within the attribution window."""
    out = _run(
        spark, attributed_pairs(spark, tables_dir, max_files_per_trigger), "attributed-clicks", out_dir, checkpoint,
        _attributed_handler,
    )
    rows = read_batches(spark, f"{out}/attributed")
    if rows is None:
        return spark.createDataFrame(
            [],
            "click_id long, impression_id long, referrer string, ad_id long, impression_ts timestamp, "
            "click_ts timestamp, delay_s double",
        )
    return rows.drop("batch_id")
