"""Hourly click-through rates that are published once, when nothing can change them any more.

Each micro-batch adds its own counts per hour and referrer to a table of
increments, together with the latest arrival time seen in either log. Rows
arrive in the order they were logged, late ones are dropped after two hours,
and a click counts for an hour. So a window's rates are final once both logs
have come two hours past its end less that hour of serving; its increments are
then added up and written to the table of final rates, and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_HOUR, utc_hour
from tessera.streaming.attribution import rate_deltas
from tessera.streaming.io import locations, read_batches, run_to_end, stream_table, table_schema, write_batch

LATENESS_HOURS = 2
#: From a window's start: its own hour, and the hour in which clicks still count.
OPEN_HOURS = 2

RATES = "window_start timestamp, referrer string, impressions long, clicks long, rate double, is_final boolean"
LOGS = {"impressions": "impressions_seen", "click_log": "clicks_seen"}


def _with_arrivals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The counts to add per window and referrer, and rows that only say when something was logged."""
    rows = rate_deltas(spark, tables_dir, max_files_per_trigger).select(
        utc_hour("impression_ts").alias("window_start"), "referrer", "impressions", "clicks"
    )
    for name, seen in LOGS.items():
        log = stream_table(spark, tables_dir, name, table_schema(spark, tables_dir, name), max_files_per_trigger)
        rows = rows.unionByName(log.select(F.col("logged_at").alias(seen)), allowMissingColumns=True)
    return rows


def _closed_before(increments: DataFrame) -> int | None:
    """Windows that start at or before this time, in microseconds, are final; None if none are."""
    seen = tuple(increments.agg(*[F.unix_micros(F.max(c)).alias(c) for c in LOGS.values()]).first())
    if None in seen:
        return None
    return min(seen) - (LATENESS_HOURS + OPEN_HOURS) * MICROS_PER_HOUR


def _rates(increments: DataFrame, final: bool) -> DataFrame:
    summed = increments.groupBy("window_start", "referrer").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return summed.withColumn("rate", F.col("clicks") / F.col("impressions")).withColumn("is_final", F.lit(final))


def _publish(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store a batch's increments, then the windows that it closes; a repeated batch replaces both."""
    spark = batch.sparkSession
    totals = [*[F.sum(c).alias(c) for c in ("impressions", "clicks")], *[F.max(c).alias(c) for c in LOGS.values()]]
    write_batch(batch.groupBy("window_start", "referrer").agg(*totals), f"{out}/increments", batch_id)
    known = read_batches(spark, f"{out}/increments", before=batch_id + 1)
    closed = _closed_before(known)
    if closed is None:
        return
    start = F.unix_micros("window_start")
    now = known.where(start <= closed)
    earlier = _closed_before(known.where(F.col("batch_id") < batch_id))
    if earlier is not None:
        now = now.where(start > earlier)
    write_batch(_rates(now, final=True), f"{out}/final", batch_id)


def closed_hourly_windows(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Click-through rate per UTC hour of serving time and referrer, with ``is_final`` once it can no longer change.

    Final rates come from the table that they were published to, the others
    from the increments so far. With the same ``out_dir`` and ``checkpoint``, a
    later call goes on where an earlier one ended.
    """
    out, progress = locations(spark, "final-windows", out_dir, checkpoint)
    stream = _with_arrivals(spark, tables_dir, max_files_per_trigger)
    # A batch without rows would publish nothing: windows close by what was logged, not by expired state.
    run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: _publish(batch, batch_id, out)), progress, spark, expire_without_data=False)
    known, final = read_batches(spark, f"{out}/increments"), read_batches(spark, f"{out}/final")
    if known is None:
        return spark.createDataFrame([], RATES)
    closed = _closed_before(known)
    open_ = _rates(known.where("window_start is not null").where(F.lit(True) if closed is None else F.unix_micros("window_start") > closed), final=False)
    return open_ if final is None else final.drop("batch_id").unionByName(open_)


def hourly_ctr_windows(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Click-through rate of every UTC hour of serving time and referrer so far.

    Windows are published to ``<out_dir>/final`` as by :func:`closed_hourly_windows`.
    The result adds up all increments, so it also has rows from files that were
    read out of order, after their windows had become final.
    """
    out, progress = locations(spark, "hourly-windows", out_dir, checkpoint)
    closed_hourly_windows(spark, tables_dir, out, progress, max_files_per_trigger)
    known = read_batches(spark, f"{out}/increments")
    rates = spark.createDataFrame([], RATES) if known is None else _rates(known.where("window_start is not null"), final=False)
    return rates.drop("is_final")
