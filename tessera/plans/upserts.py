"""Tables kept current by idempotent merges of newly arrived input.

* :func:`daily_ctr_upsert` -- daily click-through rates per referrer and
  ad. Each run recomputes every UTC day touched by newly arrived
  impressions or clicks (a click can change the day of its impression) and
  replaces exactly those day partitions of the target table (dynamic
  partition overwrite). A rerun recomputes the same days from the same
  input and writes the same rows, so nothing is ever counted twice. How far
  each log has been merged is kept beside the target, where the next run
  goes on.
* :func:`cell_store_merge` -- a compacted cell table that absorbs batches of
  new cell rows. Each batch is checked, its invalid rows quarantined, and a
  new version of the store is written under the batch id; merging a batch id
  that is already in the store has no effect, and an older unseen id is
  refused, so reruns and restarts never add a batch twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators import cells as C
from tessera.operators import clicks as K
from tessera.sources.scratch import new_location, write_scratch
from tessera.sources.tables import TableSet
from tessera.streaming.io import latest_snapshot, read_batches, read_if_written, write_batch


def _arrived(df: DataFrame, since, until) -> DataFrame:
    if since is not None:
        df = df.where(F.col("logged_at") > F.lit(since).cast("timestamp"))
    if until is not None:
        df = df.where(F.col("logged_at") <= F.lit(until).cast("timestamp"))
    return df


def daily_rates(impressions: DataFrame, clicks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``day, referrer, ad_id, impressions, clicks, rate`` for the given UTC days (all if None)."""
    imps = K.distinct_impressions(impressions, ["impression_id", "ts", "referrer", "ad_id"]).withColumn("day", utc_date("ts"))
    if days is not None:
        imps = imps.join(days, "day", "left_semi")
    labelled = K.label_impressions(imps, clicks).withColumn("day", utc_date("ts"))
    return K.click_rates(labelled, ["day", "referrer", "ad_id"]).select(
        "day", "referrer", "ad_id", "impressions", "clicks", "rate"
    )


def _merged_until(spark: SparkSession, target: str) -> dict[str, datetime | None]:
    """The latest arrival in each log that the target table has taken in, None if none."""
    merged = read_if_written(spark, f"{target}.merged")
    return {log: None if merged is None else merged.agg(F.max(log)).first()[0] for log in ("impressions", "clicks")}


def upsert_daily_ctr(
    spark: SparkSession,
    impressions: DataFrame,
    clicks: DataFrame,
    target: str,
    since=None,
    until=None,
) -> None:
    """Merge input logged in ``(since, until]`` into the day-partitioned ``target`` table.

    Without ``since``, each log goes on at the latest arrival merged before,
    whose rows are merged again in case some of them came later. Rates use
    every impression and click logged up to ``until``; only days touched by
    newer rows are rewritten. Progress is stored after the rates, so a run that
    stops in between is repeated by the next one, with the same result.
    """
    merged = _merged_until(spark, target)
    after = {log: since if since is not None else last and last - timedelta(microseconds=1) for log, last in merged.items()}
    imps_now = _arrived(impressions, None, until)
    clicks_now = _arrived(clicks, None, until)
    new_imps = _arrived(impressions, after["impressions"], until)
    new_clicks = _arrived(clicks, after["clicks"], until).where(F.col("impression_id").isNotNull())
    touched = new_imps.select(utc_date("ts").alias("day")).unionByName(
        new_clicks.select("impression_id")
        .join(imps_now.select("impression_id", "ts"), "impression_id")
        .select(utc_date("ts").alias("day"))
    ).distinct()
    # Read before the rates are written: rows that arrive meanwhile belong to the next run.
    latest = [log.agg(F.max("logged_at").alias(name)) for name, log in (("impressions", imps_now), ("clicks", clicks_now))]
    seen = write_scratch(latest[0].unionByName(latest[1], allowMissingColumns=True), "merged-until")
    rates = daily_rates(imps_now, clicks_now, touched)
    (
        rates.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )
    seen.write.mode("append").parquet(f"{target}.merged")


def read_daily_ctr(spark: SparkSession, target: str) -> DataFrame:
    rates = read_if_written(spark, target)
    if rates is None:
        return spark.createDataFrame([], "day date, referrer string, ad_id long, impressions long, clicks long, rate double")
    return rates.select(F.col("day").cast("date").alias("day"), "referrer", "ad_id", "impressions", "clicks", "rate")


def daily_ctr_upsert(
    spark: SparkSession, tables_dir: str, target: str | None = None, since=None, until=None
) -> DataFrame:
    """Merge what is new in the logs into a daily rate table and return the table's content."""
    t = TableSet(spark, tables_dir)
    path = (target or new_location(spark, "daily-ctr")).rstrip("/")
    upsert_daily_ctr(spark, t.impressions, t.click_log, path, since=since, until=until)
    return read_daily_ctr(spark, path)


def _merged_batches(spark: SparkSession, store: str) -> set:
    rows = read_batches(spark, f"{store}/versions")
    if rows is None:
        return set()
    return {r["batch_id"] for r in rows.select("batch_id").distinct().collect()}


def merge_cell_batch(spark: SparkSession, batch: DataFrame, info: DataFrame, store: str, batch_id: int) -> bool:
    """Upsert one batch of cell rows into the store; return False when it was already merged.

    Raises ``ValueError`` for a batch id older than the newest merged one that
    was never merged, since applying it now would reorder history.
    """
    merged = _merged_batches(spark, store)
    if batch_id in merged:
        return False
    if merged and batch_id < max(merged):
        raise ValueError(f"batch {batch_id} is older than merged batch {max(merged)}")
    classified = C.classify_cells(batch, info)
    write_batch(classified.where(F.col("reason") != C.OK).select("matrix", "i", "j", "v", "reason"), f"{store}/quarantine", batch_id)
    changes = C.compact_cells(classified.where(F.col("reason") == C.OK).select("matrix", "i", "j", "v"))
    base = latest_snapshot(spark, f"{store}/versions")
    rows = changes if base is None else base.unionByName(changes)
    merged_rows = rows.groupBy("matrix", "i", "j").agg(F.sum("v").alias("v"), F.sum("entries").alias("entries"))
    write_batch(merged_rows, f"{store}/versions", batch_id)
    return True


def read_cell_store(spark: SparkSession, store: str) -> DataFrame | None:
    snap = latest_snapshot(spark, f"{store}/versions")
    if snap is None:
        return None
    return snap.select("matrix", "i", "j", "v", F.col("entries").cast("bigint").alias("entries"))


def cell_store_merge(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the cell table as one batch into a compacted cell store and return the store."""
    t = TableSet(spark, tables_dir)
    path = store or new_location(spark, "cell-store")
    merge_cell_batch(spark, t.matrix_cells, t.matrix_info, path, batch_id)
    out = read_cell_store(spark, path)
    if out is None:
        return spark.createDataFrame([], "matrix string, i long, j long, v double, entries long")
    return out
