"""Impression and click logs: de-duplication, labelling and click-through rates.

Rows that share an ``impression_id`` (or a ``click_id``) are copies of one
event, so de-duplication keeps one row per id. An impression is clicked when
some click names it. Both sides are hash-partitioned on ``impression_id`` by
their own aggregation, so the labelling join needs no further shuffle, and
rates are grouped sums with partial aggregation, which keeps hot referrers
and hot ads cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_HOUR

# A row is late when it was logged more than this long after its event time.
LATE_AFTER_MICROS = 2 * MICROS_PER_HOUR


def copies_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies.

    Partitioning by the key and removing equal rows is a hash aggregation
    (``dropDuplicates`` keeps a ``first`` value of string columns and falls
    back to sorting), and its output stays partitioned by the key, so a
    later join or grouping on it needs no further shuffle.
    """
    return df.repartition(*keys).distinct()


def distinct_impressions(impressions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct impressions, keeping only ``columns`` (so the scan reads only those)."""
    return copies_once(impressions.select(*columns) if columns else impressions, ["impression_id"])


def distinct_clicks(clicks: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct clicks, keeping only ``columns`` (so the scan reads only those)."""
    return copies_once(clicks.select(*columns) if columns else clicks, ["click_id"])


def is_late(ts="ts", logged_at="logged_at") -> Column:
    """True when ``logged_at`` is more than two hours after ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    l = F.col(logged_at) if isinstance(logged_at, str) else logged_at
    return (F.unix_micros(l) - F.unix_micros(t)) > F.lit(LATE_AFTER_MICROS)


def clicks_per_impression(clicks: DataFrame) -> DataFrame:
    """``impression_id, clicks``: distinct clicks naming each impression id."""
    return (
        distinct_clicks(clicks, ["click_id", "impression_id"])
        .where(F.col("impression_id").isNotNull())
        .groupBy("impression_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def label_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per distinct impression with its click count and a 0/1 ``clicked`` flag."""
    counts = clicks_per_impression(clicks)
    imps = distinct_impressions(impressions, ["impression_id", "ts", "referrer", "ad_id"])
    n = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    return imps.join(counts, "impression_id", "left").select(
        "impression_id", "ts", "referrer", "ad_id", n.alias("clicks"), (n > 0).cast("int").alias("clicked")
    )


def click_rates(labelled: DataFrame, keys: Sequence[str | Column], flag: str = "clicked", extra=()) -> DataFrame:
    """``keys, impressions, clicks, rate`` (plus ``extra`` aggregates) per group.

    NULL keys form groups of their own.
    """
    out = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.col(flag)).cast("bigint").alias("clicks"),
        *extra,
    )
    return out.withColumn("rate", F.col("clicks").cast("double") / F.col("impressions"))


def enrich_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every distinct click with its impression's referrer, ad and serving time, if any.

    Clicks that name no impression skip the join, where they would all share one key.
    """
    imps = distinct_impressions(impressions, ["impression_id", "referrer", "ad_id", "ts"]).select(
        "impression_id", "referrer", "ad_id", F.col("ts").alias("impression_ts"), F.lit(True).alias("_found")
    )
    c = distinct_clicks(clicks, ["click_id", "impression_id", "ts"]).select(
        "click_id", "impression_id", F.col("ts").alias("click_ts")
    )
    named = c.where(F.col("impression_id").isNotNull()).join(imps, "impression_id", "left")
    return named.unionByName(c.where(F.col("impression_id").isNull()), allowMissingColumns=True).select(
        "click_id",
        "impression_id",
        "click_ts",
        "referrer",
        "ad_id",
        "impression_ts",
        F.coalesce(F.col("_found"), F.lit(False)).alias("matched"),
    )
