"""What the ad logs say beyond plain rates: steadier rates, broken click tracking, ads to try next."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators.best_products import best_products
from tessera.operators.beta_prior import prior_size
from tessera.operators.cells import matmul_cells, transpose
from tessera.operators.clicks import click_rates
from tessera.operators.drops import drop_chance, false_discovery_limit
from tessera.plans.ctr import label_impressions
from tessera.sources.scratch import write_scratch


def smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per referrer and ad, drawn toward the overall rate if the pair was rarely shown.

    The overall rate counts like as many further impressions as the spread of
    all pairs' rates suggests (:func:`tessera.operators.beta_prior.prior_size`).
    """
    groups = write_scratch(click_rates(label_impressions(spark, tables_dir), ["referrer", "ad_id"]), "pair-rates")
    mean, size = prior_size(groups)
    smoothed = F.lit(mean) if math.isinf(size) else (F.col("clicks") + size * mean) / (F.col("impressions") + size)
    return groups.select("referrer", "ad_id", "impressions", "clicks", smoothed.alias("smoothed"))


#: Days before a day that it is compared with, and the share of false alarms to accept.
DAYS_BEFORE = 7
FALSE_ALARMS = 0.05


def click_drop_alarms(spark: SparkSession, tables_dir: str, days: int = DAYS_BEFORE, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Days on which a referrer had too few clicks for chance, given the ``days`` before.

    ``p_value`` is the chance of no more clicked impressions on that day if all
    clicks of the whole period fell on its impressions at random. Days without
    an earlier impression in the period are left out.
    """
    per_day = click_rates(label_impressions(spark, tables_dir).withColumn("day", utc_date("ts")), ["day", "referrer"])
    period = Window.partitionBy("referrer").orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    compared = per_day.select(
        "day", "referrer", "impressions", "clicks", F.sum("impressions").over(period).alias("n"), F.sum("clicks").over(period).alias("k")
    ).where("n > impressions")
    tests = write_scratch(
        compared.select("day", "referrer", "impressions", "clicks", drop_chance("clicks", "impressions", "k", "n").alias("p_value")), "click-drops"
    )
    return tests.withColumn("alarm", F.col("p_value") <= false_discovery_limit(tests, false_alarms))


#: Scores that differ by no more than this share are equal but for rounding.
SAME_SCORE = 1e-9


def ad_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every referrer, the ``k`` ads never shown there that its clicks on similar ads speak for most.

    An ad's score is the sum of the referrer's clicks on all ads, each weighted
    by the cosine between both ads' clicks over referrers. That is a product of
    three matrices. The two that give how much referrers have in common are
    multiplied first; the last product holds nearly every ad for every referrer,
    so only its best entries are kept.
    """
    shown = write_scratch(
        click_rates(label_impressions(spark, tables_dir).where("referrer is not null and ad_id is not null"), ["referrer", "ad_id"])
        .select("referrer", "ad_id", F.col("clicks").cast("double").alias("v")),
        "shown-ads",
    )
    referrers = write_scratch(shown.where("v > 0").select("referrer").distinct().withColumn("j", F.monotonically_increasing_id()), "referrers")
    numbered = write_scratch(shown.join(referrers, "referrer").select(F.col("ad_id").alias("i"), "j", "v"), "numbered-ads")
    clicks = numbered.where("v > 0")
    lengths = clicks.groupBy("i").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    unit = write_scratch(clicks.join(lengths, "i").select("i", "j", (F.col("v") / F.col("length")).alias("v")), "ad-directions")
    common = write_scratch(matmul_cells(transpose(unit), clicks), "common-interest")
    best_ads = best_products(unit.withColumn("scale", F.lit(1.0)), common, numbered.select("i", "j"), k, SAME_SCORE)
    scores = write_scratch(best_ads.join(referrers, "j").select("referrer", F.col("i").alias("ad_id"), F.col("v").alias("score")), "ad-scores")
    # The first k by score alone give a limit that all ads of the result reach, those tied with the last one too.
    best = Window.partitionBy("referrer").orderBy(F.desc("score"))
    limits = scores.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).groupBy("referrer").agg(F.min("score").alias("limit"))
    near = scores.join(limits, "referrer").where(F.col("score") >= F.col("limit") * (1 - SAME_SCORE))
    lower = F.coalesce(F.col("score") < F.lag("score").over(best) * (1 - SAME_SCORE), F.lit(False))
    level = F.sum(F.col("lower").cast("int")).over(best)
    ranked = near.withColumn("lower", lower).withColumn("level", level)
    rank = F.row_number().over(Window.partitionBy("referrer").orderBy("level", "ad_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("referrer", "rank", "ad_id", "score")
