"""Click-through-rate jobs over the ad logs (``impressions``, ``click_log``).

The core job labels each distinct impression as clicked or not and groups
the labels by referrer and ad. Its variants group by ad, by referrer or by a
normalised referrer host; the checking jobs sort clicks into usable and
orphaned ones and report the quality of both logs per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.referrer import referrer_host
from tessera.functions.text import split_fields
from tessera.functions.time import seconds_between, utc_date
from tessera.operators import clicks as K
from tessera.operators.best_products import best_products
from tessera.operators.cells import transpose
from tessera.operators.lines import distinct_lines
from tessera.sources.scratch import write_scratch
from tessera.sources.tables import TableSet
from tessera.sources.writers import write_table, write_text_lines


def _logs(spark: SparkSession, tables_dir: str):
    t = TableSet(spark, tables_dir)
    return t.impressions, t.click_log


def label_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct impression with its referrer, ad, click count and 0/1 clicked flag."""
    imps, clicks = _logs(spark, tables_dir)
    return K.label_impressions(imps, clicks)


def write_labelled_impressions(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the labelled impressions as a table, replacing any earlier output."""
    write_table(label_impressions(spark, tables_dir), out_path)


def ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per (referrer, ad_id) as stored, NULLs being groups of their own."""
    return K.click_rates(label_impressions(spark, tables_dir), ["referrer", "ad_id"]).select(
        "referrer", "ad_id", "impressions", "clicks", "rate"
    )


def run_ctr_job(spark: SparkSession, tables_dir: str, labels_path: str, rates_path: str) -> None:
    """Two stages: write labelled impressions, then rates computed from that table.

    The second stage reads what the first wrote, so it starts only after the
    first has succeeded, and a failed second stage can be rerun alone.
    """
    labelled = label_impressions(spark, tables_dir).select("referrer", "ad_id", "clicked")
    write_table(labelled, labels_path)
    stored = spark.read.parquet(labels_path)
    write_table(K.click_rates(stored, ["referrer", "ad_id"]), rates_path)


def ctr_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate of every ad over all referrers, with its number of referrers."""
    out = K.click_rates(
        label_impressions(spark, tables_dir), ["ad_id"], extra=[F.count_distinct("referrer").alias("referrers")]
    )
    return out.select("ad_id", "impressions", "clicks", "rate", "referrers")


def ctr_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate of every referrer over all its ads, with its number of ads."""
    out = K.click_rates(label_impressions(spark, tables_dir), ["referrer"], extra=[F.count_distinct("ad_id").alias("ads")])
    return out.select("referrer", "impressions", "clicks", "rate", "ads")


def ctr_by_referrer_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per normalised referrer host and ad."""
    labelled = label_impressions(spark, tables_dir).withColumn("host", referrer_host("referrer"))
    return K.click_rates(labelled, ["host", "ad_id"]).select("host", "ad_id", "impressions", "clicks", "rate")


def parse_label_lines(label_lines: DataFrame) -> DataFrame:
    """``referrer, ad_id, flag, accepted`` per distinct line of ``referrer<TAB>ad_id<TAB>flag``."""
    lines = distinct_lines(label_lines)
    fields = split_fields("line")
    return lines.select(
        "file",
        "line_no",
        F.try_element_at(fields, F.lit(1)).alias("referrer"),
        F.try_element_at(fields, F.lit(2)).alias("ad_id"),
        F.try_element_at(fields, F.lit(3)).alias("flag"),
        (F.size(fields) >= 2).alias("accepted"),
    )


def ctr_from_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per (referrer, ad_id) text key; only a flag of exactly ``1`` is a click."""
    parsed = parse_label_lines(TableSet(spark, tables_dir).label_lines).where("accepted")
    clicked = F.coalesce(F.col("flag") == F.lit("1"), F.lit(False))
    out = parsed.groupBy("referrer", "ad_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(clicked).alias("clicks")
    )
    return out.withColumn("rate", F.col("clicks").cast("double") / F.col("lines"))


def run_ctr_from_labels_job(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write ``referrer<TAB>ad_id<TAB>rate`` lines; return the number of rejected lines."""
    rates = ctr_from_labels_job(spark, tables_dir)
    line = F.concat_ws("\t", F.coalesce("referrer", F.lit("")), F.coalesce("ad_id", F.lit("")), F.col("rate").cast("string"))
    write_text_lines(rates.withColumn("line", line), out_dir, "line", order_by=["referrer", "ad_id"])
    parsed = parse_label_lines(TableSet(spark, tables_dir).label_lines)
    return parsed.where(~F.col("accepted")).count()


def enrich_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct click with its impression's referrer, ad and serving time, unmatched ones kept."""
    imps, clicks = _logs(spark, tables_dir)
    return K.enrich_clicks(clicks, imps)


def write_enriched_clicks(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the enriched clicks as a table, replacing any earlier output."""
    write_table(enrich_clicks(spark, tables_dir), out_path)


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the click: distinct clicks, orphans (no impression) and NULL ids."""
    enriched = enrich_clicks(spark, tables_dir)
    out = enriched.groupBy(utc_date("click_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(~F.col("matched")).alias("orphans"),
        F.count_if(F.col("impression_id").isNull()).alias("null_ids"),
    )
    return out.withColumn("share", F.col("orphans").cast("double") / F.col("clicks"))


def validate_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct click with a reason: null_impression, orphan, before_impression or ok."""
    enriched = enrich_clicks(spark, tables_dir)
    reason = (
        F.when(F.col("impression_id").isNull(), F.lit("null_impression"))
        .when(~F.col("matched"), F.lit("orphan"))
        .when(F.col("click_ts") < F.col("impression_ts"), F.lit("before_impression"))
        .otherwise(F.lit("ok"))
    )
    return enriched.select("click_id", "impression_id", reason.alias("reason"))


def run_validate_click_log(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write usable clicks to a clean table and the others, with their reason, to quarantine."""
    _, clicks = _logs(spark, tables_dir)
    checked = validate_click_log(spark, tables_dir).select("click_id", "reason")
    rows = K.distinct_clicks(clicks).join(checked, "click_id")
    write_table(rows.where(F.col("reason") == "ok").drop("reason"), clean_path)
    write_table(rows.where(F.col("reason") != "ok"), quarantine_path)


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and UTC day: rows, distinct ids, late rows and rows missing fields."""
    imps, clicks = _logs(spark, tables_dir)
    i = imps.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("impression_id").alias("distinct_ids"),
        F.count_if(K.is_late()).alias("late_rows"),
        F.count_if(F.col("referrer").isNull() | F.col("ad_id").isNull()).alias("null_rows"),
    ).select(F.lit("impressions").alias("log"), "*")
    c = clicks.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("click_id").alias("distinct_ids"),
        F.count_if(K.is_late()).alias("late_rows"),
        F.count_if(F.col("impression_id").isNull()).alias("null_rows"),
    ).select(F.lit("clicks").alias("log"), "*")
    return i.unionByName(c)


def click_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from impression to click for every distinct click that names an impression."""
    enriched = enrich_clicks(spark, tables_dir).where("matched")
    return enriched.select(seconds_between("click_ts", "impression_ts").alias("delay_s"))


# Quantiles of the click delay that guide the choice of attribution windows.
DELAY_QUANTILES = (0.5, 0.9, 0.99)


def click_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the click delay (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in DELAY_QUANTILES])
    approx = click_delays(spark, tables_dir).agg(
        F.percentile_approx("delay_s", qs, accuracy).alias("values"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0)
    return approx.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("delay_s"))).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.delay_s").alias("delay_s")
    )


def approx_distinct_ads_per_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ads per referrer, counted exactly.

    Sketches are cheap but miss a relative error bound at small counts, where
    one collision is a large share. Each task ships a (referrer, ad) pair at
    most once and the pairs are spread by both columns, so no referrer is too
    large for an exact count.
    """
    pairs = _logs(spark, tables_dir)[0].select("referrer", "ad_id").distinct()
    return pairs.groupBy("referrer").agg(F.count("ad_id").alias("ads"))


# Referrers at or above this share of all impressions are heavy hitters.
HEAVY_SHARE = 0.01


def heavy_hitter_referrers(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Referrers with at least ``share`` of all distinct impressions, with their counts.

    Counts are exact (a grouped count with partial aggregation); the total
    is a one-row aggregate joined back on a constant key.
    """
    imps = K.distinct_impressions(_logs(spark, tables_dir)[0], ["impression_id", "referrer"])
    per_ref = imps.groupBy("referrer").agg(F.count(F.lit(1)).alias("impressions"))
    total = imps.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(0))
    joined = per_ref.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    keep = (
        F.col("referrer").isNotNull()
        & (F.col("referrer") != F.lit(""))
        & (F.col("impressions") >= F.lit(share) * F.col("_n"))
    )
    return joined.where(keep).select(
        "referrer", "impressions", (F.col("impressions").cast("double") / F.col("_n")).alias("share")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL user is one user)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def events_view_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate from a generic event log.

    Views are impressions; a click belongs to the same user's latest view at
    or before it, ordering by ``ts`` then ``event_id``. Rather than one
    window over each user's whole history (one task for a very active
    user), events are cut into (user, hour) buckets: the latest view inside a
    bucket comes from a window over the bucket, and a click without an
    earlier view in its bucket takes the last view of the user's previous
    buckets, from a small table of one row per bucket. Buckets are hours of
    ``ts``, so even one very active user is spread over many tasks.
    """
    events = TableSet(spark, tables_dir).events.where(F.col("event_type").isin("view", "click"))
    ev = events.select(
        "event_id",
        "user_id",
        "ts",
        "props",
        F.col("event_type"),
        F.coalesce(F.date_trunc("hour", "ts").cast("timestamp_ntz"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("bucket"),
    )
    is_view = F.col("event_type") == "view"
    view_id = F.when(is_view, F.col("event_id"))
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc()]
    upto = Window.partitionBy("user_id", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_last = ev.withColumn("_in_bucket", F.last(view_id, ignorenulls=True).over(upto))

    bucket_last = ev.where(is_view).groupBy("user_id", "bucket").agg(
        F.max_by("event_id", F.struct(F.col("ts"), F.col("event_id"))).alias("_last_view")
    )
    buckets = _join_null_safe(ev.select("user_id", "bucket").distinct(), bucket_last, ["user_id", "bucket"])
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("user_id", "bucket", F.last("_last_view", ignorenulls=True).over(before).alias("_carry"))

    clicks = _join_null_safe(with_last.where(F.col("event_type") == "click"), carry, ["user_id", "bucket"])
    clicked_views = clicks.select(F.coalesce("_in_bucket", "_carry").alias("event_id")).where(
        F.col("event_id").isNotNull()
    ).distinct().withColumn("clicked", F.lit(1))

    views = events.where(F.col("event_type") == "view").select(
        "event_id",
        F.when(F.col("user_id").isNotNull(), F.concat(F.lit("site-"), (F.col("user_id") % 5).cast("string"))).alias("referrer"),
        F.substring(F.nullif(F.regexp_extract("props", r"([0-9]+)", 1), F.lit("")), -1, 1).cast("bigint").alias("ad_id"),
    )
    labelled = views.join(clicked_views, "event_id", "left").withColumn("clicked", F.coalesce("clicked", F.lit(0)))
    return K.click_rates(labelled, ["referrer", "ad_id"]).select("referrer", "ad_id", "impressions", "clicks", "rate")


#: No rounding of a similarity is a larger share of it.
ROUNDING = 1e-12


def similar_ads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every clicked ad, the ``k`` ads whose clicks are spread most alike over referrers.

    The inner products of all ads' click counts are the matrix of clicks by
    referrer times its transpose, of which only the best entries are kept. Ads
    are ranked by squared inner product over squared length, whose whole part and
    remainder are exact, so equally similar ads are ties and go by their ids.
    """
    impressions, clicks = _logs(spark, tables_dir)
    counts = write_scratch(
        K.label_impressions(impressions, clicks).where("clicked = 1 and ad_id is not null and referrer is not null")
        .groupBy("ad_id", "referrer").agg(F.count("*").alias("v")),
        "clicks-by-ad",
    )
    lengths = write_scratch(counts.groupBy("ad_id").agg(F.sum(F.col("v") * F.col("v")).alias("length")), "ad-lengths")
    referrers = write_scratch(counts.select("referrer").distinct().withColumn("j", F.monotonically_increasing_id()), "referrers")
    ads = write_scratch(
        counts.join(referrers, "referrer").join(lengths, "ad_id")
        .select(F.col("ad_id").alias("i"), "j", "v", (1 / F.sqrt(F.col("length").cast("double"))).alias("scale")),
        "ad-clicks",
    )
    itself = lengths.select(F.col("ad_id").alias("i"), F.col("ad_id").alias("j"))
    best_ads = best_products(ads, transpose(ads.select("i", "j", "v")), itself, k, ROUNDING)
    products = best_ads.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("v").cast("long").alias("v"))
    square = F.col("v").cast("decimal(19,0)") * F.col("v").cast("decimal(19,0)")
    pairs = (
        products.join(lengths.select(F.col("ad_id").alias("j"), F.col("length").cast("decimal(19,0)").alias("other")), "j")
        .join(lengths.select(F.col("ad_id").alias("i"), "length"), "i")
        .select(
            F.col("i").alias("ad_id"), F.col("j").alias("neighbor"), F.call_function("div", square, F.col("other")).alias("whole"),
            ((square % F.col("other")).cast("double") / F.col("other").cast("double")).alias("rest"),
            (F.col("v") / F.sqrt(F.col("length").cast("double") * F.col("other").cast("double"))).alias("similarity"),
        )
    )
    best = Window.partitionBy("ad_id").orderBy(F.desc("whole"), F.desc("rest"), "neighbor")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("ad_id", "rank", "neighbor", "similarity")
