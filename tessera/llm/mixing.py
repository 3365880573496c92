"""Mix sources to target weights by entropy balancing.

Every source gets a target in words. Among all ways to repeat or leave out
documents that meet the targets, the mix stays closest, in relative entropy,
to taking each document once. The convex dual of that problem has one
variable per source; Newton's method solves it on grouped sums over all
documents. The document rates it gives are exponentially tilted and bounded,
and are then rounded to whole copies.

All of it runs on DataFrame functions. The iterations work on counts per
source and document size, so the texts are read once for the counts and once
for the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Newton steps stop at this relative error of every source's words.
TOLERANCE = 1e-9
MAX_STEPS = 100
#: Documents of one source and size are numbered in so many parts.
PARTS = 256
#: Sizes per step of the rounding; only its speed depends on it.
BAND = 256


def weighted_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Add ``target`` to a table of ``(key, source_size)``: shares of the whole by weight.

    Sources take the weights in turn, in the order of their keys' names by
    code point, a null name last. A source's target stops at ``most`` times
    its size; the excess goes to the others by weight.
    """
    spread = sources.repartitionByRange(F.col("key.name").isNull(), "key.name").withColumn("part", F.spark_partition_id()).checkpoint()
    offsets = spread.groupBy("part").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("key.name").isNull(), "key.name")) - 1 + F.col("before")
    given = F.lit([float(w) for w in weights])
    weighted = (
        spread.join(offsets, "part")
        .withColumn("weight", F.element_at(given, (place % len(weights) + 1).cast("int")))
        .drop("part", "count", "before")
        .checkpoint()
    )
    # Raise the level, in words per unit of weight, until no source above its limit is left.
    level, capped = 0.0, None
    limit = most * F.col("source_size")
    while True:
        full = limit <= F.col("weight") * level
        row = weighted.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("full"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open"),
            F.sum(full.cast("int")).alias("n"),
        ).first()
        if row["n"] == capped or not row["open"]:
            break
        level, capped = (row["all"] - row["full"]) / row["open"], row["n"]
    return weighted.withColumn("target", F.least(limit, F.col("weight") * level).cast("double")).drop("weight")


def _balanced_rates(counts: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Add ``rate`` to counts ``(key, size, n)`` so that each source's words meet its target.

    With multiplier m of its source, a document of relative length x has rate
    ``most * e^(m x) / (most - 1 + e^(m x))``: 1 for m = 0, and within 0 and
    ``most`` always. x lies between 0.5 and 1.5, so long documents give way
    or repeat first, but none is ruled out by its length.
    """
    ratio = F.col("target") / F.col("source_size")
    start = F.when(ratio >= most * (1 - 1e-12), F.lit(80.0)).otherwise(F.log(ratio * (most - 1) / (most - ratio)))
    state = (
        targets.where("source_size > 0")
        .withColumn("m", start)
        .withColumn("low", F.least(start / 1.5, start * 2))
        .withColumn("high", F.greatest(start / 1.5, start * 2))
        .withColumn("error", F.when(start == 80.0, 0.0).otherwise(1.0))
    )
    length = 0.5 + F.col("size") / (F.col("size") + F.col("source_size") / F.col("documents"))
    tilt = F.exp(F.col("m") * length)
    rate = most * tilt / (most - 1 + tilt)
    for _ in range(MAX_STEPS):
        state = state.checkpoint()
        if not state.where(F.col("error") > TOLERANCE).limit(1).count():
            break
        words = F.col("n") * F.col("size") * rate
        sums = counts.join(state.select("key", "m", "source_size", "documents"), "key").groupBy("key").agg(
            F.sum(words).alias("words"), F.sum(words * length * (1 - rate / most)).alias("slope")
        )
        over = F.col("words") > F.col("target")
        newton = F.col("m") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        state = (
            state.join(sums, "key")
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("m")))
            .withColumn("high", F.when(over, F.col("m")).otherwise(F.col("high")))
            .withColumn("next", F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("error", F.when(F.col("m") == 80.0, 0.0).otherwise(F.abs(F.col("words") / F.col("target") - 1)))
            .withColumn("m", F.when(F.col("error") > TOLERANCE, F.col("next")).otherwise(F.col("m")))
            .drop("words", "slope", "next")
        )
    else:
        raise RuntimeError(f"the source weights did not settle in {MAX_STEPS} steps")
    return counts.join(state.select("key", "m", "source_size", "documents"), "key").select("key", "size", "n", rate.alias("rate"))


def _whole_copies(rates: DataFrame, most: int) -> DataFrame:
    """Round rates to ``copies`` of all documents of one source and size together.

    Sizes go from long to short; what rounding one size leaves over or short
    is made up for by the next, so a source misses its target by about half of
    its shortest document. A source's sizes are one array, as long as the
    number of different document sizes.
    """
    bands = (
        rates.where("size > 0")
        .groupBy("key", F.floor(F.col("size") / BAND).alias("band"))
        .agg(F.sort_array(F.collect_list(F.struct("size", "n", "rate")), asc=False).alias("sizes"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("band", "sizes")), asc=False).alias("bands"))
    )
    rounded = f"""
        aggregate(bands, struct(0D AS rest, cast(array() AS array<array<struct<size:bigint,copies:bigint>>>) AS done),
          (all, b) -> transform(array(
            aggregate(b.sizes, struct(all.rest AS rest, cast(array() AS array<struct<size:bigint,copies:bigint>>) AS done),
              (acc, s) -> transform(array(
                greatest(0L, least({most}L * s.n, cast(round((acc.rest + s.n * s.rate * s.size) / s.size) AS bigint)))),
                c -> struct(acc.rest + s.n * s.rate * s.size - c * s.size AS rest,
                            array_append(acc.done, struct(s.size AS size, c AS copies)) AS done))[0])),
            one -> struct(one.rest AS rest, array_append(all.done, one.done) AS done))[0],
          all -> flatten(all.done))"""
    return bands.select("key", F.explode(F.expr(rounded)).alias("c")).select("key", "c.size", "c.copies")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with a size in words.

    ``copies`` says how often the mix takes the document, from 0 to ``most``.
    A null source is a source of its own, last in the order of weights; null
    sizes count as 0. Documents without words add nothing and are taken once.
    Of equally long documents, those with smaller ids are repeated or kept
    first; rows that share an id are told apart by the hash of the whole row,
    so reruns agree. Columns that have the new names are replaced. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0).cast("long"))
    row_hash = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind])
    kept = docs.drop("source_size", "target", "copies").columns
    keyed = docs.select(
        F.struct(*kept).alias("row"), F.struct(F.col(source_col).alias("name")).alias("key"), size.alias("size"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).alias("part"), F.col(id_col).alias("id"), row_hash.alias("tie"),
    )
    parts = keyed.groupBy("key", "size", "part").count().checkpoint()
    counts = parts.groupBy("key", "size").agg(F.sum("count").alias("n")).checkpoint()
    sources = counts.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    targets = weighted_targets(sources, weights, most).checkpoint()
    copies = _whole_copies(_balanced_rates(counts, targets, float(most)), most)
    before = F.sum("count").over(Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")
    plan = (
        parts.withColumn("before", before)
        .join(counts, ["key", "size"])
        .join(copies, ["key", "size"], "left")
        .join(targets.select("key", "source_size", "target"), "key")
        .withColumn("copies", F.coalesce("copies", "n"))
        .select("key", "size", "part", "before", "n", "copies", "source_size", "target")
        .checkpoint()
    )
    nth = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("id", "tie")) + F.col("before")
    each = F.floor(F.col("copies") / F.col("n")) + (nth <= F.col("copies") % F.col("n")).cast("int")
    return keyed.join(plan, ["key", "size", "part"]).select(
        "row.*", "source_size", "target", each.cast("int").alias("copies")
    )


def repeat_documents(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Every document as often as ``copies_col`` says, without that column."""
    return mixed.withColumn(copies_col, F.explode(F.array_repeat(F.lit(1), F.col(copies_col)))).drop(copies_col)
