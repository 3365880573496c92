"""How strongly to draw the rates of small groups toward the overall rate.

The true rates of all groups are taken as draws from one beta distribution
whose mean is the overall rate. Its size ``s``, worth that many impressions, is
the one under which the observed clicks are likeliest.

The likelihood against that of equal rates everywhere (s without end) is a sum
of ``log(1 + i / (m * s))`` over whole numbers ``i``, each counted once for
every group with more than ``i`` clicks (m is the mean), non-clicks (1 - m) or,
subtracted, impressions (1). Spark counts the groups per ``i`` once. Each round
then evaluates a whole grid of sizes in one aggregation and goes on between the
two sizes around the maximum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.scratch import write_scratch

#: Sizes per round, and the step between the logarithms of two sizes at which the search ends.
GRID = 32
PRECISION = 1e-3

#: Whole numbers made from one row at a time.
BLOCK = 4096


def _terms(groups: DataFrame, mean: float) -> DataFrame:
    """``t, weight``: the likelihood ratio's logarithm is the sum of ``weight * log(1 + t / s)``.

    Every different count is written out once, and together the different
    counts of groups cannot exceed the number of impressions.
    """
    counts = F.explode(F.array(*[
        F.struct(n.alias("n"), F.lit(m).alias("m"), F.lit(sign).alias("sign"))
        for n, m, sign in (
            (F.col("clicks"), mean, 1), (F.col("impressions") - F.col("clicks"), 1 - mean, 1), (F.col("impressions"), 1.0, -1),
        )
    ]))
    different = groups.select(counts.alias("c")).select("c.*").where("n > 1").groupBy("m", "sign", "n").agg(F.count("*").alias("groups"))
    blocks = different.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") - 1, F.lit(BLOCK).cast("long"))).alias("first"))
    numbers = blocks.select("*", F.explode(F.sequence("first", F.least(F.col("first") + BLOCK - 1, F.col("n") - 1))).alias("i"))
    return numbers.groupBy("m", "sign", "i").agg(F.sum("groups").alias("groups")).select(
        (F.col("i") / F.col("m")).alias("t"), (F.col("sign") * F.col("groups")).cast("double").alias("weight")
    )


def prior_size(groups: DataFrame) -> tuple[float, float]:
    """The mean rate and the likeliest size of its beta distribution, for groups with ``impressions`` and ``clicks``.

    The size is 0.0 if ever smaller ones are likelier (every group is clicked
    always or never) and infinite if ever larger ones are, if all sizes are
    equally likely, or if the mean is 0 or 1. Without groups the mean is NaN.
    """
    total = groups.agg(
        F.sum("impressions").alias("n"), F.sum("clicks").alias("c"), F.max("impressions").alias("most"),
        F.count_if((F.col("clicks") > 0) & (F.col("clicks") < F.col("impressions"))).alias("mixed"),
    ).first()
    if not total["n"]:
        return math.nan, math.inf
    mean = total["c"] / total["n"]
    if mean in (0.0, 1.0) or total["most"] == 1:
        return mean, math.inf
    if not total["mixed"]:
        return mean, 0.0

    terms = write_scratch(_terms(groups, mean), "likelihood-terms")
    # Outside these sizes every group keeps its own rate or takes the mean.
    low, high = math.log(1e-3 / total["n"]), math.log(1e6 * total["most"])
    first = True
    while True:
        step = (high - low) / (GRID - 1)
        sizes = [math.exp(low + k * step) for k in range(GRID)]
        slope = [F.sum(-F.col("weight") * F.col("t") / (F.col("t") + s)) for s in sizes]
        value = [F.sum(F.col("weight") * F.log1p(F.col("t") / s)) for s in sizes] if first else []
        found = list(terms.agg(*[c.alias(f"c{k}") for k, c in enumerate(slope + value)]).first())
        slopes, values = found[:GRID], found[GRID:]
        if first:
            top = max(range(GRID), key=values.__getitem__)
            if values[top] <= 0 or top == GRID - 1:
                return mean, math.inf
            at = top if slopes[top] > 0 else top - 1
        else:
            at = next((k for k in range(GRID - 1) if slopes[k + 1] <= 0), GRID - 2)
        low, high, first = low + at * step, low + (at + 1) * step, False
        if step < PRECISION:
            up, down = slopes[at], slopes[at + 1]
            return mean, math.exp(low + step * (up / (up - down) if up > down else 0.5))
