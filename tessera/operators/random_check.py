"""Check a stored matrix product with random vectors instead of multiplying again.

If C = A * B, then C r = A (B r) for every vector r, and both sides cost no
more than reading the matrices once. Entries of r are drawn from [1, 2) by a
hash of their position, so any task can work them out and no vector is joined.
A row of C with one wrong cell always shows. In a row with several, the errors
could cancel each other, but hardly for several vectors at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTORS = 4
#: Sums of doubles may differ by so much of the sum of absolute values.
ROUNDING = 1e-10
#: Errors from so many times ROUNDING on are found with the chance below.
LEAST_ERROR = 1000.0
#: One vector misses a row if the sum of its errors falls within ROUNDING of
#: zero; the entry at the largest error is uniform on an interval of length 1.
MISS_CHANCE = (2 / LEAST_ERROR) ** VECTORS


def _entry(position: str, k: int) -> Column:
    return 1 + F.xxhash64(F.lit(k), F.col(position)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def _row_sums(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row times every random vector as ``s0, s1, ...``, and its absolute values as ``size``."""
    sums = [F.sum(F.col("v") * _entry("j", k)).alias(f"s{k}") for k in range(VECTORS)]
    return cells.groupBy(*keys, "i").agg(*sums, (2 * F.sum(F.abs("v"))).alias("size"))


def wrong_product_rows(a: DataFrame, b: DataFrame, product: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows ``keys, i, miss_chance`` of ``product`` that are not those of ``a * b``.

    All three are cells ``keys, i, j, v``, one per place; absent cells are
    zero. A row counts as wrong if a cell is off by more than rounding, or if
    anything in it is not finite. ``miss_chance`` bounds the chance that a row
    as wrong as that goes unnoticed; right rows are never reported.
    """
    keys = list(keys)
    inner = _row_sums(b, keys).withColumnRenamed("i", "j")
    names = [f"s{k}" for k in range(VECTORS)]
    expected = (
        a.join(inner, [*keys, "j"]).groupBy(*keys, "i")
        .agg(*[F.sum(F.col("v") * F.col(s)).alias(f"_{s}") for s in names], F.sum(F.abs("v") * F.col("size")).alias("_size"))
    )
    both = _row_sums(product, keys).join(expected, [*keys, "i"], "full").fillna(0.0, [*names, "size", *[f"_{s}" for s in names], "_size"])
    allowed = ROUNDING * (F.col("size") + F.col("_size"))
    apart = F.greatest(*[F.abs(F.col(s) - F.col(f"_{s}")) for s in names])
    # Spark holds NaN to be larger than any number, and infinity less infinity is NaN.
    finite = allowed < float("inf")
    return both.where(~finite | (apart > allowed)).select(*keys, "i", F.lit(MISS_CHANCE).alias("miss_chance"))


def product_verdicts(groups: DataFrame, wrong: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every group of ``keys`` with its number of ``wrong_rows``, 0 for right products."""
    counts = wrong.groupBy(*keys).agg(F.count("*").alias("wrong_rows"))
    return groups.select(*keys).distinct().join(counts, list(keys), "left").fillna(0, ["wrong_rows"])
