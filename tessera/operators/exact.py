"""Dot products that are right to the last bit, whatever the order of their terms.

A double is a whole number of 53 bits times a power of two, so a product of two
is a whole number of 106 bits times one. Spark adds up these whole numbers for
each power, in three parts that fit a decimal, and only the few sums of a group
are put together in the end and rounded once.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the lower part of a 53-bit number, and a power of two below that of any product.
LOW = 27
LEAST_POWER = -2400
#: Signs of infinite products in a group; both stand for NaN.
PLUS, MINUS = 1, 2
NAN_BITS = "7ff8000000000000"


def _whole(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Finite doubles as ``(high * 2**LOW + low) * 2**power``."""
    part, power = np.frexp(x)
    whole = np.ldexp(part, 53).astype(np.int64)
    return whole >> LOW, whole & ((1 << LOW) - 1), power.astype(np.int64) - 53


def _terms(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    """The exact product of each pair in parts; ``odd`` marks products that are not finite."""
    a, b = x.to_numpy(np.float64), y.to_numpy(np.float64)
    finite = np.isfinite(a) & np.isfinite(b)
    with np.errstate(invalid="ignore"):
        products = np.where(finite, 0.0, a) * np.where(finite, 0.0, b)
    odd = np.select([finite, products == np.inf, products == -np.inf], [0, PLUS, MINUS], PLUS | MINUS)
    (ah, al, ap), (bh, bl, bp) = _whole(np.where(finite, a, 0.0)), _whole(np.where(finite, b, 0.0))
    return pd.DataFrame({"power": ap + bp, "high": ah * bh, "middle": ah * bl + al * bh, "low": al * bl, "odd": odd})


def _rounded(sums: pd.Series, odd: pd.Series) -> pd.DataFrame:
    """The double nearest to each exact total, and its bits."""
    out = []
    for parts, signs in zip(sums, odd, strict=True):
        if signs:
            total = {PLUS: math.inf, MINUS: -math.inf}.get(signs, math.nan)
        else:
            whole = sum(
                ((int(p["high"]) << 2 * LOW) + (int(p["middle"]) << LOW) + int(p["low"])) << (p["power"] - LEAST_POWER) for p in parts
            )
            try:
                total = whole / (1 << -LEAST_POWER)  # dividing whole numbers rounds once, ties to even
            except OverflowError:
                total = math.inf if whole > 0 else -math.inf
        out.append((total, NAN_BITS if math.isnan(total) else struct.pack(">d", total).hex()))
    return pd.DataFrame(out, columns=["dot", "bits"])


def exact_dot(pairs: DataFrame, by: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """``by, n, dot, bits``: the sum of ``x * y`` per group, rounded once to the nearest double.

    ``bits`` is its 64-bit pattern in hexadecimal. No product or partial sum is
    rounded. If products are infinite with one sign, so is the result; with
    both signs or a NaN it is NaN. Pairs with a null are left out.
    """
    terms = F.pandas_udf(_terms, "power long, high long, middle long, low long, odd int")
    rounded = F.pandas_udf(_rounded, "dot double, bits string")
    parts = ["high", "middle", "low"]
    summed = (
        pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .select(*by, terms(F.col(x).cast("double"), F.col(y).cast("double")).alias("t"))
        .groupBy(*by, "t.power")
        .agg(F.count("*").alias("n"), *[F.sum(F.col(f"t.{p}").cast("decimal(20,0)")).alias(p) for p in parts],
             F.bit_or("t.odd").alias("odd"))
    )
    return (
        summed.groupBy(*by)
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("power", *parts)).alias("sums"), F.bit_or("odd").alias("odd"))
        .select(*by, "n", rounded("sums", "odd").alias("r"))
        # Pandas cannot tell NaN from null.
        .select(*by, "n", F.coalesce("r.dot", F.lit(math.nan)).alias("dot"), "r.bits")
    )
