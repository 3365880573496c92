"""Counts that are too low for chance, and how many of them to believe."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.operators._shipping import ship_by_value

ship_by_value(__name__)

#: Factorials up to here are added up, larger ones follow from Stirling's series.
_SMALL = 256
_LOG_FACTORIALS = np.concatenate([[0], np.cumsum(np.log(np.arange(1, _SMALL, dtype=np.longdouble)))])


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """In extended precision, since the differences of large logarithms are what counts."""
    x = np.maximum(n, _SMALL).astype(np.longdouble)
    series = (x + 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.longdouble(np.pi)) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return np.where(n < _SMALL, _LOG_FACTORIALS[np.minimum(n, _SMALL - 1)], series)


def chance_of_at_most(c: np.ndarray, n: np.ndarray, k: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance of at most ``c`` marked items among ``n`` drawn from ``total`` items of which ``k`` are marked.

    Starting at ``c``, each term follows from the one before it. The sum runs
    away from the mean, where terms shrink; above the mean it is the chance of
    more than ``c``, subtracted from 1.
    """
    c, n, k, total = (np.asarray(a, np.int64) for a in (c, n, k, total))
    above = c.astype(float) * total > n.astype(float) * k
    x = np.where(above, c + 1, c)
    possible = (x >= np.maximum(0, n + k - total)) & (x <= np.minimum(n, k))
    out = np.zeros(len(c))
    rows = np.flatnonzero(possible)
    x, n, k, total, up = (a[rows] for a in (x, n, k, total, above))
    pick = lambda a, b: _log_factorial(a) - _log_factorial(b) - _log_factorial(a - b)
    term = np.exp(pick(k, x) + pick(total - k, n - x) - pick(total, n)).astype(float)
    x, n, k, rest = (a.astype(float) for a in (x, n, k, total - k - n))
    while len(rows):
        out[rows] += term
        more = (k - x) * (n - x) / ((x + 1) * (rest + x + 1))
        less = x * (rest + x) / ((k - x + 1) * (n - x + 1))
        with np.errstate(invalid="ignore"):
            term = term * np.where(up, more, less)
        x = np.where(up, x + 1, x - 1)
        on = term > 1e-17 * out[rows]
        rows, x, n, k, rest, up, term = (a[on] for a in (rows, x, n, k, rest, up, term))
    return np.clip(np.where(above, 1 - out, out), 0.0, 1.0)


@F.pandas_udf(DoubleType())
def _chance(c: pd.Series, n: pd.Series, k: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series(chance_of_at_most(c, n, k, total))


def drop_chance(c: str | Column, n: str | Column, k: str | Column, total: str | Column) -> Column:
    """:func:`chance_of_at_most` for columns of whole numbers."""
    return _chance(c, n, k, total)


def false_discovery_limit(tests: DataFrame, rate: float, p: str = "p_value") -> float:
    """The largest p-value to believe so that at most a share ``rate`` of the findings is expected to be false; -1.0 if none.

    With m tests it is ``rate * k / m`` for the largest k that k p-values stay
    within. Counting the p-values within the limit of a k that is too large
    gives the next k to try, so no test has to be ranked. ``tests`` is read
    once per try and should be a written table.
    """
    m = k = tests.count()
    while k:
        within = tests.where(F.col(p) <= rate * k / m).count()
        if within == k:
            return rate * k / m
        k = within
    return -1.0
