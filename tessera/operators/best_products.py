"""The highest entries of every column of a sparse product, without the product itself.

A product of sparse matrices is often nearly dense: one inner index that most
rows and columns share is enough. Here rows of the left and columns of the right
matrix are dealt out to blocks, each pair of blocks meets in one group, and a
strip of the product at a time is added up there with NumPy. Only the best
entries of each strip leave the task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators._shipping import ship_by_value

ship_by_value(__name__)

# Rows of the left and columns of the right matrix per block, and columns added up at once.
BLOCK_ROWS = 16_384
BLOCK_COLUMNS = 512
STRIP = 256


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every value and where its run begins, with the end of the last run."""
    values, starts = np.unique(sorted_values, return_index=True)
    return values, np.append(starts, len(sorted_values))


def _best(k: int, same: float):
    def strip(rows, inner, values, scale, cells, hidden, columns):
        """Candidates among the products of all rows with a few columns."""
        product = np.zeros((len(columns), len(rows)))
        cells = cells.sort_values("t")
        at, factor = np.searchsorted(columns, cells["j"].to_numpy()), cells["v"].to_numpy()
        (own, own_start), (met, met_start) = inner, _runs(cells["t"].to_numpy())
        _, left, right = np.intersect1d(own, met, assume_unique=True, return_indices=True)
        place, value = values
        for a, b in zip(left, right, strict=True):
            x, y = slice(own_start[a], own_start[a + 1]), slice(met_start[b], met_start[b + 1])
            product[np.ix_(at[y], place[x])] += np.outer(factor[y], value[x])
        gone = hidden[np.isin(hidden["t"], rows)]
        product[np.searchsorted(columns, gone["j"].to_numpy()), np.searchsorted(rows, gone["t"].to_numpy())] = 0.0
        score = product * scale
        n = min(k, len(rows))
        limit = np.partition(score, len(rows) - n, axis=1)[:, len(rows) - n]
        column, row = np.nonzero((score > 0) & (score >= limit[:, None] * (1 - same)))
        found = pd.DataFrame({"j": columns[column], "i": rows[row], "v": product[column, row], "scale": scale[row]})
        # Rows are in ascending order, so of equal entries the first k go before all others.
        return found[found.groupby(["j", "v", "scale"]).cumcount() < k]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"j": np.zeros(0, np.int64), "i": np.zeros(0, np.int64), "v": np.zeros(0)})]
        cells, hidden = right[~right["hide"]], right[right["hide"]]
        if len(left) and len(cells):
            left = left.sort_values("t")
            rows, first, place = np.unique(left["i"].to_numpy(), return_index=True, return_inverse=True)
            scale = left["scale"].to_numpy()[first]
            every = np.unique(cells["j"].to_numpy())
            for start in range(0, len(every), STRIP):
                columns = every[start : start + STRIP]
                mine = [part[part["j"].between(columns[0], columns[-1]) & part["j"].isin(columns)] for part in (cells, hidden)]
                found.append(strip(rows, _runs(left["t"].to_numpy()), (place, left["v"].to_numpy()), scale, *mine, columns))
        return pd.concat(found)[["j", "i", "v"]]

    return run


def best_products(left: DataFrame, right: DataFrame, hidden: DataFrame, k: int, same: float) -> DataFrame:
    """``j, i, v``: candidates for the ``k`` highest entries of every column of a product.

    ``left`` has cells ``i, j, v`` and the ``scale`` of their row, ``right`` has
    cells ``i, j, v``; no cell may repeat. An entry ``v`` ranks by ``v * scale``.
    Entries of 0 or less and those in ``hidden`` (``i, j``) are left out. All
    entries that differ from the last one of a column's best by no more than the
    share ``same`` are candidates too, except that of more than ``k`` entries equal in
    value and scale only those with the smallest ``i`` are: the caller decides between them.
    """
    panels = math.ceil(left.select("i").distinct().count() / BLOCK_ROWS) or 1
    pieces = math.ceil(right.select("j").distinct().count() / BLOCK_COLUMNS) or 1

    def dealt(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = left.select(dealt("i", panels).alias("panel"), every(pieces).alias("piece"), "i", F.col("j").alias("t"), F.col("v").cast("double"), "scale")
    cells = right.select("i", "j", F.col("v").cast("double"), F.lit(False).alias("hide")).unionByName(
        hidden.select("i", "j", F.lit(0.0).alias("v"), F.lit(True).alias("hide"))
    )
    columns = cells.select(every(panels).alias("panel"), dealt("j", pieces).alias("piece"), F.col("i").alias("t"), "j", "v", "hide")
    keys = ["panel", "piece"]
    return rows.groupBy(*keys).cogroup(columns.groupBy(*keys)).applyInPandas(_best(k, same), "j long, i long, v double")
