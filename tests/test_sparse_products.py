import re

import numpy as np
import pytest

from tessera.operators import cells as C
from tessera.plans import cells


def _cells(spark, rows):
    return spark.createDataFrame(rows, "g string, i long, j long, v double")


def _random_cells(rng, group, shape, share):
    matrix = np.where(rng.random(shape) < share, rng.integers(1, 9, shape), 0).astype(float)
    return matrix, [(group, int(i), int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]


def _found(product):
    return {(r.g, r.i, r.j): r.v for r in product.collect()}


def test_far_apart_and_null_entries(spark):
    far = 10**12
    a = _cells(spark, [("g", 0, 1, 2.0), ("g", far, 1, 3.0), ("g", None, 1, 5.0), ("g", 7, 2, None), ("g", 8, None, 1.0), (None, 0, 1, 1.0)])
    b = _cells(spark, [("g", 1, far, 1.0), ("g", 1, None, -1.0), ("g", 2, 0, 4.0), ("g", None, 0, 1.0), (None, 1, 1, 1.0)])
    assert _found(C.matmul_cells(a, b, ["g"])) == {
        ("g", 0, far): 2.0, ("g", far, far): 3.0, ("g", None, far): 5.0,
        ("g", 0, None): -2.0, ("g", far, None): -3.0, ("g", None, None): -5.0, ("g", 7, 0): None,
    }


def test_entries_of_a_product_are_not_shuffled(spark):
    a = _cells(spark, [("g", 0, 0, 1.0), ("g", 0, 1, 2.0)])
    for product in (C.matmul_cells(a, a, ["g"]), C.gram_cells(a, ["g"])):
        plan = product._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" in plan
        assert not re.search(r"hashpartitioning\([^)]*\b_?[ijpq]#", plan)


def test_square_is_symmetric_for_symmetric_links(spark):
    links = [("sq/a", i, j, v) for i, j, v in [(0, 1, 0.1), (1, 0, 0.1), (1, 2, 0.7), (2, 1, 0.7), (0, 2, 0.3), (2, 0, 0.3)]]
    square = _found(C.matmul_cells(_cells(spark, links), _cells(spark, links), ["g"]))
    assert len(square) == 9 and all(square[g, j, i] == v for (g, i, j), v in square.items())


@pytest.mark.parametrize("job", [cells.matrix_square, cells.gram_matrix_cells])
def test_cells_are_checked_and_merged_once(spark, sf001, job):
    assert not [f for f in job(spark, sf001).inputFiles() if "matrix_cells" in f]
