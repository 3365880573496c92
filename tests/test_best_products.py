"""The best entries of a large product: few rows leave the tasks, and none of the best is lost."""

import numpy as np
import pytest

from tessera.operators import best_products as P


@pytest.mark.parametrize("hub", [False, True])
def test_best_entries_of_a_product(spark, monkeypatch, hub):
    for name, size in {"BLOCK_ROWS": 40, "BLOCK_COLUMNS": 30, "STRIP": 7}.items():
        monkeypatch.setattr(P, name, size)
    rng = np.random.default_rng(4)
    a = np.where(rng.random((120, 20)) < 0.1, rng.integers(1, 4, (120, 20)), 0)
    if hub:  # one shared column makes every entry of the product equal
        a[:] = 0
        a[:, 3] = 1
    cells = [(int(i), int(j), int(a[i, j])) for i, j in zip(*np.nonzero(a))]
    right = spark.createDataFrame([(j, i, v) for i, j, v in cells], "i long, j long, v long")
    left = spark.createDataFrame([(*c, 1.0 / (1 + c[0] % 3)) for c in cells], "i long, j long, v long, scale double")
    itself = spark.range(120).selectExpr("id i", "id j")
    found = {}
    rows = P.best_products(left, right, itself, 5, 1e-12).collect()
    for r in rows:
        found.setdefault(r.j, []).append((-r.v / (1 + r.i % 3), r.i, r.v))
    product = a @ a.T
    for j in range(120):
        wanted = sorted((-product[i, j] / (1 + i % 3), i, product[i, j]) for i in range(120) if i != j and product[i, j])[:5]
        assert sorted(found.get(j, []))[:5] == wanted
    assert not hub or len(rows) <= 120 * 4 * 5
