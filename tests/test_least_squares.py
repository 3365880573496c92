"""Systems solved in tiles and least-squares weights, held against NumPy."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tessera.plans import cells


@pytest.mark.parametrize("tile", [16, 512])
def test_weights_match_numpy(spark, sf001, tile):
    info = {r.matrix: r for r in spark.read.parquet(f"{sf001}/matrix_info.parquet").collect()}
    stored = defaultdict(list)
    for r in cells.compact_matrix_cells(spark, sf001).collect():
        stored[r.matrix].append(r)
    found = defaultdict(dict)
    for r in cells.sparse_least_squares(spark, sf001, tile=tile).collect():
        found[r.group_name][r.t] = r.weight
    groups = [m[:-2] for m, shape in info.items() if m.endswith("/b") and (x := info.get(f"{m[:-2]}/x")) and x.n_cols == 1 and x.n_rows == shape.n_cols]
    assert sorted(found) == sorted(groups) and groups
    for g in groups:
        b, x = (np.zeros((info[f"{g}/{role}"].n_rows, info[f"{g}/{role}"].n_cols)) for role in "bx")
        for role, into in (("b", b), ("x", x)):
            for r in stored[f"{g}/{role}"]:
                into[r.i, r.j] = r.v
        weights = np.linalg.solve(b @ b.T + np.eye(len(b)), b @ x[:, 0])
        assert [found[g][t] for t in range(len(b))] == pytest.approx(weights, rel=1e-6, abs=1e-9)
