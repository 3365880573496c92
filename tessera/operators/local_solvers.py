"""Exact in-task solvers for matrices small enough to sit in one task.

When a matrix has at most a bounded number of stored cells (see
``LOCAL_CELL_LIMIT`` in :mod:`tessera.operators.iterative`), the Spark job
groups its cells into one task with ``applyInPandas`` and iterates there
with NumPy, instead of paying one distributed round per iteration. The
bound keeps every task's memory fixed; larger matrices take the distributed
path, which computes the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tessera.operators._shipping import ship_by_value

ship_by_value(__name__)


def top_gram_eigenvalue(i: np.ndarray, j: np.ndarray, v: np.ndarray, max_steps: int = 400, tol: float = 1e-12) -> float:
    """Largest eigenvalue of ``M^T M`` by Lanczos with full re-orthogonalisation."""
    keep = v != 0
    i, j, v = i[keep], j[keep], v[keep]
    if len(v) == 0:
        return 0.0
    rows, ri = np.unique(i, return_inverse=True)
    cols, cj = np.unique(j, return_inverse=True)
    nr, nc = len(rows), len(cols)

    def gram_times(x):
        u = np.bincount(ri, weights=v * x[cj], minlength=nr)
        return np.bincount(cj, weights=v * u[ri], minlength=nc)

    steps = min(max_steps, nc)
    basis = np.zeros((steps + 1, nc))
    x = 1.0 + (np.arange(nc) % 97) / 97.0
    basis[0] = x / np.linalg.norm(x)
    alphas, betas = [], []
    theta = 0.0
    for k in range(steps):
        w = gram_times(basis[k])
        a = float(basis[k] @ w)
        w = w - basis[: k + 1].T @ (basis[: k + 1] @ w)
        w = w - basis[: k + 1].T @ (basis[: k + 1] @ w)
        b = float(np.linalg.norm(w))
        alphas.append(a)
        t = np.diag(alphas)
        if betas:
            t += np.diag(betas, 1) + np.diag(betas, -1)
        vals, vecs = np.linalg.eigh(t)
        theta = float(vals[-1])
        if b <= 1e-14 * max(abs(theta), 1e-300) or abs(b * vecs[-1, -1]) <= tol * max(abs(theta), 1e-300):
            return theta
        betas.append(b)
        basis[k + 1] = w / b
    if steps == nc:
        return theta  # the basis spans the whole space, so the value is exact
    raise RuntimeError(f"the largest singular value did not settle in {max_steps} steps")


def pagerank_vector(n: int, i: np.ndarray, j: np.ndarray, v: np.ndarray, damping: float, tol: float, max_rounds: int) -> np.ndarray:
    """PageRank of one link matrix by power iteration until the ranks settle."""
    out_w = np.bincount(i, weights=v, minlength=n)
    linked = out_w > 0
    p = v / out_w[i]
    r = np.full(n, 1.0 / n)
    for _ in range(max_rounds):
        flow = np.bincount(j, weights=r[i] * p, minlength=n)
        dangling = r[~linked].sum()
        new = (1.0 - damping) / n + damping * (flow + dangling / n)
        change = np.max(np.abs(new - r) / new)
        r = new
        if change <= tol:
            return r
    raise RuntimeError(f"the ranks did not settle in {max_rounds} rounds")


def gram_eigen_udf(key: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        theta = top_gram_eigenvalue(pdf["i"].to_numpy(), pdf["j"].to_numpy(), pdf["v"].to_numpy(dtype=np.float64))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "eigenvalue": [theta]})

    return run


def pagerank_udf(key: str, damping: float, tol: float, max_rounds: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].iloc[0])
        links = pdf[pdf["i"] >= 0]
        r = pagerank_vector(
            n,
            links["i"].to_numpy(dtype=np.int64),
            links["j"].to_numpy(dtype=np.int64),
            links["v"].to_numpy(dtype=np.float64),
            damping,
            tol,
            max_rounds,
        )
        return pd.DataFrame({key: [pdf[key].iloc[0]] * n, "node": np.arange(n, dtype=np.int64), "rank": r})

    return run
