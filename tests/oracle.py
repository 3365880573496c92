"""Compare a Spark result with the same result computed by DuckDB SQL.

The SQL files beside each job state what it returns; DuckDB runs them over
the same Parquet tables, registered as views under their table names.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

SQL_DIRS = [os.path.join(os.path.dirname(__file__), "..", "tessera", d) for d in ("plans", "streaming")]


def sql_text(name: str) -> str:
    for d in SQL_DIRS:
        path = os.path.join(d, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    raise FileNotFoundError(name)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(a) -> bool:
    return a is None or a is pd.NA or a is pd.NaT or (isinstance(a, (float, np.floating)) and math.isnan(a))


def _same(a, b, rtol: float, atol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * abs(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9, columns=None):
    """Same rows by key; numbers within ``atol + rtol * |expected|``."""
    actual, expected = _normalise(actual), _normalise(expected)
    cols = list(columns or expected.columns)
    assert list(actual.columns)[: len(cols)] == cols or set(cols) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {cols}"
    )
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    keys = list(keys)
    if keys:
        a = actual.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for c in cols:
        for idx, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _same(x, y, rtol, atol):
                bad.append((c, idx, x, y, {k: e[k].iloc[idx] for k in keys}))
                if len(bad) > 5:
                    break
    assert not bad, f"{len(bad)}+ mismatches, first: {bad[:5]}"
