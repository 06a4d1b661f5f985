"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, names=("metro_extracts", "tract_extracts", "orders", "customer")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def same_rows(a: pd.DataFrame, b: pd.DataFrame, keys=None) -> None:
    """Assert two frames hold the same rows, in any order; NaN equals NaN."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    keys = keys or [c for c in a.columns if a[c].dtype.kind != "f"]
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            x = x.to_numpy(dtype=float)
            y = y.to_numpy(dtype=float)
            eq = (x == y) | (np.isnan(x) & np.isnan(y))
        else:
            eq = x.astype(str).to_numpy() == y.astype(str).to_numpy()
        assert eq.all(), f"column {c}: {(~eq).sum()} rows differ, e.g. {a[~eq].head(2).to_dict('records')} vs {b[~eq].head(2).to_dict('records')}"


def r_rank(values, keys, descending: bool):
    """Average rank, missing values last ordered by key in the rank's direction (brute force)."""
    n = len(values)
    sign = -1.0 if descending else 1.0
    nums = [(sign * v, i) for i, v in enumerate(values) if v is not None and not np.isnan(v)]
    missing = [i for i, v in enumerate(values) if v is None or np.isnan(v)]
    out = [0.0] * n
    for v, i in nums:
        less = sum(1 for w, _ in nums if w < v)
        ties = sum(1 for w, _ in nums if w == v)
        out[i] = less + (ties + 1) / 2
    missing.sort(key=lambda i: keys[i], reverse=descending)
    for pos, i in enumerate(missing):
        out[i] = len(nums) + pos + 1
    return out
