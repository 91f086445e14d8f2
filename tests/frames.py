"""Row-set comparison of query results, tolerant to float rounding and row order."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64) and np.isnat(v):
        return None
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict().items()}
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime | dt.date | np.datetime64):
        return pd.Timestamp(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list | np.ndarray):
        return [_canon(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:+.6e}"))
        else:
            out.append((0, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[list]:
    rows = [[_canon(v) for v in r] for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as multisets of rows, column by column in order, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = rows_of(actual), rows_of(expected)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(a, e))
        assert ok, f"row {i} differs:\n actual   {a}\n expected {e}"
