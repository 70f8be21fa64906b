"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            ka == kb and _same(va, vb, rel, abs_) for (ka, va), (kb, vb) in zip(a, b))
    if hasattr(a, "date") and not hasattr(b, "date"):
        a = a.date()
    if hasattr(b, "date") and not hasattr(a, "date"):
        b = b.date()
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns, same rows (as a multiset ordered by ``key``), values within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    cols = list(actual.columns)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx)) + tuple(
            (x is None, str(x)) for x in r)

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    bad = [(x, y) for x, y in zip(a, e)
           if not all(_same(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
