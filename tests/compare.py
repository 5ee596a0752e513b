"""Compare a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rounded_key(row):
    return _key([round(x, 6) if isinstance(x, float) else x for x in row])


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     tol: float = 1e-6, check_columns: bool = True) -> None:
    """Assert ``spark_df`` holds the same rows as ``expected`` (any order).

    Rows are matched by ``key`` when given, else by sorting every column.
    Floats compare with a relative tolerance ``tol``.
    """
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = _rows(got, cols), _rows(expected, cols)
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_rounded_key)
        e.sort(key=_rounded_key)
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), f"column {c}: {x!r} != {y!r}\nrow got {a}\nrow exp {b}"
