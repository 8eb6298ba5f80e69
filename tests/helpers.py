"""Row comparison for Spark results against reference results."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat(sep=" ") if isinstance(v, datetime.datetime) else v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, ref_rows, columns=None, ref_columns=None, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of rows, floats compared with a tolerance."""
    if columns is not None and ref_columns is not None:
        assert [c.lower() for c in columns] == [c.lower() for c in ref_columns], (columns, ref_columns)
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_tol), f"row {x} differs from expected {y}"
