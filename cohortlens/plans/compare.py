"""Compare a Spark result with a DuckDB result of the same query, as multisets of rows.

Floats are compared after rounding to a number of significant digits, and
negative zero equals zero; this is what the tests and a data team's checks
use to hold a job to its reference SQL.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__"):
        return _norm(float(v), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def _matches(spark_rows, duck_rows, rel: float) -> bool:
    """Rows sorted on a coarse key, then compared value by value with a relative tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False

    def key(r):
        return tuple((0, "") if v is None else (1, v) for v in r)

    a = sorted((tuple(_norm(v, 5) for v in r), tuple(_norm(v, 17) for v in r)) for r in spark_rows)
    b = sorted((tuple(_norm(v, 5) for v in r), tuple(_norm(v, 17) for v in r)) for r in duck_rows)
    a = sorted(a, key=lambda t: key(t[0]))
    b = sorted(b, key=lambda t: key(t[0]))
    return all(len(x[1]) == len(y[1]) and all(_close(p, q, rel) for p, q in zip(x[1], y[1])) for x, y in zip(a, b))


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5, rel: float = 1e-9) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b or _matches(spark_rows, duck_rows, rel):
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows; "
            f"only in spark: {only_a}; only in reference: {only_b}")
