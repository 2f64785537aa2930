"""Row-set comparison with a tolerance for doubles."""

import datetime
import math

TOL = 1e-9


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=TOL, abs_tol=TOL)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, context: str = ""):
    """Equal as multisets (or sequences when ``ordered``), doubles within 1e-9."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
        e = sorted(e, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{context}: row width differs"
        ok = all(same_value(x, y) for x, y in zip(ra, re_))
        assert ok, f"{context}: row {i} differs:\n  got      {ra}\n  expected {re_}"
