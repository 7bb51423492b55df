"""Compare rows as multisets, with floats rounded."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item(), digits)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    """Rows (tuples) as a multiset with floats rounded."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(got, want, digits: int = 6):
    g, w = as_multiset(got, digits), as_multiset(want, digits)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
