"""Row comparison for results of two engines: unordered, doubles to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def same_rows(got, expected, rel=1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {len(ra)} vs {len(rb)}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
