"""The period resolver agrees with a plain-Python statement of the rules on generated requests."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from omzet.operators.reports import resolve_requests

TYPES = ["harian", "mingguan", "bulanan", "tahunan", "range", "Mingguan", " bulanan", "daily", "", None]


def _date(text, shape):
    if text is None or not re.fullmatch(shape, text):
        return None
    parts = [int(p) for p in text.split("-")] + [1, 1]
    try:
        return dt.date(parts[0], parts[1], parts[2])
    except ValueError:
        return None


def expected(t, d1, d2):
    day, month, year = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", r"[0-9]{4}-[0-9]{1,2}", r"[0-9]{4}"
    is_range = t == "range" and d2 is not None
    first = _date(d1, month if t == "bulanan" else year if t == "tahunan" else day)
    second = _date(d2, day) if is_range else None
    valid = not ((d1 is not None and first is None) or (is_range and second is None))
    if not valid:
        return None, None, False
    if first is None:
        return None, (second if is_range else None), True
    if t == "bulanan":
        nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        return first, nxt - dt.timedelta(days=1), True
    if t == "tahunan":
        return first, dt.date(first.year, 12, 31), True
    if t == "mingguan":
        monday = first - dt.timedelta(days=first.weekday())
        return monday, monday + dt.timedelta(days=6), True
    return first, (second if is_range else first), True


def texts():
    y = st.integers(1990, 2005).map(str)
    m = st.integers(0, 13).map(lambda v: str(v) if v % 2 else f"{v:02d}")
    d = st.integers(0, 32).map(lambda v: str(v) if v % 3 else f"{v:02d}")
    full = st.tuples(y, m, d).map("-".join)
    month = st.tuples(y, m).map("-".join)
    odd = st.sampled_from(["YYYY-MM-DD", "25/05/1997", "1997-05-25 ", " 1997", "1997-5-3x", ""])
    return st.one_of(full, month, y, odd, st.none())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(TYPES), texts(), texts()), min_size=300, max_size=300))
def test_resolver_matches_the_rules(spark, requests):
    rows = [(i, t, d1, d2) for i, (t, d1, d2) in enumerate(requests)]
    df = spark.createDataFrame(rows, "request_id long, type string, date1 string, date2 string")
    got = {r.request_id: (r.start_date, r.end_date, r.valid) for r in resolve_requests(df).collect()}
    for i, t, d1, d2 in rows:
        assert got[i] == expected(t, d1, d2), (t, d1, d2)
