"""Period requests: branches, shapes and malformed text."""

import datetime as dt

import pytest

from omzet.functions.periods import resolve
from omzet.operators.reports import resolve_requests

D = dt.date

CASES = [
    # request_id, type, date1, date2, start, end, valid
    (1, "harian", "1997-05-25", None, D(1997, 5, 25), D(1997, 5, 25), True),
    (2, "mingguan", "1997-05-25", None, D(1997, 5, 19), D(1997, 5, 25), True),
    (3, "bulanan", "1997-05", None, D(1997, 5, 1), D(1997, 5, 31), True),
    (4, "tahunan", "1997", None, D(1997, 1, 1), D(1997, 12, 31), True),
    (5, "range", "1997-05-01", "1997-05-25", D(1997, 5, 1), D(1997, 5, 25), True),
    (6, "mingguan", "1997-01-01", None, D(1996, 12, 30), D(1997, 1, 5), True),
    (7, "mingguan", "1997-01-06", None, D(1997, 1, 6), D(1997, 1, 12), True),
    (8, "bulanan", "1996-02", None, D(1996, 2, 1), D(1996, 2, 29), True),
    (9, "range", "1997-05-01", None, D(1997, 5, 1), D(1997, 5, 1), True),
    (10, "Mingguan", "1997-05-25", None, D(1997, 5, 25), D(1997, 5, 25), True),
    (11, "range", "1997-01-31", "1997-01-01", D(1997, 1, 31), D(1997, 1, 1), True),
    (12, "bulanan", None, None, None, None, True),
    (13, "type", "YYYY-MM-DD", None, None, None, False),
    (14, "bulanan", "1997-05-25", None, None, None, False),
    (15, "harian", "1997-5-3", None, D(1997, 5, 3), D(1997, 5, 3), True),
    (16, "harian", "1997-02-30", None, None, None, False),
    (17, "harian", "25/05/1997", None, None, None, False),
    (18, " bulanan", "1997-05", None, None, None, False),
    (19, None, "1997-05-25", "junk", D(1997, 5, 25), D(1997, 5, 25), True),
    (20, "range", None, "1997-05-25", None, D(1997, 5, 25), True),
    (21, "range", "1997-05-01", "1997-13-01", None, None, False),
    (22, "tahunan", "1997 ", None, None, None, False),
    (23, "harian", "1997-05-25", "not used", D(1997, 5, 25), D(1997, 5, 25), True),
]


@pytest.fixture(scope="module")
def resolved(spark):
    rows = [(i, t, d1, d2) for i, t, d1, d2, *_ in CASES]
    df = spark.createDataFrame(rows, "request_id long, type string, date1 string, date2 string")
    return {r.request_id: r for r in resolve_requests(df).collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_resolve(resolved, case):
    request_id, period_type, _, _, start, end, valid = case
    row = resolved[request_id]
    assert (row.type, row.start_date, row.end_date, row.valid) == (period_type, start, end, valid)


def test_literal_bounds_fold_to_constants(spark):
    from pyspark.sql import functions as F

    start, end, valid = resolve("bulanan", "1997-05", None, columns=False)
    df = spark.range(1).where(F.col("id") >= 0).select(start.alias("s"), end.alias("e"), valid.alias("v"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "1997-05-01" in plan and "1997-05-31" in plan
