"""Calendar blocks cover a date range exactly once (checked against plain day sets)."""

import calendar
import datetime as dt
import random

from pyspark.sql import functions as F

from omzet.operators.blocks import cover, period_blocks


def _days(block) -> set:
    if block.grain == "day":
        return {block.block}
    if block.grain == "month":
        assert block.block.day == 1
        n = calendar.monthrange(block.block.year, block.block.month)[1]
    else:
        assert (block.block.month, block.block.day) == (1, 1)
        n = 366 if calendar.isleap(block.block.year) else 365
    return {block.block + dt.timedelta(days=k) for k in range(n)}


def test_cover_is_exact(spark):
    rng = random.Random(11)
    base = dt.date(1995, 1, 1)
    ranges = [(dt.date(1996, 1, 1), dt.date(1996, 12, 31)), (dt.date(1996, 1, 31), dt.date(1996, 2, 1)),
              (dt.date(1996, 2, 1), dt.date(1996, 2, 29)), (dt.date(1996, 12, 1), dt.date(1998, 1, 31)),
              (dt.date(1997, 5, 25), dt.date(1997, 5, 25))]
    for _ in range(400):
        s = base + dt.timedelta(days=rng.randint(0, 2000))
        ranges.append((s, s + dt.timedelta(days=rng.choice([0, 1, 6, 30, 31, 59, 365, 366, 800, rng.randint(0, 2500)]))))
    df = spark.createDataFrame(ranges, "s date, e date").select("s", "e", cover(F.col("s"), F.col("e")).alias("b"))
    for row in df.collect():
        covered: set = set()
        for block in row.b:
            days = _days(block)
            assert not covered & days
            covered |= days
        assert covered == {row.s + dt.timedelta(days=k) for k in range((row.e - row.s).days + 1)}
        assert len(row.b) <= 84 + (row.e.year - row.s.year)


def test_reversed_and_null_periods_have_no_blocks(spark):
    periods = spark.createDataFrame(
        [(dt.date(1997, 2, 1), dt.date(1997, 1, 1)), (None, dt.date(1997, 1, 1))], "start_date date, end_date date"
    )
    assert period_blocks(periods).collect() == []
