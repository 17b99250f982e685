"""Calendar blocks: covering a date range with whole years, whole months and days.

A range ``[s, e]`` is split into leading days up to the first whole month,
leading whole months up to the first whole year, whole years, trailing whole
months and trailing days: at most about 60 day blocks, 22 month blocks and one
block per year, however long the range. Totals kept per day, month and year can
then be summed per range from a few blocks instead of one row per day, which
is what lets many long, overlapping report requests share one pre-aggregated
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY, MONTH, YEAR = "day", "month", "year"


def _dates(a: Column, b: Column, step: str) -> Column:
    """Dates from a to b by a step, empty when a > b or either is null."""
    seq = F.sequence(a, b, F.expr(f"INTERVAL 1 {step}"))
    return F.when(a.isNotNull() & b.isNotNull() & (a <= b), seq).otherwise(F.array().cast("array<date>"))


def _tagged(dates: Column, grain: str) -> Column:
    return F.transform(dates, lambda d: F.struct(F.lit(grain).alias("grain"), d.alias("block")))


def block_start(d: Column, grain: str) -> Column:
    """The block of a grain holding a date."""
    return {DAY: d, MONTH: F.trunc(d, "month"), YEAR: F.trunc(d, "year")}[grain]


def cover(start: Column, end: Column) -> Column:
    """An array of (grain, block) structs covering ``[start, end]`` exactly once."""
    s, e = start, end
    m1 = F.when(F.dayofmonth(s) == 1, s).otherwise(F.add_months(F.trunc(s, "month"), 1))
    m2 = F.when(e == F.last_day(e), F.trunc(e, "month")).otherwise(F.add_months(F.trunc(e, "month"), -1))
    has_months = m1 <= m2
    y1 = F.when(F.month(m1) == 1, m1).otherwise(F.add_months(F.trunc(m1, "year"), 12))
    y2 = F.when(F.month(m2) == 12, F.trunc(m2, "year")).otherwise(F.add_months(F.trunc(m2, "year"), -12))
    has_years = has_months & (y1 <= y2)
    no_date = F.lit(None).cast("date")
    days = F.concat(
        _dates(s, F.when(has_months, F.date_sub(m1, 1)).otherwise(e), "DAY"),
        _dates(F.when(has_months, F.add_months(m2, 1)).otherwise(no_date), e, "DAY"),
    )
    months = F.concat(
        _dates(F.when(has_months, m1), F.when(has_years, F.add_months(y1, -1)).otherwise(m2), "MONTH"),
        _dates(F.when(has_years, F.add_months(y2, 12)), F.when(has_years, m2), "MONTH"),
    )
    years = _dates(F.when(has_years, y1), F.when(has_years, y2), "YEAR")
    return F.concat(_tagged(days, DAY), _tagged(months, MONTH), _tagged(years, YEAR))


def period_blocks(periods: DataFrame) -> DataFrame:
    """(start_date, end_date, grain, block) covering each period of ``periods``.

    Periods with a null or reversed bound have no blocks.
    """
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    return periods.where(valid).select(
        "start_date", "end_date", F.inline(cover(F.col("start_date"), F.col("end_date")))
    )
