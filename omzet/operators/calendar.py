"""Revenue of the orders sharing a calendar day, week, month or year with an anchor date.

The weekly branch pairs the ISO week number with the calendar year, so anchor
1997-01-05 (ISO week 1) keeps 1-5 January and also 29-31 December 1997. It is
deliberately not the Monday-to-Sunday week of the period resolver. Calendar
fields are written as date ranges wherever possible so the filter reaches the
scan; only the week number stays a residual predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.functions.amounts import line_amount
from omzet.functions.periods import DAY, MONTH, WEEK, YEAR
from omzet.operators.metrics import as_date
from omzet.sources.tables import SalesTables


def calendar_filter(order_date: Column, period_type: Column, anchor: Column) -> Column:
    """True for order dates matching the anchor's day, ISO week and year, month, or year."""
    year_start, year_end = F.trunc(anchor, "year"), F.date_sub(F.add_months(F.trunc(anchor, "year"), 12), 1)
    in_year = order_date.between(year_start, year_end)
    return (
        F.when(period_type == DAY, order_date == anchor)
        .when(period_type == WEEK, in_year & (F.weekofyear(order_date) == F.weekofyear(anchor)))
        .when(period_type == MONTH, order_date.between(F.trunc(anchor, "month"), F.last_day(anchor)))
        .when(period_type == YEAR, in_year)
        .otherwise(F.lit(False))
    )


def calendar_revenue(tables: SalesTables, period_type: str | None, anchor_date) -> DataFrame:
    """One row: type, anchor_date and the revenue of the matching orders' lines (0 if none)."""
    t, anchor = F.lit(period_type).cast("string"), as_date(anchor_date)
    orders = tables.orders.where(calendar_filter(F.col("order_date"), t, anchor))
    lines = orders.select("order_id").join(tables.lines, "order_id")
    return lines.agg(F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("total")).select(
        t.alias("type"), anchor.alias("anchor_date"), "total"
    )
