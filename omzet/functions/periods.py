"""Periods: resolving a period request into dates, and calendar grains.

A period is a closed date interval ``[start_date, end_date]``. A request names
a period type and one or two date texts:

* ``bulanan`` with ``Y-M``: the first to the last day of that month;
* ``tahunan`` with ``Y``: 1 January to 31 December;
* ``mingguan`` with a date: the Monday-to-Sunday week holding it;
* ``range`` with a second date: the two dates as given, even reversed;
* any other type (``harian``, other spellings, null) and ``range`` without a
  second date: the single day of the first date.

Y has four digits, M and D one or two. A present text of the wrong shape, or
one that names no calendar day, makes the request malformed: ``valid`` is false
and both bounds are null. A null text is not malformed; it gives a null bound.

All of this is plain column expressions, so with literal arguments Catalyst
folds the bounds into constants and the date filter reaches the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period type words of the request table, and the grain each selects.
DAY, WEEK, MONTH, YEAR, RANGE = "harian", "mingguan", "bulanan", "tahunan", "range"
GRAINS = ("day", "week", "month", "year")
GRAIN_TYPE = {"day": DAY, "week": WEEK, "month": MONTH, "year": YEAR}

# Shapes of date texts: Y has four digits, M and D one or two.
_DATE_SHAPE = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_MONTH_SHAPE = "^[0-9]{4}-[0-9]{1,2}$"
_YEAR_SHAPE = "^[0-9]{4}$"


def sql_literal(value: str | None) -> str:
    """A Python string as a SQL string literal (null for None)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_sql(text: str, shape: str, suffix: str) -> str:
    return f"CASE WHEN {text} RLIKE '{shape}' THEN try_to_date({text} || '{suffix}', 'yyyy-M-d') END"


def parse_day_sql(text: str) -> str:
    return _parse_sql(text, _DATE_SHAPE, "")


def week_start_sql(d: str) -> str:
    return f"date_sub({d}, (dayofweek({d}) + 5) % 7)"


def resolve_sql(period_type: str, date1: str, date2: str) -> tuple[str, str, str]:
    """SQL expressions (start_date, end_date, valid) of a request, over SQL operands.

    The operands are SQL expressions: column names, or literals from
    ``sql_literal``. The same text serves the DataFrame operators and the SQL
    functions.
    """
    t, d1, d2 = period_type, date1, date2
    is_month, is_year, is_week = (f"coalesce({t} = '{w}', false)" for w in (MONTH, YEAR, WEEK))
    is_range = f"(coalesce({t} = '{RANGE}', false) AND {d2} IS NOT NULL)"
    first = (
        f"(CASE WHEN {is_month} THEN {_parse_sql(d1, _MONTH_SHAPE, '-1')}"
        f" WHEN {is_year} THEN {_parse_sql(d1, _YEAR_SHAPE, '-1-1')}"
        f" ELSE {parse_day_sql(d1)} END)"
    )
    second = f"(CASE WHEN {is_range} THEN {parse_day_sql(d2)} END)"
    valid = f"(NOT (({d1} IS NOT NULL AND {first} IS NULL) OR ({is_range} AND {second} IS NULL)))"
    start = f"CAST(CASE WHEN {valid} THEN (CASE WHEN {is_week} THEN {week_start_sql(first)} ELSE {first} END) END AS DATE)"
    end = (
        f"CAST(CASE WHEN {valid} THEN (CASE WHEN {is_month} THEN last_day({first})"
        f" WHEN {is_year} THEN date_sub(add_months({first}, 12), 1)"
        f" WHEN {is_week} THEN date_add({week_start_sql(first)}, 6)"
        f" WHEN {is_range} THEN {second}"
        f" ELSE {first} END) END AS DATE)"
    )
    return start, end, valid


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


class ResolvedPeriod(NamedTuple):
    start_date: Column
    end_date: Column
    valid: Column


def resolve(period_type: str | None, date1: str | None, date2: str | None = None, *, columns: bool = True) -> ResolvedPeriod:
    """Bounds and validity of period requests, as column expressions.

    With ``columns`` (the default) the arguments name columns of the request
    table; otherwise they are the literal texts of one request.
    """
    if columns:
        operands = [f"`{c}`" if c is not None else "CAST(NULL AS STRING)" for c in (period_type, date1, date2)]
    else:
        operands = [sql_literal(v) for v in (period_type, date1, date2)]
    start, end, valid = resolve_sql(*operands)
    return ResolvedPeriod(F.expr(start), F.expr(end), F.expr(valid))


def period_start(d: Column, grain: str) -> Column:
    """First day of the day, week, month or year holding a date."""
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "year":
        return F.trunc(d, "year")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def period_end(start: Column, grain: str) -> Column:
    """Last day of the period that begins on ``start``."""
    if grain == "day":
        return start
    if grain == "week":
        return F.date_add(start, 6)
    if grain == "month":
        return F.last_day(start)
    if grain == "year":
        return F.date_sub(F.add_months(start, 12), 1)
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def grain_step(grain: str) -> Column:
    """The interval between consecutive period starts of a grain."""
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAYS"),
        "month": F.expr("INTERVAL 1 MONTH"),
        "year": F.expr("INTERVAL 1 YEAR"),
    }[grain]
