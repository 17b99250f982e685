"""Period metrics: one value, or all nine, for a closed date interval.

An order is in the period when its ``order_date`` lies between the bounds,
both included; reversed or null bounds give an empty period and a null order
date never counts. A period's lines are all order lines of its orders, repeats
included. Every metric is 0, never null, for an empty period.

Single-metric plans read only what they need (orders alone for counts); the
bounds are literals, so the date filter is pushed into the Parquet scan.
``period_metrics`` and the series compute all nine in one pass of the shared
rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.functions.amounts import line_amount
from omzet.functions.periods import GRAINS, grain_step, period_end, period_start
from omzet.operators import rollup
from omzet.operators.sizing import order_tasks
from omzet.sources.tables import SalesTables

def as_date(value) -> Column:
    """A bound as a date column: a Column, a ``date``, ISO text or None."""
    if isinstance(value, Column):
        return value.cast("date")
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def orders_in_period(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Orders whose order_date lies in ``[start_date, end_date]``."""
    return tables.orders.where(F.col("order_date").between(as_date(start_date), as_date(end_date)))


def _one_row(df: DataFrame, start_date, end_date, name: str, value: Column) -> DataFrame:
    return df.agg(value.alias(name)).select(
        as_date(start_date).alias("start_date"), as_date(end_date).alias("end_date"), name
    )


def _period_lines(tables: SalesTables, start_date, end_date) -> DataFrame:
    orders = orders_in_period(tables, start_date, end_date).select("order_id", "customer_id")
    return orders.join(tables.lines, "order_id")


def total_revenue(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Revenue net of discounts."""
    lines = _period_lines(tables, start_date, end_date)
    return _one_row(
        lines, start_date, end_date, "total_revenue", F.coalesce(F.sum(line_amount()), F.lit(0.0))
    )


def order_count(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Orders placed, with or without lines."""
    orders = orders_in_period(tables, start_date, end_date)
    return _one_row(orders, start_date, end_date, "order_count", F.count(F.lit(1)))


def customer_count(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Distinct non-null customers who ordered."""
    orders = orders_in_period(tables, start_date, end_date)
    return _one_row(
        orders, start_date, end_date, "customer_count", F.count_distinct("customer_id")
    )


def order_product_pairs(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Distinct (order, product) pairs among the period's lines."""
    lines = _period_lines(tables, start_date, end_date)
    return _one_row(
        lines, start_date, end_date, "order_product_pairs", F.count_distinct("order_id", "product_id")
    )


def units_sold(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Sum of quantities."""
    lines = _period_lines(tables, start_date, end_date)
    return _one_row(
        lines, start_date, end_date, "units_sold", F.coalesce(F.sum("quantity"), F.lit(0)).cast("long")
    )


def _per_order(tables: SalesTables, start_date, end_date) -> DataFrame:
    lines = _period_lines(tables, start_date, end_date)
    return lines.groupBy("order_id", "customer_id").agg(
        F.sum(line_amount()).alias("revenue"),
        F.count(line_amount()).alias("n_priced"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def mean_revenue_per_order(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Mean order revenue over orders with at least one priced line."""
    orders = _per_order(tables, start_date, end_date)
    value = F.coalesce(
        F.try_divide(F.sum("revenue"), F.count_if(F.col("n_priced") > 0)), F.lit(0.0)
    )
    return _one_row(orders, start_date, end_date, "mean_revenue_per_order", value)


def mean_lines_per_order(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Mean line rows per order with lines, rounded half to even."""
    orders = _per_order(tables, start_date, end_date)
    value = F.coalesce(F.bround(F.avg("n_lines"), 0).cast("long"), F.lit(0).cast("long"))
    return _one_row(orders, start_date, end_date, "mean_lines_per_order", value)


def mean_orders_per_customer(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Orders divided by distinct ordering customers, rounded half to even."""
    orders = orders_in_period(tables, start_date, end_date)
    ratio = F.try_divide(F.count(F.lit(1)), F.count_distinct("customer_id"))
    value = F.coalesce(F.bround(ratio, 0).cast("long"), F.lit(0).cast("long"))
    return _one_row(orders, start_date, end_date, "mean_orders_per_customer", value)


def mean_revenue_per_customer(tables: SalesTables, start_date, end_date) -> DataFrame:
    """Revenue divided by distinct non-null customers of orders with lines."""
    lines = _period_lines(tables, start_date, end_date)
    value = F.coalesce(
        F.try_divide(F.sum(line_amount()), F.count_distinct("customer_id")), F.lit(0.0)
    )
    return _one_row(lines, start_date, end_date, "mean_revenue_per_customer", value)


_KEYS = ["start_date", "end_date"]


def period_metrics(tables: SalesTables, start_date, end_date) -> DataFrame:
    """All nine metrics for one period, in one row, from one pass of the rollup."""
    start, end = as_date(start_date), as_date(end_date)
    orders = orders_in_period(tables, start, end).withColumns({"start_date": start, "end_date": end})
    results = rollup.finish_metrics(rollup.entity_rows(orders, tables.lines, _KEYS), _KEYS)
    period = tables.spark.range(1).select(start.alias("start_date"), end.alias("end_date"))
    return rollup.zero_filled(period.join(results, _KEYS, "left")).select(*_KEYS, *rollup.METRIC_COLUMNS)


def series_periods(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """Every period of a grain sharing a day with ``[first_date, last_date]``.

    Columns start_date and end_date. Without bounds the span is the order dates'
    own, found by an aggregate over the orders (no driver round trip). No rows
    when ``last_date`` is before ``first_date``.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if first_date is None or last_date is None:
        span = tables.orders.agg(
            F.min("order_date").alias("first"), F.max("order_date").alias("last")
        )
        first = F.coalesce(as_date(first_date), F.col("first")) if first_date is not None else F.col("first")
        last = F.coalesce(as_date(last_date), F.col("last")) if last_date is not None else F.col("last")
    else:
        span = tables.spark.range(1)
        first, last = as_date(first_date), as_date(last_date)
    starts = span.select(
        F.explode(
            F.when(
                first <= last,
                F.sequence(period_start(first, grain), period_start(last, grain), grain_step(grain)),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("start_date")
    )
    return starts.select("start_date", period_end(F.col("start_date"), grain).alias("end_date"))


def series_orders(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """Dated orders inside the series' whole periods, tagged with their period's start_date."""
    orders = tables.orders.where(F.col("order_date").isNotNull())
    if first_date is not None:
        orders = orders.where(F.col("order_date") >= period_start(as_date(first_date), grain))
    if last_date is not None:
        last_end = period_end(period_start(as_date(last_date), grain), grain)
        orders = orders.where(F.col("order_date") <= last_end)
    return orders.withColumn("start_date", period_start(F.col("order_date"), grain))


def series_results(tables: SalesTables, grain: str, first_date=None, last_date=None) -> tuple[DataFrame, DataFrame]:
    """Periods of a series, and metrics and winners keyed by start_date."""
    periods = series_periods(tables, grain, first_date, last_date)
    orders = series_orders(tables, grain, first_date, last_date)
    results = rollup.period_results(orders, tables.lines, tables.customers, tables.products, ["start_date"], order_tasks(orders))
    return periods, results


def period_metrics_series(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """All nine metrics for every period of a grain touching a span, empty ones as zeros."""
    periods = series_periods(tables, grain, first_date, last_date)
    orders = series_orders(tables, grain, first_date, last_date)
    results = rollup.finish_metrics(rollup.entity_rows(orders, tables.lines, ["start_date"], order_tasks(orders)), ["start_date"])
    return rollup.zero_filled(periods.join(results, "start_date", "left")).select(
        *_KEYS, *rollup.METRIC_COLUMNS
    )
