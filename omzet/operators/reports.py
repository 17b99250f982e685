"""Sales reports: the wide one-row report, its key/value form, series and batches.

A report row holds the period type and bounds, eight metrics and two winners:

=============================  =====================================
report column                  metric
=============================  =====================================
total_money                    total revenue
total_transaction              orders
total_product_sold             units sold
total_customer                 distinct ordering customers
mean_money_per_transaction     revenue per order with priced lines
mean_product_per_transaction   lines per order with lines (rounded)
mean_transaction_per_customer  orders per customer (rounded)
mean_money_per_customer        revenue per customer with lines
best_sold_product              name of the top product by units
best_customer                  name of the top registered spender
=============================  =====================================

Every form is built on the shared rollup: one read of each fact table, however
many periods are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.functions.periods import GRAIN_TYPE, resolve
from omzet.functions.text import plain_text, shortest_scientific
from omzet.operators import blocks, rollup
from omzet.operators.metrics import series_results
from omzet.operators.sizing import ENTITY_ROWS_PER_TASK, broadcast_if_small, order_tasks, tasks_for
from omzet.sources.tables import SalesTables

# Report column for each period metric, in report order.
REPORT_METRICS = (
    ("total_money", "total_revenue"),
    ("total_transaction", "order_count"),
    ("total_product_sold", "units_sold"),
    ("total_customer", "customer_count"),
    ("mean_money_per_transaction", "mean_revenue_per_order"),
    ("mean_product_per_transaction", "mean_lines_per_order"),
    ("mean_transaction_per_customer", "mean_orders_per_customer"),
    ("mean_money_per_customer", "mean_revenue_per_customer"),
)
REPORT_COLUMNS = (
    "type",
    "start_date",
    "end_date",
    *(name for name, _ in REPORT_METRICS),
    "best_sold_product",
    "best_customer",
)

# Labels of the key/value report, in output order, with the report column each shows.
KEY_VALUE_LABELS = (
    ("Tipe periode", "type"),
    ("start_date", "start_date"),
    ("end_date", "end_date"),
    ("Total pemasukan", "total_money"),
    ("Total transaksi", "total_transaction"),
    ("Total produk terjual", "total_product_sold"),
    ("Total pelanggan", "total_customer"),
    ("Rata-rata jumlah uang per transaksi", "mean_money_per_transaction"),
    ("Rata-rata jumlah item per transaksi", "mean_product_per_transaction"),
    ("Rata-rata transaksi tiap pelanggan", "mean_transaction_per_customer"),
    ("Rata-rata pembelanjaan tiap pelanggan", "mean_money_per_customer"),
    ("Produk paling banyak terjual", "best_sold_product"),
    ("Pelanggan paling banyak bertransaksi", "best_customer"),
)

_DOUBLES = {"total_money", "mean_money_per_transaction", "mean_money_per_customer"}
_NAMES = {"best_sold_product", "best_customer"}


def attach(periods: DataFrame, results: DataFrame, keys: Sequence[str], leading: Sequence[str] = ()) -> DataFrame:
    """Report rows for every period; periods without orders get zeros and no winners."""
    joined = rollup.zero_filled(periods.join(results, list(keys), "left"))
    return joined.selectExpr(
        *leading,
        "type",
        "start_date",
        "end_date",
        *[f"{metric} AS {name}" for name, metric in REPORT_METRICS],
        "best_product_name AS best_sold_product",
        "best_customer_name AS best_customer",
    )


def _well_formed(valid: Column, what: Column) -> Column:
    """True, or an error. As a filter it runs whichever columns are selected later."""
    error = F.raise_error(F.concat(F.lit("malformed period request: "), what))
    return F.when(valid, F.lit(True)).otherwise(error.cast("boolean"))


def sales_report(tables: SalesTables, period_type: str | None, date1: str | None, date2: str | None = None) -> DataFrame:
    """The wide report for one requested period; malformed date text fails the job."""
    t = F.lit(period_type).cast("string")
    d1, d2 = F.lit(date1).cast("string"), F.lit(date2).cast("string")
    start, end, valid = resolve(period_type, date1, date2, columns=False)
    keys = ["start_date", "end_date"]
    orders = tables.orders.where(F.col("order_date").between(start, end)).withColumns(
        {"start_date": start, "end_date": end}
    )
    results = rollup.period_results(orders, tables.lines, tables.customers, tables.products, keys)
    period = tables.spark.range(1).where(_well_formed(valid, F.concat_ws(" ", t, d1, d2))).select(
        t.alias("type"),
        start.alias("start_date"),
        end.alias("end_date"),
    )
    return attach(period, results, keys)


def sales_report_series(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """The wide report for every day, week, month or year touching a span, empty ones included."""
    periods, results = series_results(tables, grain, first_date, last_date)
    periods = periods.select(F.lit(GRAIN_TYPE[grain]).alias("type"), "start_date", "end_date")
    return attach(periods, results, ["start_date"])


def daily_sales_report(tables: SalesTables, first_date=None, last_date=None) -> DataFrame:
    return sales_report_series(tables, "day", first_date, last_date)


def weekly_sales_report(tables: SalesTables, first_date=None, last_date=None) -> DataFrame:
    return sales_report_series(tables, "week", first_date, last_date)


def monthly_sales_report(tables: SalesTables, first_date=None, last_date=None) -> DataFrame:
    return sales_report_series(tables, "month", first_date, last_date)


def yearly_sales_report(tables: SalesTables, first_date=None, last_date=None) -> DataFrame:
    return sales_report_series(tables, "year", first_date, last_date)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Each request with its bounds and a validity flag (request_id, type, date1, date2, start_date, end_date, valid)."""
    start, end, valid = resolve("type", "date1", "date2")
    return requests.select(
        "request_id", "type", "date1", "date2",
        start.alias("start_date"), end.alias("end_date"), valid.alias("valid"),
    )


def block_rows(day_rows: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Day-level entity rows summed per day, month and year block, in one aggregation."""
    blocks_of_day = F.array(
        *[
            F.struct(F.lit(grain).alias("grain"), blocks.block_start(F.col("order_date"), grain).alias("block"))
            for grain in (blocks.DAY, blocks.MONTH, blocks.YEAR)
        ]
    )
    tagged = day_rows.select("*", F.inline(blocks_of_day)).drop("order_date")
    return rollup.regroup(tagged, ["grain", "block", *others])


def batch_results(tables: SalesTables, periods: DataFrame) -> DataFrame:
    """Report metrics and winners for many possibly overlapping periods at once.

    Orders and lines are rolled up once to one row per day and customer or
    product. These rows are dealt by customer and product, and all further work
    on one of them stays where it is: summing its days per month and year,
    joining the (period, block) list and summing the blocks of each period. What
    leaves a partition is one row of partial sums per period.

    The block list is bounded by the request list (about 80 blocks plus one per
    year for each period), not by the data. It is broadcast when a count shows it
    small; a larger one is joined by a shuffle.
    """
    keys = ["start_date", "end_date"]
    orders = tables.orders.where(F.col("order_date").isNotNull())
    days = rollup.entity_rows(orders, tables.lines, ["order_date"], order_tasks(orders))
    # There are about as many rows per day and customer or product as lines, or fewer.
    tasks = tasks_for(tables.lines, ENTITY_ROWS_PER_TASK) or 1
    dealt = rollup.with_known(days, tables.customers, tables.products).repartition(tasks, "kind", "customer_id", "product_id")
    covering = broadcast_if_small(blocks.period_blocks(periods))
    joined = block_rows(dealt, ["_known"]).join(covering, ["grain", "block"])
    return rollup.finish_known(rollup.regroup(joined, [*keys, "_known"]), tables.customers, tables.products, keys)


def sales_report_batch(tables: SalesTables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report rows for every valid request, and the malformed requests set aside.

    Returns ``(report, rejected)``: the report has request_id then the wide
    report's columns; rejected has request_id, type, date1, date2.
    """
    resolved = resolve_requests(requests)
    rejected = resolved.where(~F.col("valid")).select("request_id", "type", "date1", "date2")
    good = resolved.where(F.col("valid")).select("request_id", "type", "start_date", "end_date")
    periods = (
        good.where(F.col("start_date") <= F.col("end_date")).select("start_date", "end_date").distinct()
    )
    results = batch_results(tables, periods)
    report = attach(good, results, ["start_date", "end_date"], leading=["request_id"])
    return report, rejected


def _text(column: str) -> Column:
    c = F.col(column)
    if column in ("start_date", "end_date"):
        return F.date_format(c, "yyyy-MM-dd")
    if column in _DOUBLES:
        return plain_text(column, f"_sci_{column}")
    if column in _NAMES:
        return F.coalesce(c, F.lit("N/A"))
    return c.cast("string")


def key_value(report: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Thirteen labelled text rows per report row, in report order."""
    printed = report.select(
        "*", *[shortest_scientific(c).alias(f"_sci_{c}") for c in sorted(_DOUBLES)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("key"), _text(column).alias("value"))
            for label, column in KEY_VALUE_LABELS
        ]
    )
    return printed.select(*leading, F.inline(rows))


def sales_report_key_value(tables: SalesTables, period_type, date1, date2=None) -> DataFrame:
    """The one-period report as thirteen (key, value) rows."""
    return key_value(sales_report(tables, period_type, date1, date2))


def sales_report_batch_key_value(tables: SalesTables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Thirteen (request_id, key, value) rows per valid request, and the rejected requests."""
    report, rejected = sales_report_batch(tables, requests)
    return key_value(report, ["request_id"]), rejected


def monthly_report_key_value(tables: SalesTables, first_date=None, last_date=None) -> DataFrame:
    """Thirteen (month_start, key, value) rows per month touching a span."""
    report = monthly_sales_report(tables, first_date, last_date)
    return key_value(report.withColumn("month_start", F.col("start_date")), ["month_start"])
