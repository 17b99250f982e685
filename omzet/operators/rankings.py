"""Top product and top customer of a period.

Winners: the largest total, where a null total (every value null) ranks above
every number, and ties go to the smallest id (customer ids in code-point
order). Unknown products and null or unregistered customers take no part.
Totals are aggregated per id first and only then joined to the catalogue or
register, so the join sees one row per id and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omzet.functions.amounts import line_amount
from omzet.operators.metrics import orders_in_period, series_results
from omzet.sources.tables import SalesTables

_RANK = "_rank"


def _first_per_period(df: DataFrame, keys: Sequence[str], total: str, ident: str) -> DataFrame:
    order = [F.col(total).desc_nulls_first(), F.col(ident).asc()]
    if not keys:
        return df.orderBy(*order).limit(1)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def best_products(product_rows: DataFrame, products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per period key: product_id, product_name, catalogue unit_price of the top seller."""
    catalogue = products.select("product_id", "product_name", "unit_price")
    ranked = _first_per_period(
        product_rows.select(*keys, "product_id", "units").join(catalogue, "product_id"),
        keys,
        "units",
        "product_id",
    )
    return ranked.select(*keys, "product_id", "product_name", "unit_price")


def best_customers(customer_rows: DataFrame, customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per period key: customer_id, company_name, total_spending of the top spender."""
    register = customers.select("customer_id", "company_name")
    buyers = customer_rows.where(
        F.col("customer_id").isNotNull() & (F.col("n_with_lines") > 0)
    ).select(*keys, "customer_id", F.col("revenue").alias("total_spending"))
    ranked = _first_per_period(
        buyers.join(register, "customer_id"), keys, "total_spending", "customer_id"
    )
    return ranked.select(*keys, "customer_id", "company_name", "total_spending")


def best_product(tables: SalesTables, start_date, end_date) -> DataFrame:
    """The product with the most units in one period, with its catalogue price (0 or 1 row)."""
    lines = orders_in_period(tables, start_date, end_date).select("order_id").join(
        tables.lines.select("order_id", "product_id", "quantity"), "order_id"
    )
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return best_products(units, tables.products, [])


def best_customer(tables: SalesTables, start_date, end_date) -> DataFrame:
    """The registered customer with the highest spending in one period (0 or 1 row)."""
    orders = orders_in_period(tables, start_date, end_date).where(F.col("customer_id").isNotNull())
    lines = orders.select("order_id", "customer_id").join(
        tables.lines.select("order_id", line_amount().alias("amount")), "order_id"
    )
    spend = lines.groupBy("customer_id").agg(
        F.sum("amount").alias("revenue"), F.lit(1).alias("n_with_lines")
    )
    return best_customers(spend, tables.customers, [])


def best_product_series(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """The top product of every period of a grain touching a span (periods without one give no row)."""
    periods, results = series_results(tables, grain, first_date, last_date)
    return periods.join(results.where(F.col("best_product_id").isNotNull()), "start_date").select(
        "start_date",
        "end_date",
        F.col("best_product_id").alias("product_id"),
        F.col("best_product_name").alias("product_name"),
        F.col("best_product_price").alias("unit_price"),
    )


def best_customer_series(tables: SalesTables, grain: str, first_date=None, last_date=None) -> DataFrame:
    """The top registered spender of every period of a grain touching a span."""
    periods, results = series_results(tables, grain, first_date, last_date)
    return periods.join(results.where(F.col("best_customer_id").isNotNull()), "start_date").select(
        "start_date",
        "end_date",
        F.col("best_customer_id").alias("customer_id"),
        F.col("best_customer_name").alias("company_name"),
        F.col("best_customer_spending").alias("total_spending"),
    )
