"""Approximate monthly figures for very large order tables.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation: a few kilobytes of state per month, merged
across partitions, instead of shuffling every distinct value.

Heavy products are found from exact sums, which map-side aggregation keeps small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omzet.sources.tables import SalesTables

RSD = 0.01
# Products reported: estimated share of the month's units at or above this.
REPORT_SHARE = 0.015


def _months(tables: SalesTables) -> DataFrame:
    return tables.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month_start")
    )


def approx_customer_count_by_month(tables: SalesTables, rsd: float = RSD) -> DataFrame:
    """Estimated distinct ordering customers per month holding orders."""
    return _months(tables).groupBy("month_start").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customer_count_estimate")
    )


def approx_order_product_pairs_by_month(tables: SalesTables, rsd: float = RSD) -> DataFrame:
    """Estimated distinct (order, product) pairs per month holding orders (0 without lines)."""
    lines = tables.lines.select(
        "order_id", F.xxhash64("order_id", "product_id").alias("_pair")
    )
    joined = _months(tables).join(lines, "order_id", "left")
    return joined.groupBy("month_start").agg(
        F.approx_count_distinct("_pair", rsd).cast("long").alias("pairs_estimate")
    )


def approx_top_products_by_month(tables: SalesTables) -> DataFrame:
    """Products with at least ``REPORT_SHARE`` of their month's units, with those units.

    Lines are summed by month and product before the shuffle, so the sums are exact whatever
    the signs of the quantities; months without positive units have no shares.
    """
    lines = _months(tables).select("order_id", "month_start").join(
        tables.lines.select("order_id", "product_id", "quantity"), "order_id"
    )
    units = lines.groupBy("month_start", "product_id").agg(F.sum("quantity").alias("units"))
    return (
        units.withColumn("month_total", F.sum("units").over(Window.partitionBy("month_start")))
        .where((F.col("month_total") > 0) & (F.col("units") >= F.col("month_total") * F.lit(REPORT_SHARE)))
        .select("month_start", "product_id", F.col("units").cast("long").alias("units_estimate"))
    )
