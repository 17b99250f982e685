"""Customers followed over time: who comes back after the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omzet.sources.tables import SalesTables

NO_DATE = "1900-01-01"  # what the source stores for an unknown order date


def customer_retention(tables: SalesTables) -> DataFrame:
    """How many customers of each cohort ordered again so many months after their first order.

    A customer's cohort is the month of its first dated order. Its orders are reduced to the
    set of their months before they are shuffled, so that a customer with very many of them
    costs no more than others.
    """
    dated = tables.orders.where(f"customer_id IS NOT NULL AND order_date <> DATE '{NO_DATE}'")
    months = dated.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = active.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("long").alias("months_since")
    ).agg(F.count("*").alias("n_customers"))
    # One row per month is left of each cohort. Its largest count is that of its first month.
    won = F.max("n_customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("share", F.col("n_customers") / won)
