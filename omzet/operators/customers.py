"""Customer views: customers of a country and their order activity.

Countries match exactly (case and blanks matter; null never matches). Orders
are counted per customer before joining the register, so the join sees at most
one row per customer and a customer with a large share of the orders is
pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.operators.metrics import orders_in_period
from omzet.sources.tables import SalesTables


def customers_in_country(tables: SalesTables, country: str = "USA") -> DataFrame:
    """Registered customers of one country, whatever their activity, with contact data hidden."""
    return tables.customers.where(F.col("country") == F.lit(country)).select(
        "customer_id", "company_name", "country"
    )


def _order_counts(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("jumlah_transaksi"))
    )


def active_customers(tables: SalesTables, country: str = "USA") -> DataFrame:
    """Customers of one country with at least one order, and their all-time order count."""
    return (
        customers_in_country(tables, country)
        .join(_order_counts(tables.orders), "customer_id")
        .select("customer_id", "company_name", F.col("jumlah_transaksi").cast("long"))
    )


def frequent_customers(tables: SalesTables, country: str = "USA", min_orders: int = 5) -> DataFrame:
    """Active customers of one country with strictly more than ``min_orders`` orders."""
    return active_customers(tables, country).where(F.col("jumlah_transaksi") > F.lit(min_orders))


def active_customers_by_country(tables: SalesTables) -> DataFrame:
    """Order counts of every ordering customer with a country, all countries in one pass."""
    register = tables.customers.where(F.col("country").isNotNull())
    return register.join(_order_counts(tables.orders), "customer_id").select(
        "country", "customer_id", "company_name", F.col("jumlah_transaksi").cast("long")
    )


def active_customers_by_month(tables: SalesTables) -> DataFrame:
    """Customers of every country who ordered in each calendar month, with their orders in it."""
    orders = tables.orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    counts = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month_start")).agg(
        F.count("*").alias("jumlah_transaksi")
    )
    register = tables.customers.where(F.col("country").isNotNull())
    return register.join(counts, "customer_id").select(
        "country", "month_start", "customer_id", "company_name", "jumlah_transaksi"
    )


def active_customers_in_period(
    tables: SalesTables, start_date, end_date, country: str = "USA"
) -> DataFrame:
    """Customers of one country who ordered in a period, with their order count in it."""
    orders = orders_in_period(tables, start_date, end_date)
    return (
        customers_in_country(tables, country)
        .join(_order_counts(orders), "customer_id")
        .select("customer_id", "company_name", F.col("jumlah_transaksi").cast("long"))
    )


def publish_view(df: DataFrame, name: str, replace: bool = False) -> None:
    """Publish a query under a session view name; without ``replace`` a taken name fails."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Remove a published view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def view_lifecycle(tables: SalesTables, country: str = "USA", name: str = "customer_activity") -> DataFrame:
    """Publish, replace, query-and-join and drop a customer view; returns the joined query.

    The view first lists the country's customers, is then replaced by their
    order counts, and is joined by name to the register of that country. The
    returned DataFrame was analysed while the view existed, so it stays valid
    after the view is dropped.
    """
    spark = tables.spark
    publish_view(customers_in_country(tables, country), name)
    publish_view(active_customers(tables, country), name, replace=True)
    tables.customers.createOrReplaceTempView(f"{name}_register")
    joined = spark.sql(
        f"""
        SELECT v.customer_id, v.company_name, r.country, v.jumlah_transaksi
        FROM {name} v JOIN {name}_register r ON v.customer_id = r.customer_id
        """
    )
    drop_view(spark, name)
    drop_view(spark, f"{name}_register")
    return joined
