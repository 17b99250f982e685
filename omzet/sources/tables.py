"""Declared schemas of the sales exports and typed scans over them.

The exports arrive as one Parquet table (file or folder) per source table. Each
scan reads with the declared schema, keeps only the columns the reports use and
normalises the customer key: the source system stores it as a fixed-width text,
so trailing blanks carry no meaning and are removed. Nothing else is cleaned;
the audits report the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("contact_title", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity_per_unit", T.StringType()),
        T.StructField("unit_price", T.FloatType()),
        T.StructField("discontinued", T.BooleanType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("required_date", T.DateType()),
        T.StructField("shipped_date", T.DateType()),
        T.StructField("freight", T.FloatType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.FloatType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", T.FloatType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("date1", T.StringType()),
        T.StructField("date2", T.StringType()),
    ]
)

# Declared schema and primary-key columns of every export, by table name.
SCHEMAS = {
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "report_requests": REPORT_REQUESTS,
}
PRIMARY_KEYS = {
    "customers": ["customer_id"],
    "suppliers": ["supplier_id"],
    "products": ["product_id"],
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "report_requests": ["request_id"],
}


def customer_key(c: Column | str) -> Column:
    """The customer key as compared everywhere: trailing blanks removed, case kept."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One export with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def scan_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with the reporting columns: order_id, customer_id, order_date."""
    return order_headers.select(
        F.col("order_id").cast("long"),
        customer_key("customer_id").alias("customer_id"),
        F.col("order_date").cast("date"),
    )


def scan_order_details(order_details: DataFrame) -> DataFrame:
    """Order lines with their five declared columns, repeats kept."""
    return order_details.select(
        F.col("order_id").cast("long"),
        F.col("product_id").cast("long"),
        F.col("unit_price").cast("float"),
        F.col("quantity").cast("long"),
        F.col("discount").cast("float"),
    )


def scan_customers(customers: DataFrame) -> DataFrame:
    """Customer register with id, name and country; contact data is not read."""
    return customers.select(
        customer_key("customer_id").alias("customer_id"),
        F.col("company_name"),
        F.col("country"),
    )


def scan_products(products: DataFrame) -> DataFrame:
    """Catalogue with id, name, supplier and catalogue price."""
    return products.select(
        F.col("product_id").cast("long"),
        F.col("product_name"),
        F.col("supplier_id").cast("long"),
        F.col("unit_price").cast("float"),
    )


def scan_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier register with id and name."""
    return suppliers.select(F.col("supplier_id").cast("long"), F.col("company_name"))


@dataclass(frozen=True)
class SalesTables:
    """The five typed inputs of every report, as lazy DataFrames.

    ``orders`` has order_id, customer_id, order_date; ``lines`` has order_id,
    product_id, unit_price, quantity, discount; ``customers`` has customer_id,
    company_name, country; ``products`` has product_id, product_name,
    supplier_id, unit_price; ``suppliers`` has supplier_id, company_name.
    """

    orders: DataFrame
    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    suppliers: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession


def tables_from_raw(
    order_headers: DataFrame,
    order_details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
) -> SalesTables:
    """Typed tables from raw export DataFrames of any source."""
    return SalesTables(
        orders=scan_orders(order_headers),
        lines=scan_order_details(order_details),
        customers=scan_customers(customers),
        products=scan_products(products),
        suppliers=scan_suppliers(suppliers),
    )


def read_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Typed tables from a folder holding ``<table>.parquet`` for each export."""
    return tables_from_raw(
        read_raw(spark, folder, "order_headers"),
        read_raw(spark, folder, "order_details"),
        read_raw(spark, folder, "customers"),
        read_raw(spark, folder, "products"),
        read_raw(spark, folder, "suppliers"),
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The report request table (request_id, type, date1, date2)."""
    return read_raw(spark, folder, "report_requests")
