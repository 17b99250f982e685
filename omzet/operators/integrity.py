"""Key and length audits: the constraints the exports declare but cannot enforce.

Parquet has no keys, so instead of rejecting rows on write the audits report
violations: repeated or null primary keys, references without a parent, and
names over the declared 40 characters. No input row is changed or dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.sources.tables import SalesTables

NAME_LIMIT = 40


def _key_text(columns: list[str]) -> Column:
    parts = [F.col(c).cast("string") for c in columns]
    return parts[0] if len(parts) == 1 else F.concat(*[p for c in parts for p in (c, F.lit(","))][:-1])


def primary_key_checks(tables: SalesTables) -> list[tuple[str, list[str], DataFrame]]:
    """(table name, key columns, table) for each declared primary key."""
    return [
        ("customers", ["customer_id"], tables.customers),
        ("suppliers", ["supplier_id"], tables.suppliers),
        ("products", ["product_id"], tables.products),
        ("order_headers", ["order_id"], tables.orders),
        ("order_details", ["order_id", "product_id"], tables.lines),
    ]


def _key_findings(table: str, keys: list[str], df: DataFrame) -> DataFrame:
    counted = df.select(_key_text(keys).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counted.where(F.col("key").isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), "key", "n_rows"
    )


def audit_primary_keys(tables: SalesTables) -> DataFrame:
    """One row per table and key value that is null or held by two or more rows."""
    parts = [_key_findings(t, k, df) for t, k, df in primary_key_checks(tables)]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_checks(tables: SalesTables) -> list[tuple[str, str, DataFrame, DataFrame, str]]:
    """(child table, child column, child, parent, parent column) for each declared reference."""
    return [
        ("products", "supplier_id", tables.products, tables.suppliers, "supplier_id"),
        ("order_headers", "customer_id", tables.orders, tables.customers, "customer_id"),
        ("order_details", "order_id", tables.lines, tables.orders, "order_id"),
        ("order_details", "product_id", tables.lines, tables.products, "product_id"),
    ]


def _orphans(table: str, column: str, child: DataFrame, parent: DataFrame, parent_column: str) -> DataFrame:
    # References are counted per value first (map-side partial aggregation), so a
    # value held by a large share of the rows crosses the shuffle as one row per task.
    refs = (
        child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
        .groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = parent.select(F.col(parent_column).alias("_ref"))
    missing = refs.join(parents, "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_orphans")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_orphans"
    )


def audit_foreign_keys(tables: SalesTables) -> DataFrame:
    """Four rows: non-null references without a parent, counted per child row."""
    return reduce(DataFrame.unionByName, [_orphans(*c) for c in foreign_key_checks(tables)])


def text_length_checks(tables: SalesTables) -> list[tuple[str, str, DataFrame]]:
    return [
        ("customers", "company_name", tables.customers),
        ("suppliers", "company_name", tables.suppliers),
        ("products", "product_name", tables.products),
    ]


def audit_text_lengths(tables: SalesTables, limit: int = NAME_LIMIT) -> DataFrame:
    """Three rows: names longer than the limit after trailing blanks, in characters."""
    parts = [
        df.agg(F.count_if(F.char_length(F.rtrim(F.col(c))) > limit).alias("n_too_long")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "n_too_long"
        )
        for t, c, df in text_length_checks(tables)
    ]
    return reduce(DataFrame.unionByName, parts)


def integrity_findings(tables: SalesTables) -> DataFrame:
    """Twelve rows (check, table_name, column_name, n_violations), zero counts included."""
    keys = [
        (t, ",".join(k), _key_findings(t, k, df).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n")))
        for t, k, df in primary_key_checks(tables)
    ]
    pk = [
        n.select(F.lit("primary_key").alias("check"), F.lit(t).alias("table_name"),
                 F.lit(c).alias("column_name"), F.col("n").cast("long").alias("n_violations"))
        for t, c, n in keys
    ]
    fk = audit_foreign_keys(tables).select(
        F.lit("foreign_key").alias("check"), "table_name", "column_name",
        F.col("n_orphans").alias("n_violations"),
    )
    lengths = audit_text_lengths(tables).select(
        F.lit("text_length").alias("check"), "table_name", "column_name",
        F.col("n_too_long").alias("n_violations"),
    )
    return reduce(DataFrame.unionByName, [*pk, fk, lengths])
