"""Rejections that pass from suppliers to products to order lines."""

import tempfile

from pyspark.sql import functions as F

from omzet.sources.constraints import load_constrained_tables
from omzet.sources.tables import SCHEMAS


def _export(spark, folder, table, columns, rows):
    """A table with its declared columns, of which only some are filled."""
    df = spark.createDataFrame(rows, columns)
    full = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
    df.select(*full).write.parquet(f"{folder}/{table}.parquet")


def test_rejected_parents_take_their_children_with_them(spark):
    source, target = tempfile.mkdtemp(prefix="omzet-in-"), tempfile.mkdtemp(prefix="omzet-out-") + "/load"
    long, padded = "x" * 41, "é" * 40 + "   "
    _export(spark, source, "suppliers", "supplier_id long, company_name string", [(1, long), (2, padded), (3, "c"), (3, long)])
    _export(spark, source, "customers", "customer_id string, company_name string", [("A  ", "a"), ("A", None), ("B", long)])
    products = [(10, "tea", 1), (11, "salt", 2), (12, long, 1), (13, "rice", None), (14, "oats", 9), (11, "salt", 1)]
    _export(spark, source, "products", "product_id long, product_name string, supplier_id long", products)
    _export(spark, source, "order_headers", "order_id long, customer_id string", [(1, "A "), (2, "B"), (3, None), (4, "a")])
    lines = [(1, 10), (1, 11), (1, 11), (1, 11), (2, 11), (3, 13), (5, 13), (3, 12)]
    _export(spark, source, "order_details", "order_id long, product_id long", lines)

    found = {tuple(r) for r in load_constrained_tables(spark, source, target).collect()}
    assert found == {
        ("suppliers", "1", "length", 1),
        ("suppliers", "3", "length", 1),
        ("customers", "A", "repeated_key", 1),
        ("customers", "B", "length", 1),
        ("products", "10", "reference", 1),
        ("products", "11", "reference", 1),
        ("products", "12", "length", 1),
        ("products", "14", "reference", 1),
        ("order_headers", "2", "reference", 1),
        ("order_headers", "4", "reference", 1),
        ("order_details", "1,10", "reference", 1),
        ("order_details", "1,11", "repeated_key", 2),
        ("order_details", "2,11", "reference", 1),
        ("order_details", "5,13", "reference", 1),
        ("order_details", "3,12", "reference", 1),
    }
    accepted = spark.read.parquet(f"{target}/order_details/outcome=accepted")
    assert sorted((r.order_id, r.product_id) for r in accepted.collect()) == [(1, 11), (3, 13)]
    assert spark.read.parquet(f"{target}/order_details").count() == len(lines)
