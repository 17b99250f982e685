"""A small hand-made sales dataset with known answers.

Nine orders around the turn of 1996/1997, built so that each metric's
denominator, the rounding rule, ties, null totals, orders without lines and
reversed periods all show in the results. Names and ids are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from omzet.sources.tables import SalesTables, tables_from_raw

D = dt.date

CUSTOMERS = [
    ("A", "Alpha", "USA"),
    ("B", "Beta", "USA"),
    ("C", "Gamma", "Germany"),
    ("D", "Delta", "USA"),
    ("E", "Epsilon", "usa"),
]
SUPPLIERS = [(1, "Supplier One")]
PRODUCTS = [(1, "Tea", 1, 11.0), (2, "Coffee", 1, 22.0), (3, "Coffee", 1, 5.0)]
ORDERS = [
    (1, "A", D(1996, 12, 30)),
    (2, "A  ", D(1997, 1, 1)),  # fixed-width key with trailing blanks
    (3, "B", D(1997, 1, 1)),
    (4, "A", D(1997, 1, 5)),
    (5, "E", D(1997, 1, 6)),
    (6, None, D(1997, 1, 31)),
    (7, "C", D(1997, 12, 30)),
    (8, "B", D(1996, 2, 29)),
    (9, "C", D(1996, 2, 29)),
]
LINES = [
    (1, 1, 10.0, 1, 0.0),
    (2, 1, 10.0, 2, 0.0),
    (2, 2, 20.0, 1, 0.5),
    (3, 1, 10.0, 1, 0.0),
    (3, 2, 20.0, 2, 0.25),
    (3, 3, 4.0, 1, 0.0),
    (4, 2, 20.0, 4, 0.0),
    (6, 3, 4.0, 50, 0.0),
    (7, 1, 8.0, 5, 0.0),
    (8, 1, 10.0, 3, 0.0),
    (9, 2, 20.0, None, 0.0),
]

CUSTOMER_COLS = "customer_id string, company_name string, country string"
SUPPLIER_COLS = "supplier_id long, company_name string"
PRODUCT_COLS = "product_id long, product_name string, supplier_id long, unit_price float"
ORDER_COLS = "order_id long, customer_id string, order_date date"
LINE_COLS = "order_id long, product_id long, unit_price float, quantity long, discount float"


def build(
    spark: SparkSession,
    customers=CUSTOMERS,
    suppliers=SUPPLIERS,
    products=PRODUCTS,
    orders=ORDERS,
    lines=LINES,
) -> SalesTables:
    return tables_from_raw(
        spark.createDataFrame(orders, ORDER_COLS),
        spark.createDataFrame(lines, LINE_COLS),
        spark.createDataFrame(customers, CUSTOMER_COLS),
        spark.createDataFrame(products, PRODUCT_COLS),
        spark.createDataFrame(suppliers, SUPPLIER_COLS),
    )


# (start, end) -> M1..M9 (period_metrics order), best product id, best customer (name, spend)
EXPECTED = {
    (D(1997, 1, 1), D(1997, 1, 1)): ((74.0, 2, 2, 5, 7, 37.0, 2, 1, 37.0), 1, ("Beta", 44.0)),
    (D(1996, 12, 30), D(1997, 1, 5)): ((164.0, 4, 2, 7, 12, 41.0, 2, 2, 82.0), 2, ("Alpha", 120.0)),
    (D(1997, 1, 1), D(1997, 1, 5)): ((154.0, 3, 2, 6, 11, 154.0 / 3, 2, 2, 77.0), 2, ("Alpha", 110.0)),
    (D(1997, 1, 1), D(1997, 1, 31)): ((354.0, 5, 3, 7, 61, 88.5, 2, 2, 177.0), 3, ("Alpha", 110.0)),
    (D(1997, 1, 1), D(1997, 12, 31)): ((394.0, 6, 4, 8, 66, 78.8, 2, 2, 394.0 / 3), 3, ("Alpha", 110.0)),
    (D(1997, 1, 6), D(1997, 1, 6)): ((0.0, 1, 1, 0, 0, 0.0, 0, 1, 0.0), None, None),
    (D(1997, 1, 31), D(1997, 1, 31)): ((200.0, 1, 0, 1, 50, 200.0, 1, 0, 0.0), 3, None),
    (D(1996, 2, 1), D(1996, 2, 29)): ((30.0, 2, 2, 2, 3, 30.0, 1, 1, 15.0), 2, ("Gamma", None)),
    (D(1997, 1, 31), D(1997, 1, 1)): ((0.0, 0, 0, 0, 0, 0.0, 0, 0, 0.0), None, None),
}
