"""Cohorts of customers by hand, and their sums against the monthly customer counts."""

import datetime as dt

from pyspark.sql import functions as F

from omzet.operators.cohorts import customer_retention
from omzet.operators.metrics import customer_count
from omzet.sources.tables import read_tables

from .fixture import build

D = dt.date


def test_cohorts_by_hand(spark):
    orders = [(1, "A", D(1996, 11, 30)), (2, "A  ", D(1997, 1, 1)), (3, "A", D(1997, 1, 31)), (4, "a", D(1996, 11, 1))]
    orders += [(5, "B", D(1997, 1, 5)), (6, None, D(1997, 2, 1)), (7, "B", None), (8, "B", D(1900, 1, 1))]
    found = {tuple(r) for r in customer_retention(build(spark, orders=orders)).collect()}
    assert found == {(D(1996, 11, 1), 0, 2, 1.0), (D(1996, 11, 1), 2, 1, 0.5), (D(1997, 1, 1), 0, 1, 1.0)}


def test_a_month_adds_up_to_its_customers(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/sf0.001")
    month = F.add_months("cohort_month", F.col("months_since").cast("int"))
    active = customer_retention(tables).where(month == "1997-12-01").agg(F.sum("n_customers")).first()[0]
    assert active == customer_count(tables, "1997-12-01", "1997-12-31").first().customer_count > 0
