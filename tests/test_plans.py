"""Physical plans: filters reach the scan, no Python on the report path, equi-joins for batches."""

import os

import pytest

from omzet import read_tables
from omzet.operators import metrics, reports


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    # Keep scan metadata (pushed filters, read schema) untruncated in plan text.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_period_filter_is_pushed_to_the_scan(tables):
    plan = _plan(metrics.total_revenue(tables, "1997-01-01", "1997-01-31"))
    assert "GreaterThanOrEqual(order_date,1997-01-01)" in plan
    assert "LessThanOrEqual(order_date,1997-01-31)" in plan


def test_requested_period_is_folded_and_pushed(tables):
    plan = _plan(reports.sales_report(tables, "bulanan", "1997-02"))
    assert "GreaterThanOrEqual(order_date,1997-02-01)" in plan
    assert "LessThanOrEqual(order_date,1997-02-28)" in plan


def test_scans_read_only_needed_columns(tables):
    plan = _plan(metrics.order_count(tables, "1997-01-01", "1997-01-31"))
    assert "ReadSchema: struct<order_date:date>" in plan


@pytest.mark.parametrize("build", [
    lambda t: reports.sales_report(t, "bulanan", "1997-02"),
    lambda t: reports.monthly_sales_report(t),
    lambda t: metrics.period_metrics_series(t, "week"),
])
def test_no_python_on_the_report_path(tables, build):
    plan = _plan(build(tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_batch_tags_days_with_an_equi_join(spark, tables):
    requests = spark.createDataFrame(
        [(1, "bulanan", "1997-05", None), (2, "range", "1997-04-20", "1997-06-02")],
        "request_id long, type string, date1 string, date2 string",
    )
    report, _ = reports.sales_report_batch(tables, requests)
    plan = _plan(report)
    assert "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
