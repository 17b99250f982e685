"""Different routes to the same numbers agree."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from omzet import read_tables
from omzet.functions import sql as sql_functions
from omzet.operators import metrics, reports
from omzet.operators.rollup import METRIC_COLUMNS

from .compare import same_rows

D = dt.date


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_days_add_up_to_months(tables):
    days = reports.daily_sales_report(tables, "1997-01-01", "1997-12-31")
    months = reports.monthly_sales_report(tables, "1997-01-01", "1997-12-31")
    summed = days.groupBy(F.trunc("start_date", "month").alias("m")).agg(
        F.sum("total_money").alias("money"), F.sum("total_transaction").alias("orders"),
        F.sum("total_product_sold").alias("units"),
    )
    got = {r.m: (r.money, r.orders, r.units) for r in summed.collect()}
    want = {r.start_date: (r.total_money, r.total_transaction, r.total_product_sold) for r in months.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], rel=1e-9) and got[k][1:] == want[k][1:]


@pytest.mark.parametrize("grain, period_type, text", [
    ("week", "mingguan", "1997-05-21"), ("month", "bulanan", "1997-05"), ("year", "tahunan", "1998"),
])
def test_series_rows_equal_single_reports(tables, grain, period_type, text):
    single = reports.sales_report(tables, period_type, text).collect()
    start = single[0].start_date
    series = reports.sales_report_series(tables, grain, start, start).collect()
    ok, why = same_rows(series, single)
    assert ok, why


def test_batch_rows_equal_single_reports(spark, tables):
    requests = spark.createDataFrame(
        [(1, "bulanan", "1997-05", None), (2, "bulanan", "1997-05", None), (3, "range", "1997-04-20", "1997-06-02"),
         (4, "mingguan", "1998-01-01", None), (5, "harian", "1997-13-01", None), (6, "range", "1998-02-01", "1998-01-01")],
        "request_id long, type string, date1 string, date2 string",
    )
    report, rejected = reports.sales_report_batch(tables, requests)
    assert [r.request_id for r in rejected.collect()] == [5]
    rows = {r.request_id: r for r in report.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6]
    for rid, args in [(1, ("bulanan", "1997-05")), (3, ("range", "1997-04-20", "1997-06-02")),
                      (4, ("mingguan", "1998-01-01")), (6, ("range", "1998-02-01", "1998-01-01"))]:
        single = reports.sales_report(tables, *args).collect()
        ok, why = same_rows([tuple(rows[rid])[1:]], single)
        assert ok, (rid, why)
    assert tuple(rows[1])[1:] == tuple(rows[2])[1:]


def test_key_value_is_the_report_as_text(tables):
    report = reports.sales_report(tables, "bulanan", "1997-05").first()
    kv = [r.value for r in reports.sales_report_key_value(tables, "bulanan", "1997-05").collect()]
    assert kv[0] == "bulanan" and kv[1] == "1997-05-01" and kv[4] == str(report.total_transaction)
    assert float(kv[3]) == report.total_money


def test_sql_functions_equal_dataframe_operators(spark, tables):
    sql_functions.register_sql_functions(tables)
    by_sql = sql_functions.metrics_by_sql(spark, "1997-05-01", "1997-05-31").collect()
    by_df = metrics.period_metrics(tables, "1997-05-01", "1997-05-31").collect()
    ok, why = same_rows(by_sql, by_df)
    assert ok, why
    for args in [("bulanan", "1997-05"), ("mingguan", "1997-05-25"), ("range", "1997-05-01", "1997-05-25")]:
        ok, why = same_rows(sql_functions.report_by_sql(spark, *args).collect(), reports.sales_report(tables, *args).collect())
        assert ok, (args, why)
    kv_sql = spark.sql("SELECT * FROM sales_report_key_value('bulanan', '1997-05')").collect()
    kv_df = reports.sales_report_key_value(tables, "bulanan", "1997-05").collect()
    assert [r.key for r in kv_sql] == [r.key for r in kv_df]
    resolved = spark.sql("SELECT * FROM resolve_periods('mingguan', '1997-01-01')").first()
    assert (resolved.start_date, resolved.end_date) == (D(1996, 12, 30), D(1997, 1, 5))
    anchor = spark.sql("SELECT calendar_revenue('tahunan', DATE'1997-06-01') AS t").first().t
    assert anchor == pytest.approx(metrics.total_revenue(tables, "1997-01-01", "1997-12-31").first().total_revenue, rel=1e-9)
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM sales_report('bulanan', '1997-05-25')").collect()


def test_function_lifecycle(spark, tables):
    row = sql_functions.function_lifecycle(tables).first()
    assert row.plain_create_refused and row.dropped
    assert not spark.catalog.functionExists("total_revenue")


def test_repartitioning_changes_nothing(spark, tables):
    shuffled = tables.__class__(
        orders=tables.orders.repartition(7), lines=tables.lines.repartition(5),
        customers=tables.customers, products=tables.products, suppliers=tables.suppliers,
    )
    a = metrics.period_metrics_series(tables, "month", "1997-01-01", "1997-12-31").collect()
    b = metrics.period_metrics_series(shuffled, "month", "1997-01-01", "1997-12-31").collect()
    ok, why = same_rows(a, b)
    assert ok, why
    assert set(METRIC_COLUMNS) <= set(a[0].asDict())
