"""Malformed, null and quoted requests, and the reports that list them."""

import os

import pytest

from omzet.functions import sql
from omzet.operators import metrics, reports
from omzet.plans import jobs, refresh
from omzet.sources.tables import read_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_malformed_request_fails_whatever_is_selected(spark, folder):
    report = reports.sales_report(read_tables(spark, folder), "bulanan", "1997-05-25")
    for use in (report.count, report.select("total_money").collect):
        with pytest.raises(Exception, match="malformed period request"):
            use()


def test_malformed_request_fails_in_sql_whatever_is_selected(spark, folder):
    sql.register_sql_functions(read_tables(spark, folder))
    with pytest.raises(Exception, match="malformed period request"):
        spark.sql("SELECT total_money FROM sales_report('bulanan', '1997-05-25')").collect()


def test_sql_takes_null_and_quoted_arguments(spark, folder):
    tables = read_tables(spark, folder)
    sql.register_sql_functions(tables)
    for request in (("it's", "1997-05-25"), (None, "1997-05-25"), ("bulanan", None)):
        assert sql.report_by_sql(spark, *request).collect() == reports.sales_report(tables, *request).collect()
    by_sql = sql.metrics_by_sql(spark, None, "1997-01-31").first().asDict()
    table_form = metrics.period_metrics(tables, None, "1997-01-31").first().asDict()
    assert all(by_sql[name] == table_form[name] for name in sql.METRIC_FUNCTIONS)


def test_rejected_and_reported_requests_complete_each_other(spark, folder):
    rejected = {r.request_id for r in jobs.rejected_report_requests(spark, folder).collect()}
    valid = {r.request_id for r in jobs.resolve_periods(spark, folder).where("valid").collect()}
    assert rejected and not rejected & valid and len(rejected | valid) == 2000


def test_monthly_activity_adds_up_to_the_period_form(spark, folder):
    monthly = jobs.active_customers_by_month(spark, folder).where("country = 'USA' AND month_start = '1997-01-01'")
    period = jobs.active_customers_in_period(spark, folder)
    columns = ["customer_id", "company_name", "jumlah_transaksi"]
    assert sorted(monthly.select(columns).collect()) == sorted(period.select(columns).collect())


def test_publishing_an_empty_span(spark, folder, tmp_path):
    span = ("1997-02-01", "1997-01-01")
    assert refresh.publish_monthly_reports(spark, folder, str(tmp_path), *span).count() == 0
    assert refresh.published_monthly_reports(spark, str(tmp_path), *span).count() == 0
