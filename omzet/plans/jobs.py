"""Jobs over a folder of exports, each ``job(spark, tables_dir, **parameters)``.

Each job reads the export tables from ``tables_dir`` (one ``<table>.parquet``
per table), runs one operator with its parameters and returns the result as a
lazy DataFrame. Jobs that must write (rejected requests, findings) write under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omzet.operators import (
    baskets,
    calendar,
    cohorts,
    columns,
    customers,
    estimates,
    integrity,
    metrics,
    rankings,
    reports,
)
from omzet.session import job_folder, require_ansi
from omzet.sources import constraints
from omzet.sources import tables as src

# Default period of the single-period jobs: January 1997.
FIRST_DAY, LAST_DAY = "1997-01-01", "1997-01-31"
DEFAULT_REQUEST = ("bulanan", "1997-01", None)


def _tables(spark: SparkSession, tables_dir: str) -> src.SalesTables:
    require_ansi(spark)
    return src.read_tables(spark, tables_dir)


def scan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).orders


def scan_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).lines


def scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).customers


def scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).products


def scan_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).suppliers


def resolve_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = src.read_requests(spark, tables_dir)
    return reports.resolve_requests(requests).select(
        "request_id", "type", "start_date", "end_date", "valid"
    )


def rejected_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed requests that the batch reports set aside, as they were sent."""
    requests = reports.resolve_requests(src.read_requests(spark, tables_dir))
    return requests.where("NOT valid").select("request_id", "type", "date1", "date2")


def total_revenue(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.total_revenue(_tables(spark, tables_dir), start_date, end_date)


def order_count(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.order_count(_tables(spark, tables_dir), start_date, end_date)


def customer_count(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.customer_count(_tables(spark, tables_dir), start_date, end_date)


def order_product_pairs(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.order_product_pairs(_tables(spark, tables_dir), start_date, end_date)


def units_sold(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.units_sold(_tables(spark, tables_dir), start_date, end_date)


def mean_revenue_per_order(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.mean_revenue_per_order(_tables(spark, tables_dir), start_date, end_date)


def mean_lines_per_order(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.mean_lines_per_order(_tables(spark, tables_dir), start_date, end_date)


def mean_orders_per_customer(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.mean_orders_per_customer(_tables(spark, tables_dir), start_date, end_date)


def mean_revenue_per_customer(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.mean_revenue_per_customer(_tables(spark, tables_dir), start_date, end_date)


def period_metrics(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return metrics.period_metrics(_tables(spark, tables_dir), start_date, end_date)


def period_metrics_series(spark, tables_dir, grain="week", first_date=None, last_date=None) -> DataFrame:
    return metrics.period_metrics_series(_tables(spark, tables_dir), grain, first_date, last_date)


def best_product(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return rankings.best_product(_tables(spark, tables_dir), start_date, end_date)


def best_customer(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return rankings.best_customer(_tables(spark, tables_dir), start_date, end_date)


def best_product_series(spark, tables_dir, grain="day", first_date=None, last_date=None) -> DataFrame:
    return rankings.best_product_series(_tables(spark, tables_dir), grain, first_date, last_date)


def best_customer_series(spark, tables_dir, grain="day", first_date=None, last_date=None) -> DataFrame:
    return rankings.best_customer_series(_tables(spark, tables_dir), grain, first_date, last_date)


def sales_report(spark, tables_dir, period_type=DEFAULT_REQUEST[0], date1=DEFAULT_REQUEST[1], date2=DEFAULT_REQUEST[2]) -> DataFrame:
    return reports.sales_report(_tables(spark, tables_dir), period_type, date1, date2)


def sales_report_key_value(spark, tables_dir, period_type=DEFAULT_REQUEST[0], date1=DEFAULT_REQUEST[1], date2=DEFAULT_REQUEST[2]) -> DataFrame:
    return reports.sales_report_key_value(_tables(spark, tables_dir), period_type, date1, date2)


def calendar_revenue(spark, tables_dir, period_type="mingguan", anchor_date="1997-01-05") -> DataFrame:
    return calendar.calendar_revenue(_tables(spark, tables_dir), period_type, anchor_date)


def _write_rejected(spark: SparkSession, rejected: DataFrame, rejected_dir: str | None) -> str:
    target = rejected_dir or job_folder(spark, "rejected_requests")
    rejected.write.mode("overwrite").parquet(target)
    return target


def sales_report_batch(spark, tables_dir, rejected_dir: str | None = None) -> DataFrame:
    """Report per valid request; malformed requests are written to ``rejected_dir``."""
    report, rejected = reports.sales_report_batch(
        _tables(spark, tables_dir), src.read_requests(spark, tables_dir)
    )
    _write_rejected(spark, rejected, rejected_dir)
    return report


def sales_report_batch_key_value(spark, tables_dir, rejected_dir: str | None = None) -> DataFrame:
    report, rejected = reports.sales_report_batch_key_value(
        _tables(spark, tables_dir), src.read_requests(spark, tables_dir)
    )
    _write_rejected(spark, rejected, rejected_dir)
    return report


def daily_sales_report(spark, tables_dir, first_date=None, last_date=None) -> DataFrame:
    return reports.daily_sales_report(_tables(spark, tables_dir), first_date, last_date)


def weekly_sales_report(spark, tables_dir, first_date=None, last_date=None) -> DataFrame:
    return reports.weekly_sales_report(_tables(spark, tables_dir), first_date, last_date)


def monthly_sales_report(spark, tables_dir, first_date=None, last_date=None) -> DataFrame:
    return reports.monthly_sales_report(_tables(spark, tables_dir), first_date, last_date)


def yearly_sales_report(spark, tables_dir, first_date=None, last_date=None) -> DataFrame:
    return reports.yearly_sales_report(_tables(spark, tables_dir), first_date, last_date)


def monthly_report_key_value(spark, tables_dir, first_date=None, last_date=None) -> DataFrame:
    return reports.monthly_report_key_value(_tables(spark, tables_dir), first_date, last_date)


def customers_in_country(spark, tables_dir, country="USA") -> DataFrame:
    return customers.customers_in_country(_tables(spark, tables_dir), country)


def active_customers(spark, tables_dir, country="USA") -> DataFrame:
    return customers.active_customers(_tables(spark, tables_dir), country)


def frequent_customers(spark, tables_dir, country="USA", min_orders=5) -> DataFrame:
    return customers.frequent_customers(_tables(spark, tables_dir), country, min_orders)


def active_customers_by_country(spark, tables_dir) -> DataFrame:
    return customers.active_customers_by_country(_tables(spark, tables_dir))


def active_customers_by_month(spark, tables_dir) -> DataFrame:
    return customers.active_customers_by_month(_tables(spark, tables_dir))


def active_customers_in_period(spark, tables_dir, start_date=FIRST_DAY, end_date=LAST_DAY, country="USA") -> DataFrame:
    return customers.active_customers_in_period(_tables(spark, tables_dir), start_date, end_date, country)


def view_lifecycle(spark, tables_dir, country="USA") -> DataFrame:
    return customers.view_lifecycle(_tables(spark, tables_dir), country)


def discount_amount(spark, tables_dir) -> DataFrame:
    return columns.discount_amount(_tables(spark, tables_dir))


def double_value(spark, tables_dir) -> DataFrame:
    return columns.double_value(_tables(spark, tables_dir))


def audit_primary_keys(spark, tables_dir) -> DataFrame:
    return integrity.audit_primary_keys(_tables(spark, tables_dir))


def audit_foreign_keys(spark, tables_dir) -> DataFrame:
    return integrity.audit_foreign_keys(_tables(spark, tables_dir))


def audit_text_lengths(spark, tables_dir) -> DataFrame:
    return integrity.audit_text_lengths(_tables(spark, tables_dir))


def integrity_report(spark, tables_dir, output_dir: str | None = None) -> DataFrame:
    """All twelve checks, written as a findings table; returns the written table."""
    target = output_dir or job_folder(spark, "integrity_report")
    integrity.integrity_findings(_tables(spark, tables_dir)).coalesce(1).write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


def approx_customer_count_by_month(spark, tables_dir) -> DataFrame:
    return estimates.approx_customer_count_by_month(_tables(spark, tables_dir))


def approx_order_product_pairs_by_month(spark, tables_dir) -> DataFrame:
    return estimates.approx_order_product_pairs_by_month(_tables(spark, tables_dir))


def approx_top_products_by_month(spark, tables_dir) -> DataFrame:
    return estimates.approx_top_products_by_month(_tables(spark, tables_dir))


def products_bought_together(spark, tables_dir, k: int = 5) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, tables_dir), k)


def customer_retention(spark, tables_dir) -> DataFrame:
    return cohorts.customer_retention(_tables(spark, tables_dir))


def load_constrained_tables(spark, tables_dir, output_dir: str | None = None) -> DataFrame:
    """Load the tables under their constraints into a new folder; returns what was rejected."""
    target = output_dir or job_folder(spark, "constrained_tables")
    return constraints.load_constrained_tables(spark, tables_dir, target)
