"""The streaming queries as jobs over a folder of exports.

Each streams the exports from its own start to their end and returns what stands then. Run
with ``StreamedPeriods`` or ``LineKeyAudit`` themselves, the same queries stay up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omzet.session import job_folder, require_ansi
from omzet.sources import tables as src
from omzet.streaming.arrivals import (
    Figures,
    StreamedPeriods,
    best_product_figures,
    report_figures,
    revenue_figures,
    stream_table,
)
from omzet.streaming.audit import LineKeyAudit


def _streamed(spark: SparkSession, tables_dir: str, grain: str, figures: Figures) -> DataFrame:
    require_ansi(spark)
    periods = StreamedPeriods(spark, job_folder(spark, "streamed-periods"), grain, figures)
    headers, lines = (stream_table(spark, tables_dir, t) for t in ("order_headers", "order_details"))
    periods.start(headers, lines).awaitTermination()
    return periods.results()


def _report(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    tables = src.read_tables(spark, tables_dir)
    return _streamed(spark, tables_dir, grain, report_figures(grain, tables.customers, tables.products))


def streaming_daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report of every day with an order."""
    return _report(spark, tables_dir, "day")


def streaming_weekly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report of every Monday-to-Sunday week with an order."""
    return _report(spark, tables_dir, "week")


def streaming_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units of every day with an order."""
    return _streamed(spark, tables_dir, "day", revenue_figures).withColumnRenamed("start_date", "day")


def streaming_best_product_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling catalogue product of every day that has one."""
    products = src.scan_products(src.read_raw(spark, tables_dir, "products"))
    return _streamed(spark, tables_dir, "day", best_product_figures(products)).withColumnRenamed("start_date", "day")


def streaming_line_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared keys that two or more order lines hold."""
    audit = LineKeyAudit(spark, job_folder(spark, "streamed-line-audit"))
    audit.start(stream_table(spark, tables_dir, "order_details")).awaitTermination()
    return audit.findings()
