"""Scheduled jobs that keep stored reports current.

``DailyReportStore`` refreshes a stored daily sales report as order exports
arrive. Each run takes a cut-off time, handles the order headers loaded up to it
that earlier runs have not handled, and recomputes every day that holds a newly
handled order over *all* handled rows (late arrivals included). Recomputed days
replace their stored rows by day in a new report version, committed together
with the cut-off. A run that stops before its commit is simply run again: it
recomputes the same days from the same rows, so nothing is counted twice.

``publish_monthly_reports`` writes the monthly report for a span into a new
run folder partitioned by year, then appends the run's name to the span's
commit log. Readers take the newest committed run, so they never see a mix of
two runs or a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from omzet.operators import reports, rollup
from omzet.operators.sizing import order_tasks
from omzet.session import job_folder, require_ansi
from omzet.sources import tables as src


class DailyReportStore:
    """A stored daily sales report under ``folder``, refreshed run by run.

    The report holds one row per day, so its size follows the calendar, not the
    order volume. Each run with days to recompute writes a complete new version (the previous version
    without the recomputed days, plus the recomputed rows) into a folder of its
    own, then appends ``(cutoff, version)`` to the commit log. The log's last
    entry names both the stored report and the last handled cut-off, so a run
    that stops before its commit leaves no trace.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commit_dir = f"{folder}/commits"

    def last_commit(self) -> tuple[dt.datetime, str] | None:
        """(cut-off, version folder) of the latest committed run, or None before the first."""
        try:
            row = (
                self.spark.read.parquet(self.commit_dir)
                .orderBy(F.col("cutoff").desc(), F.col("version").desc())
                .select("cutoff", "version")
                .first()
            )
        except AnalysisException:
            return None
        return (row["cutoff"], row["version"]) if row else None

    def last_cutoff(self) -> dt.datetime | None:
        commit = self.last_commit()
        return commit[0] if commit else None

    def run(self, order_headers: DataFrame, tables: src.SalesTables, cutoff: dt.datetime) -> None:
        """Handle the headers loaded up to ``cutoff`` and refresh the days they touch."""
        commit = self.last_commit()
        loaded = order_headers.where(F.col("loaded_at") <= F.lit(cutoff))
        new = loaded if commit is None else loaded.where(F.col("loaded_at") > F.lit(commit[0]))
        days = new.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("start_date")).distinct()
        if commit is not None and days.isEmpty():
            self._commit(cutoff, commit[1])  # no day to recompute: the stored report stands
            return
        handled = src.scan_orders(loaded).join(days, F.col("order_date") == F.col("start_date"), "left_semi")
        handled = handled.withColumn("start_date", F.col("order_date"))
        results = rollup.period_results(
            handled, tables.lines, tables.customers, tables.products, ["start_date"], order_tasks(handled),
            in_place=True,
        )
        periods = days.select(F.lit("harian").alias("type"), "start_date", F.col("start_date").alias("end_date"))
        rows = reports.attach(periods, results, ["start_date"])
        if commit is not None:
            kept = self.spark.read.parquet(f"{self.folder}/{commit[1]}").join(days, "start_date", "left_anti")
            rows = kept.select(*reports.REPORT_COLUMNS).unionByName(rows)
        version = f"report/v={uuid.uuid4().hex}"
        rows.coalesce(1).write.parquet(f"{self.folder}/{version}")
        self._commit(cutoff, version)

    def _commit(self, cutoff: dt.datetime, version: str) -> None:
        self.spark.range(1).select(
            F.lit(cutoff).alias("cutoff"), F.lit(version).alias("version")
        ).write.mode("append").parquet(self.commit_dir)

    def report(self) -> DataFrame:
        """The stored report (one row per day that holds a dated order)."""
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing committed under {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{commit[1]}").select(*reports.REPORT_COLUMNS)


def refresh_cutoffs(order_headers: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced cut-offs over the loaded_at span, the last at its maximum."""
    lo, hi = order_headers.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * i for i in range(1, runs)] + [hi]


def nightly_report_refresh(spark: SparkSession, tables_dir: str, folder: str, runs: int = 4) -> DataFrame:
    """Refresh a stored daily report over ``runs`` cut-offs; one run is repeated as after a stop."""
    require_ansi(spark)
    headers = src.read_raw(spark, tables_dir, "order_headers")
    tables = src.read_tables(spark, tables_dir)
    cutoffs = refresh_cutoffs(headers, runs)
    for i, cutoff in enumerate(cutoffs):
        DailyReportStore(spark, folder).run(headers, tables, cutoff)
        if i == 0 and len(cutoffs) > 1:
            # A restart that repeats the last committed run changes nothing.
            DailyReportStore(spark, folder).run(headers, tables, cutoff)
    return DailyReportStore(spark, folder).report()


def nightly_report_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_report_refresh(spark, tables_dir, job_folder(spark, "nightly_report_refresh"))


_MONTHLY_SCHEMA = (
    "type string, start_date date, end_date date, total_money double, total_transaction long, total_product_sold long, "
    "total_customer long, mean_money_per_transaction double, mean_product_per_transaction long, "
    "mean_transaction_per_customer long, mean_money_per_customer double, best_sold_product string, best_customer string, year int"
)


def _run_name() -> str:
    return f"run={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def _span_dir(folder: str, first_date, last_date) -> str:
    return f"{folder}/span={first_date or 'all'}_{last_date or 'all'}"


def latest_run(spark: SparkSession, span_dir: str) -> str | None:
    """The newest committed run folder of a span, from the span's commit log."""
    try:
        newest = spark.read.parquet(f"{span_dir}/commits").agg(F.max("run")).first()[0]
    except AnalysisException:
        return None
    return f"{span_dir}/{newest}" if newest else None


def published_monthly_reports(spark: SparkSession, folder: str, first_date=None, last_date=None) -> DataFrame:
    """What downstream readers see: the newest committed run for the span."""
    run = latest_run(spark, _span_dir(folder, first_date, last_date))
    if run is None:
        raise FileNotFoundError(f"no published run under {folder}")
    return spark.read.schema(_MONTHLY_SCHEMA).parquet(run).select(*reports.REPORT_COLUMNS)


def publish_monthly_reports(
    spark: SparkSession, tables_dir: str, folder: str, first_date=None, last_date=None
) -> DataFrame:
    """Write the monthly report of a span as a new year-partitioned run; returns the rows written."""
    require_ansi(spark)
    report = reports.monthly_sales_report(src.read_tables(spark, tables_dir), first_date, last_date)
    span_dir, run = _span_dir(folder, first_date, last_date), _run_name()
    report.withColumn("year", F.year("start_date")).repartition("year").write.partitionBy("year").parquet(
        f"{span_dir}/{run}"
    )
    # The run becomes visible only once its data is complete.
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{span_dir}/commits")
    return published_monthly_reports(spark, folder, first_date, last_date)


def publish_monthly_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_monthly_reports(spark, tables_dir, job_folder(spark, "monthly_reports", "published"))
