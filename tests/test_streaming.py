"""Streamed daily report and line-key audit equal their batch versions, across a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from omzet.operators import integrity, metrics, rankings, reports
from omzet.sources.tables import SCHEMAS, read_tables
from omzet.streaming import jobs
from omzet.streaming.arrivals import DATED, ROWS, StreamedPeriods, best_product_figures, report_figures, revenue_figures
from omzet.streaming.audit import LineKeyAudit

from .compare import same_rows
from .fixture import LINES, ORDERS, build

# Lines arrive in three chunks, headers in two; some lines come before their header.
HEADER_CHUNKS = [ORDERS[4:], ORDERS[:4]]
LINE_CHUNKS = [LINES[:3] + [(2, 1, 10.0, 2, 0.0)], LINES[3:8], LINES[8:]]


def _write(spark, folder, name, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}/chunk={i:03d}")


def _stream(spark, folder, name, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}/chunk=*/")


HEADER_SCHEMA = "order_id long, customer_id string, order_date date, required_date date, shipped_date date, freight float, ship_country string, loaded_at timestamp"


def _headers(rows):
    return [(o, c, d, None, None, None, None, None) for o, c, d in rows]


def _run_in_two_parts(spark, figures, grain):
    """Some lines before their headers, then a stop and a start with late rows for known periods."""
    base = tempfile.mkdtemp(prefix="omzet-stream-")
    for i, (headers, lines) in enumerate(zip(HEADER_CHUNKS, ([LINE_CHUNKS[0]], LINE_CHUNKS[1:]))):
        _write(spark, base, "headers", i, _headers(headers), HEADER_SCHEMA)
        for n, rows in enumerate(lines):
            _write(spark, base, "lines", 10 * i + n, rows, SCHEMAS["order_details"])
        periods = StreamedPeriods(spark, f"{base}/state", grain, figures, orders_per_block=3)
        periods.start(
            _stream(spark, base, "headers", "order_headers"), _stream(spark, base, "lines", "order_details")
        ).awaitTermination()
    return periods


ALL_LINES = [row for rows in LINE_CHUNKS for row in rows]


@pytest.mark.parametrize("grain", ["day", "week"])
def test_streamed_report_equals_batch(spark, grain):
    tables = build(spark, lines=ALL_LINES)
    found = _run_in_two_parts(spark, report_figures(grain, tables.customers, tables.products), grain).results()
    expected = reports.sales_report_series(tables, grain).where(F.col("total_transaction") > 0)
    assert found.columns == expected.columns
    ok, why = same_rows(found.collect(), expected.collect())
    assert ok, why


def test_streamed_revenue_and_winners_equal_batch(spark):
    tables = build(spark, lines=ALL_LINES)
    found = _run_in_two_parts(spark, revenue_figures, "day").results()
    columns = ["start_date", "total_revenue", "order_count", "units_sold"]
    expected = metrics.period_metrics_series(tables, "day").where("order_count > 0").select(columns)
    ok, why = same_rows(found.select(columns).collect(), expected.collect())
    assert ok, why
    found = _run_in_two_parts(spark, best_product_figures(tables.products), "day").results()
    expected = rankings.best_product_series(tables, "day").drop("end_date")
    ok, why = same_rows(found.collect(), expected.collect())
    assert ok, why


def test_a_repeated_batch_changes_nothing(spark):
    periods = _run_in_two_parts(spark, revenue_figures, "week")
    before = sorted(periods.results().collect())
    last = spark.read.schema(f"{ROWS}, batch long").parquet(f"{periods.folder}/rows").where("batch = 0").drop("batch")
    rows = spark.createDataFrame(last.collect(), last.schema)
    periods.process_batch(rows, 0)
    assert sorted(periods.results().collect()) == before != []


DATED_ONCE = {
    "daily_report": (lambda t: report_figures("day", t.customers, t.products), "day"),
    "weekly_report": (lambda t: report_figures("week", t.customers, t.products), "week"),
    "revenue": (lambda t: revenue_figures, "day"),
    "best_product": (lambda t: best_product_figures(t.products), "day"),
}


@pytest.mark.parametrize("name", DATED_ONCE)
def test_each_order_and_line_is_dated_once(spark, name):
    """What a batch reads again is its own months, not all that was ever stored."""
    figures, grain = DATED_ONCE[name]
    periods = _run_in_two_parts(spark, figures(build(spark)), grain)
    dated = spark.read.parquet(f"{periods.folder}/dated")
    assert dated.where("is_header").count() == len(ORDERS)
    assert dated.where("NOT is_header").count() == len(ALL_LINES)


def test_nothing_has_arrived(spark):
    folder = tempfile.mkdtemp(prefix="omzet-stream-")
    assert StreamedPeriods(spark, folder, "day", revenue_figures).results().collect() == []
    assert LineKeyAudit(spark, folder).findings().collect() == []


@pytest.mark.parametrize("grain", ["daily", "weekly"])
def test_jobs_stream_whole_exports(spark, data_dir, grain):
    folder = f"{data_dir}/sf0.001"
    found = getattr(jobs, f"streaming_{grain}_sales_report")(spark, folder).collect()
    expected = getattr(reports, f"{grain}_sales_report")(read_tables(spark, folder)).where("total_transaction > 0").collect()
    ok, why = same_rows(found, expected)
    assert ok, why


def test_streamed_line_key_audit(spark):
    base = tempfile.mkdtemp(prefix="omzet-audit-")
    audit = LineKeyAudit(spark, f"{base}/state")
    line_schema = SCHEMAS["order_details"]
    chunks = [LINES[:5] + [(2, 1, 10.0, 2, 0.0)], LINES[5:] + [(2, 1, 9.0, 1, 0.0), (9, 2, 20.0, None, 0.0)]]
    for i, rows in enumerate(chunks):
        _write(spark, base, "lines", i, rows, line_schema)
        audit.start(_stream(spark, base, "lines", "order_details")).awaitTermination()
    found = {(r.order_id, r.product_id): r.n_rows for r in audit.findings().collect()}
    tables = build(spark, lines=[r for c in chunks for r in c])
    batch = {tuple(map(int, r.key.split(","))): r.n_rows
             for r in integrity.audit_primary_keys(tables).where("table_name = 'order_details'").collect()}
    assert found == batch == {(2, 1): 3, (9, 2): 2}


def _figures_plan(spark, capsys, figures) -> str:
    lines = spark.createDataFrame([], DATED)
    capsys.readouterr()
    figures(lines.select("start_date", "order_id", "customer_id"), lines).explain("simple")
    return capsys.readouterr().out


def test_revenue_is_summed_without_shuffling_orders(spark, capsys):
    assert _figures_plan(spark, capsys, revenue_figures).count("Exchange") == 1


def test_report_sums_lines_before_they_are_shuffled(spark, capsys):
    tables = build(spark)
    plan = _figures_plan(spark, capsys, report_figures("week", tables.customers, tables.products))
    assert "REPARTITION_BY" not in plan and "partial_sum(quantity" in plan
