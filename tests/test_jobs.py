"""Jobs that write: load, audits with planted faults, refresh, publishing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from omzet.operators import integrity, reports
from omzet.plans import refresh
from omzet.sources import load
from omzet.sources.tables import SCHEMAS

from .compare import same_rows
from .fixture import CUSTOMERS, LINES, ORDERS, PRODUCTS, SUPPLIERS, build

D = dt.date


def _export(spark, folder, customers, suppliers, products, orders, lines, requests=()):
    """Write the fixture rows as raw export tables with their declared schemas."""
    def write(name, rows, fill):
        schema = SCHEMAS[name]
        full = [fill(r) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    base = dt.datetime(1997, 1, 1, tzinfo=dt.timezone.utc)
    write("customers", customers, lambda r: (r[0], r[1], None, None, None, None, None, r[2], None))
    write("suppliers", suppliers, lambda r: (r[0], r[1], None, None, None, None))
    write("products", products, lambda r: (r[0], r[1], r[2], None, None, r[3], False))
    write("order_headers", orders, lambda r: (r[0], r[1], r[2], None, None, 1.0, None,
                                              base + dt.timedelta(days=((r[0] or 0) * 37) % 11)))
    write("order_details", lines, lambda r: r)
    write("report_requests", list(requests), lambda r: r)


@pytest.fixture(scope="module")
def exported(spark):
    folder = tempfile.mkdtemp(prefix="omzet-export-")
    _export(spark, folder, CUSTOMERS, SUPPLIERS, PRODUCTS, ORDERS, LINES,
            [(1, "bulanan", "1997-01", None), (2, "harian", "junk", None)])
    return folder


def test_load_quarantines_keyless_rows_and_is_repeatable(spark):
    source = tempfile.mkdtemp(prefix="omzet-raw-")
    _export(spark, source, CUSTOMERS + [(None, "Nobody", "USA")], SUPPLIERS, PRODUCTS,
            ORDERS + [(None, "A", D(1997, 1, 2))], LINES + [(2, 1, 10.0, 1, 0.0), (None, 1, 1.0, 1, 0.0)])
    target = tempfile.mkdtemp(prefix="omzet-load-")
    first = {r.table_name: tuple(r)[1:] for r in load.load_sales_tables(spark, source, target).collect()}
    assert first["customers"] == (6, 1, 5)
    assert first["order_headers"] == (10, 1, 9)
    assert first["order_details"] == (13, 1, 12)
    assert first["suppliers"] == (1, 0, 1)
    again = {r.table_name: tuple(r)[1:] for r in load.load_sales_tables(spark, source, target).collect()}
    assert again == first
    ids = {r.customer_id for r in spark.read.parquet(f"{target}/order_headers").collect()}
    assert "A  " not in ids and "A" in ids


def test_audits_find_planted_faults(spark):
    # Faulty rows planted on top of the clean fixture; the long name is made up.
    long_name = "X" * 41
    tables = build(
        spark,
        customers=CUSTOMERS + [(None, "Nobody", "USA")],
        products=PRODUCTS + [(4, long_name, 7, 1.0)],
        orders=ORDERS + [(10, "Z", D(1997, 2, 1))],
        lines=LINES + [(2, 1, 10.0, 1, 0.0), (99, 9, 1.0, 1, 0.0)],
    )
    keys = {(r.table_name, r.key): r.n_rows for r in integrity.audit_primary_keys(tables).collect()}
    assert keys == {("order_details", "2,1"): 2, ("customers", None): 1}
    refs = {(r.table_name, r.column_name): r.n_orphans for r in integrity.audit_foreign_keys(tables).collect()}
    assert refs == {("products", "supplier_id"): 1, ("order_headers", "customer_id"): 1,
                    ("order_details", "order_id"): 1, ("order_details", "product_id"): 1}
    lengths = {(r.table_name, r.column_name): r.n_too_long for r in integrity.audit_text_lengths(tables).collect()}
    assert lengths == {("customers", "company_name"): 0, ("suppliers", "company_name"): 0, ("products", "product_name"): 1}
    findings = integrity.integrity_findings(tables).collect()
    assert len(findings) == 12
    counts = {(r.check, r.table_name, r.column_name): r.n_violations for r in findings}
    assert counts[("primary_key", "order_details", "order_id,product_id")] == 2
    assert counts[("primary_key", "customers", "customer_id")] == 1
    assert counts[("primary_key", "order_headers", "order_id")] == 0


def test_clean_fixture_has_no_findings(spark):
    tables = build(spark)
    assert integrity.audit_primary_keys(tables).collect() == []
    assert {r.n_orphans for r in integrity.audit_foreign_keys(tables).collect()} == {0}


def test_nightly_refresh_equals_the_daily_report(spark, exported):
    folder = tempfile.mkdtemp(prefix="omzet-refresh-")
    stored = refresh.nightly_report_refresh(spark, exported, folder, runs=3).collect()
    expected = reports.daily_sales_report(build(spark)).where(F.col("total_transaction") > 0).collect()
    ok, why = same_rows(stored, expected)
    assert ok, why
    store = refresh.DailyReportStore(spark, folder)
    before = store.last_cutoff()
    headers = spark.read.parquet(f"{exported}/order_headers.parquet")
    store.run(headers, build(spark), before)  # a repeated run after a stop
    ok, why = same_rows(store.report().collect(), expected)
    assert ok, why


def test_refresh_without_new_days_keeps_the_stored_report(spark, exported, tmp_path):
    refresh.nightly_report_refresh(spark, exported, f"{tmp_path}", runs=1)
    store = refresh.DailyReportStore(spark, f"{tmp_path}")
    cutoff, version = store.last_commit()
    later = cutoff + dt.timedelta(days=1)
    store.run(spark.read.parquet(f"{exported}/order_headers.parquet"), build(spark), later)
    assert store.last_commit() == (later, version)


def test_publish_replaces_a_span(spark, exported):
    folder = tempfile.mkdtemp(prefix="omzet-publish-")
    first = refresh.publish_monthly_reports(spark, exported, folder, "1996-12-01", "1997-01-31").collect()
    second = refresh.publish_monthly_reports(spark, exported, folder, "1996-12-01", "1997-01-31").collect()
    assert len(first) == len(second) == 2
    seen = refresh.published_monthly_reports(spark, folder, "1996-12-01", "1997-01-31").collect()
    ok, why = same_rows(seen, reports.monthly_sales_report(build(spark), "1996-12-01", "1997-01-31").collect())
    assert ok, why
    years = {p for p in os.listdir(refresh.latest_run(spark, f"{folder}/span=1996-12-01_1997-01-31")) if p.startswith("year=")}
    assert years == {"year=1996", "year=1997"}
