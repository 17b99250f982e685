"""Known answers on the hand-made dataset: denominators, rounding, ties, nulls."""

import datetime as dt
from dataclasses import replace

import pytest

from omzet.operators import calendar, columns, customers, metrics, rankings, reports
from omzet.operators.rollup import METRIC_COLUMNS

from .fixture import EXPECTED, build

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    return build(spark)


def _close(a, b):
    if isinstance(b, float):
        return a == pytest.approx(b, rel=1e-12, abs=1e-12)
    return a == b


@pytest.mark.parametrize("period", list(EXPECTED))
def test_period_metrics(tables, period):
    row = metrics.period_metrics(tables, *period).collect()
    assert len(row) == 1
    values = tuple(row[0][c] for c in METRIC_COLUMNS)
    expected = EXPECTED[period][0]
    assert all(_close(a, b) for a, b in zip(values, expected)), (values, expected)


@pytest.mark.parametrize("period", list(EXPECTED))
def test_single_metric_plans_agree(tables, period):
    expected = dict(zip(METRIC_COLUMNS, EXPECTED[period][0]))
    for name in METRIC_COLUMNS:
        rows = getattr(metrics, name)(tables, *period).collect()
        assert len(rows) == 1
        assert _close(rows[0][name], expected[name]), name


@pytest.mark.parametrize("period", list(EXPECTED))
def test_winners(tables, period):
    _, product_id, customer = EXPECTED[period]
    products = rankings.best_product(tables, *period).collect()
    assert [r.product_id for r in products] == ([product_id] if product_id else [])
    buyers = rankings.best_customer(tables, *period).collect()
    if customer is None:
        assert buyers == []
    else:
        assert (buyers[0].company_name, buyers[0].total_spending) == customer


def test_repeated_register_rows_leave_the_report_unchanged(tables):
    twice = replace(
        tables,
        customers=tables.customers.unionByName(tables.customers),
        products=tables.products.unionByName(tables.products),
    )
    expected = reports.sales_report(tables, "tahunan", "1997").collect()
    assert reports.sales_report(twice, "tahunan", "1997").collect() == expected


def test_period_metrics_read_no_register(tables):
    missing = replace(tables, customers=None, products=None)
    assert metrics.period_metrics(missing, D(1997, 1, 1), D(1997, 1, 31)).count() == 1


def test_best_product_shows_catalogue_price(tables):
    row = rankings.best_product(tables, "1997-01-01", "1997-01-01").first()
    assert (row.product_id, row.product_name, row.unit_price) == (1, "Tea", 11.0)


def test_report_for_an_order_without_lines(tables):
    row = reports.sales_report(tables, "harian", "1997-01-06").first()
    assert row.total_transaction == 1 and row.total_money == 0.0
    assert row.best_sold_product is None and row.best_customer is None
    kv = {r.key: r.value for r in reports.sales_report_key_value(tables, "harian", "1997-01-06").collect()}
    assert kv["Total pemasukan"] == "0"
    assert kv["Produk paling banyak terjual"] == "N/A"
    assert kv["Pelanggan paling banyak bertransaksi"] == "N/A"


def test_key_value_rows_in_report_order(tables):
    rows = reports.sales_report_key_value(tables, "harian", "1997-01-01").collect()
    assert [r.key for r in rows] == [label for label, _ in reports.KEY_VALUE_LABELS]
    values = [r.value for r in rows]
    assert values[:8] == ["harian", "1997-01-01", "1997-01-01", "74", "2", "7", "2", "37"]
    assert values[-2:] == ["Tea", "Beta"]


def test_weekly_report_crosses_the_year(tables):
    row = reports.sales_report(tables, "mingguan", "1997-01-01").first()
    assert (row.start_date, row.end_date) == (D(1996, 12, 30), D(1997, 1, 5))
    assert row.total_money == 164.0 and row.best_customer == "Alpha"


def test_malformed_request_fails_the_job(tables):
    with pytest.raises(Exception):
        reports.sales_report(tables, "bulanan", "1997-05-25").collect()


def test_null_bounds_give_zeros(tables):
    row = reports.sales_report(tables, "bulanan", None).first()
    assert row.start_date is None and row.total_transaction == 0 and row.best_customer is None


@pytest.mark.parametrize(
    "period_type, anchor, total",
    [
        ("harian", "1997-01-05", 80.0),
        ("mingguan", "1997-01-05", 194.0),
        ("bulanan", "1997-01-05", 354.0),
        ("tahunan", "1997-01-05", 394.0),
        ("range", "1997-01-05", 0.0),
        ("Harian", "1997-01-05", 0.0),
        ("mingguan", "1996-12-30", 10.0),
        ("harian", "2025-01-01", 0.0),
    ],
)
def test_calendar_revenue(tables, period_type, anchor, total):
    row = calendar.calendar_revenue(tables, period_type, anchor).first()
    assert row.total == total and row.type == period_type


def test_customer_views(tables):
    assert sorted(r.customer_id for r in customers.customers_in_country(tables).collect()) == ["A", "B", "D"]
    active = {r.customer_id: r.jumlah_transaksi for r in customers.active_customers(tables).collect()}
    assert active == {"A": 3, "B": 2}
    assert customers.frequent_customers(tables).collect() == []
    assert [r.customer_id for r in customers.frequent_customers(tables, min_orders=2).collect()] == ["A"]
    by_country = {(r.country, r.customer_id): r.jumlah_transaksi for r in customers.active_customers_by_country(tables).collect()}
    assert by_country == {("USA", "A"): 3, ("USA", "B"): 2, ("usa", "E"): 1, ("Germany", "C"): 2}
    in_jan = {r.customer_id: r.jumlah_transaksi for r in customers.active_customers_in_period(tables, "1997-01-01", "1997-01-31").collect()}
    assert in_jan == {"A": 2, "B": 1}


def test_view_lifecycle_drops_its_views(spark, tables):
    rows = customers.view_lifecycle(tables).collect()
    assert sorted((r.customer_id, r.jumlah_transaksi) for r in rows) == [("A", 3), ("B", 2)]
    assert not spark.catalog.tableExists("customer_activity")


def test_line_columns(tables):
    rows = columns.discount_amount(tables).where("unit_price = 20").collect()
    assert {r.discount_amount for r in rows} == {2.0}
    doubled = {(r.quantity, r.doubled) for r in columns.double_value(tables).collect()}
    assert (50, 100) in doubled and (None, None) in doubled
