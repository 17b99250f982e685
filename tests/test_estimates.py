"""The approximate monthly figures stay inside their stated error bounds."""

import os

import duckdb
import pytest

from omzet.plans import jobs
from omzet.plans.expected import expected_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in ("order_headers", "order_details"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def _within(estimates, exact, rel):
    assert set(estimates) == set(exact)
    for month, value in exact.items():
        assert abs(estimates[month] - value) <= rel * value, (month, estimates[month], value)


def test_customer_counts(spark, folder, con):
    est = {r.month_start: r.customer_count_estimate for r in jobs.approx_customer_count_by_month(spark, folder).collect()}
    exact = dict(con.sql(expected_sql("customer_count_by_month")).fetchall())
    _within(est, exact, 0.05)


def test_pair_counts(spark, folder, con):
    est = {r.month_start: r.pairs_estimate for r in jobs.approx_order_product_pairs_by_month(spark, folder).collect()}
    exact = dict(con.sql(expected_sql("order_product_pairs_by_month")).fetchall())
    _within(est, exact, 0.05)


def test_top_products(spark, folder, con):
    exact = con.sql(
        """SELECT date_trunc('month', o.order_date)::DATE AS m, d.product_id, SUM(d.quantity) AS units
           FROM order_headers o JOIN order_details d ON o.order_id = d.order_id
           WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    totals = {}
    for m, _, units in exact:
        totals[m] = totals.get(m, 0) + (units or 0)
    got = {(r.month_start, r.product_id): r.units_estimate for r in jobs.approx_top_products_by_month(spark, folder).collect()}
    for m, p, units in exact:
        share = (units or 0) / totals[m] if totals[m] else 0
        if share >= 0.02:
            assert (m, p) in got
        if share < 0.01:
            assert (m, p) not in got
        if (m, p) in got:
            assert abs(got[(m, p)] - units) <= 0.01 * totals[m]
