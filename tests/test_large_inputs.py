"""Large inputs are dealt to more tasks by their number of rows, with the same results.

The limits of rows in a task are lowered here, so that the small tables count as large.
"""

import pytest

from omzet.operators import baskets, metrics, rankings, reports, rollup, sizing
from omzet.plans import refresh
from omzet.sources import constraints

from .compare import same_rows
from .fixture import LINES, ORDERS, build

SERIES = {
    "best_product_series": lambda t: rankings.best_product_series(t, "day"),
    "best_customer_series": lambda t: rankings.best_customer_series(t, "day"),
    "period_metrics_series": lambda t: metrics.period_metrics_series(t, "week"),
    "weekly_sales_report": reports.weekly_sales_report,
    "monthly_sales_report": reports.monthly_sales_report,
    "monthly_report_key_value": reports.monthly_report_key_value,
    "yearly_sales_report": reports.yearly_sales_report,
}

BATCHES = {
    "sales_report_batch": reports.sales_report_batch,
    "sales_report_batch_key_value": reports.sales_report_batch_key_value,
}
JOBS = {
    "nightly_report_refresh": refresh.nightly_report_refresh,
    "publish_monthly_reports": refresh.publish_monthly_reports,
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("simple")
    return capsys.readouterr().out


def _same(found, expected):
    ok, why = same_rows(found.collect(), expected.collect())
    assert ok, why


@pytest.mark.parametrize("series", SERIES)
def test_series(spark, monkeypatch, capsys, series):
    tables = build(spark)
    expected = SERIES[series](tables)
    monkeypatch.setattr(sizing, "ORDERS_PER_TASK", 1)
    found = SERIES[series](tables)
    assert f", {len(ORDERS)}), REPARTITION_BY_NUM" in _plan(found, capsys)
    _same(found, expected)


@pytest.mark.parametrize("batch", BATCHES)
def test_batch(spark, monkeypatch, capsys, batch):
    tables = build(spark)
    # Made-up requests with overlapping periods.
    requests = spark.createDataFrame(
        [(1, "bulanan", "1997-01", None), (2, "tahunan", "1997", None), (3, "range", "1996-12-30", "1997-01-05")],
        "request_id long, type string, date1 string, date2 string",
    )
    expected = BATCHES[batch](tables, requests)[0]
    monkeypatch.setattr(reports, "ENTITY_ROWS_PER_TASK", 2)
    found = BATCHES[batch](tables, requests)[0]
    assert f", {-(-len(LINES) // 2)}), REPARTITION_BY_NUM" in _plan(found, capsys)
    _same(found, expected)


def test_products_bought_together(spark, monkeypatch, capsys):
    tables = build(spark)
    expected = baskets.products_bought_together(tables)
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 2)
    found = baskets.products_bought_together(tables)
    assert f", {-(-len(LINES) // 2)}), REPARTITION_BY_NUM" in _plan(found, capsys)
    _same(found, expected)


def test_constraints(spark, capsys):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (2, 1)], "order_id long, product_id long")
    found = constraints.with_outcome(rows, ["order_id", "product_id"], None, {}, tasks=3)
    assert ", 3), REPARTITION_BY_NUM" in _plan(found, capsys)
    assert found.where("outcome = 'accepted'").count() == 3
    assert found.where("outcome = 'repeated_key'").count() == 2


@pytest.mark.parametrize("job", JOBS)
def test_scheduled_jobs(spark, monkeypatch, data_dir, tmp_path, job):
    expected = JOBS[job](spark, f"{data_dir}/sf0.001", f"{tmp_path}/one")
    dealt = []
    monkeypatch.setattr(rollup, "deal", lambda df, tasks, *keys: dealt.append(tasks) or sizing.deal(df, tasks, *keys))
    monkeypatch.setattr(sizing, "ORDERS_PER_TASK", 200)
    found = JOBS[job](spark, f"{data_dir}/sf0.001", f"{tmp_path}/two")
    assert dealt and max(t or 0 for t in dealt) > 1
    _same(found, expected)


def _shuffles(df, capsys) -> int:
    return _plan(df, capsys).count("Exchange hashpartitioning")


def test_orders_and_lines_are_rolled_up_with_one_shuffle_after_their_join(spark, capsys):
    tables = build(spark)
    rows = rollup.entity_rows(tables.orders, tables.lines, ["order_date"], 3, in_place=True)
    assert _shuffles(rows, capsys) == 3  # orders, lines, and the sums by day and customer or product


def test_rollup_of_odd_rows(spark):
    # Made-up rows: repeated orders and lines, missing customers, products, prices and quantities.
    day = ORDERS[0][2]
    tables = build(
        spark,
        orders=[(1, "A", day), (1, "A", day), (1, "B", day), (2, None, day), (3, "", day), (None, "A", day), (4, "A", day)],
        lines=[(1, 1, 10.0, 1, 0.0), (1, 1, 10.0, 1, 0.0), (1, None, None, 2, 0.0), (2, 2, None, None, 0.0),
               (3, 9, 5.0, 3, 0.0), (None, 1, 1.0, 1, 0.0), (8, 1, 1.0, 1, 0.0)],
    )
    for tasks, in_place in ((None, False), (None, True), (3, True)):
        rows = rollup.entity_rows(tables.orders, tables.lines, ["order_date"], tasks, in_place)
        found = {(r.kind, r.customer_id, r.product_id): tuple(r[c] for c in rollup.SUMS) for r in rows.collect()}
        assert found == {
            ("customer", "A", None): (4, 1, 1, 40.0, 8, 6, 2),
            ("customer", "B", None): (1, 1, 1, 20.0, 4, 3, 2),
            ("customer", None, None): (1, 1, 0, None, None, 1, 1),
            ("customer", "", None): (1, 1, 1, 15.0, 3, 1, 1),
            ("product", None, 1): (0, 0, 0, None, 6, 0, 0),
            ("product", None, None): (0, 0, 0, None, 6, 0, 0),
            ("product", None, 2): (0, 0, 0, None, None, 0, 0),
            ("product", None, 9): (0, 0, 0, None, 3, 0, 0),
        }
