"""The key/value reports of months and requests hold the figures of their wide reports."""

from omzet.plans import jobs

LABELS = {"Total transaksi": "total_transaction", "Total pelanggan": "total_customer", "Produk paling banyak terjual": "best_sold_product"}


def _same(rows, wide, row_id, wide_id):
    rows, wide = rows.collect(), {r[wide_id]: r for r in wide.collect()}
    assert len(rows) == 13 * len(wide) > 0
    for row in rows:
        if row.key in LABELS:
            value = wide[row[row_id]][LABELS[row.key]]
            assert row.value == ("N/A" if value is None else str(value))


def test_months(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _same(jobs.monthly_report_key_value(spark, folder), jobs.monthly_sales_report(spark, folder), "month_start", "start_date")


def test_requests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _same(jobs.sales_report_batch_key_value(spark, folder), jobs.sales_report_batch(spark, folder), "request_id", "request_id")
