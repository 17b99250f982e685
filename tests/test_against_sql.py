"""Every job that has a SQL statement of its result gives the same rows as DuckDB."""

import os

import duckdb
import pytest

from omzet.plans import jobs
from omzet.plans.expected import expected_sql, jobs_with_sql

from .compare import same_rows

TABLES = ("customers", "suppliers", "products", "order_headers", "order_details", "report_requests")
JOBS = [name for name in jobs_with_sql() if hasattr(jobs, name)]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    candidates = {os.path.basename(f): f for f in _folders(data_dir)}
    if request.param not in candidates:
        pytest.skip(f"no {request.param} tables")
    return candidates[request.param]


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, folder, con, name):
    got = getattr(jobs, name)(spark, folder).collect()
    expected = con.sql(expected_sql(name)).fetchall()
    ok, why = same_rows(got, expected)
    assert ok, why
