"""SQL statements stating what a job returns, kept beside the jobs as ``sql/<job>.sql``.

Each statement is written over the raw export tables (``customers``,
``suppliers``, ``products``, ``order_headers``, ``order_details``,
``report_requests``) in a portable SQL dialect, with the job's default
parameters, and is used to cross-check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(job: str) -> str:
    """The SQL statement for a job, by job name."""
    return resources.files("omzet.plans").joinpath("sql", f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("omzet.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
