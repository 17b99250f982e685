"""Nightly load: raw exports to typed tables, keyless rows set aside.

Each export is read with its declared schema. Rows with a null column of the
table's declared key go to a quarantine folder; every other row is written
unchanged, except that customer ids lose trailing blanks. Repeated rows and
repeated keys are kept (the audits report them). Each target is overwritten, so
a rerun on the same input replaces the earlier load and gives the same summary.

The quarantine pass filters on ``IS NULL``, which Parquet row-group statistics
answer for most row groups without reading them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.session import shared_folder
from omzet.sources.tables import PRIMARY_KEYS, SCHEMAS, customer_key, read_raw

LOAD_ORDER = ("customers", "suppliers", "products", "order_headers", "order_details", "report_requests")
_TRIMMED = {"customers", "order_headers"}


def typed_rows(raw: DataFrame, table: str) -> DataFrame:
    """A raw export in its declared column order, customer ids without trailing blanks."""
    cols = [
        customer_key(f.name).alias(f.name) if (table in _TRIMMED and f.name == "customer_id")
        else F.col(f.name).cast(f.dataType)
        for f in SCHEMAS[table].fields
    ]
    return raw.select(*cols)


def keyless(table: str):
    """Predicate of the rows whose declared key has a null column."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in PRIMARY_KEYS[table]])


def load_sales_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load every export from ``source_dir`` into ``target_dir``; returns the load summary.

    Typed tables go to ``<target>/<table>``, quarantined rows to
    ``<target>/rejected/<table>``. The summary (table_name, rows_read,
    rows_rejected, rows_written) is counted from the written files.
    """
    summaries = []
    for table in LOAD_ORDER:
        rows = typed_rows(read_raw(spark, source_dir, table), table)
        bad = keyless(table)
        written, rejected = f"{target_dir}/{table}", f"{target_dir}/rejected/{table}"
        rows.where(~bad).write.mode("overwrite").parquet(written)
        rows.where(bad).write.mode("overwrite").parquet(rejected)
        outcomes = (
            spark.read.parquet(written).select(F.lit(0).alias("_rejected"))
            .unionByName(spark.read.parquet(rejected).select(F.lit(1).alias("_rejected")))
        )
        summaries.append(
            outcomes.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.coalesce(F.sum("_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
                F.count_if(F.col("_rejected") == 0).alias("rows_written"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def load_sales_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load into a target under the shared folder named after the source folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return load_sales_tables(spark, source_dir, f"{shared_folder(spark)}/loads/{tag}")
