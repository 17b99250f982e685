"""Loading the sales tables under their declared constraints.

A row is set aside for the first of these reasons that holds:

* ``length``: its name is longer than the source declares;
* ``reference``: it names a supplier, customer, order or product that was not accepted, so
  that a rejected row takes all rows below it with it;
* ``repeated_key``: another row with its key was accepted.

Tables are loaded parents first. Each is written once, to ``<target>/<table>``, divided by
``outcome``: ``outcome=accepted`` is the loaded table, the other folders are the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omzet.operators.sizing import LINES_PER_TASK, deal, tasks_for
from omzet.sources.load import typed_rows
from omzet.sources.tables import PRIMARY_KEYS, SCHEMAS, read_raw

LONGEST_NAME = 40
ACCEPTED = "accepted"
# Each table with its limited name and the tables that its columns refer to, parents first.
CONSTRAINTS = {
    "suppliers": ("company_name", {}),
    "customers": ("company_name", {}),
    "products": ("product_name", {"supplier_id": "suppliers"}),
    "order_headers": (None, {"customer_id": "customers"}),
    "order_details": (None, {"order_id": "order_headers", "product_id": "products"}),
}


def with_outcome(rows: DataFrame, keys: list[str], name: str | None, parents: dict[str, DataFrame], tasks: int | None = None) -> DataFrame:
    """The rows with their ``outcome``.

    ``parents`` has, for each referring column, the accepted keys under that name, each once.
    A null reference is allowed. Null keys are compared like others, by ``tasks`` tasks if given.
    """
    found = []
    for column, accepted in parents.items():
        found.append(f"_found_{column}")
        rows = rows.join(accepted.withColumn(found[-1], F.lit(True)), column, "left")
    too_long = F.length(F.rtrim(name)) > LONGEST_NAME if name else F.lit(False)
    lost = reduce(
        lambda a, b: a | b,
        (F.col(c).isNotNull() & F.col(f).isNull() for c, f in zip(parents, found)),
        F.lit(False),
    )
    rows = rows.withColumn("outcome", F.when(too_long, "length").when(lost, "reference"))
    rows = deal(rows, tasks, *keys)
    # Rows that are out already don't compete for their key.
    place = F.row_number().over(Window.partitionBy(*keys, F.col("outcome").isNull()).orderBy(*keys))
    first = F.when(place == 1, ACCEPTED).otherwise("repeated_key")
    return rows.withColumn("outcome", F.coalesce("outcome", first)).drop(*found)


def load_constrained_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load the tables of ``source_dir`` and count the rejected rows by table, key and reason."""
    written: dict[str, DataFrame] = {}
    for table, (name, references) in CONSTRAINTS.items():
        parents = {
            column: written[parent].where(F.col("outcome") == ACCEPTED).select(F.col(PRIMARY_KEYS[parent][0]).alias(column))
            for column, parent in references.items()
        }
        rows = typed_rows(read_raw(spark, source_dir, table), table)
        outcomes = with_outcome(rows, PRIMARY_KEYS[table], name, parents, tasks_for(rows, LINES_PER_TASK))
        outcomes.write.partitionBy("outcome").parquet(f"{target_dir}/{table}")
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("outcome", T.StringType())])
        written[table] = spark.read.schema(schema).parquet(f"{target_dir}/{table}")
    return reduce(
        DataFrame.unionByName,
        (
            rows.where(F.col("outcome") != ACCEPTED)
            .groupBy(F.concat_ws(",", *PRIMARY_KEYS[table]).alias("key"), F.col("outcome").alias("reason"))
            .agg(F.count("*").alias("n_rejected"))
            .select(F.lit(table).alias("table_name"), "key", "reason", "n_rejected")
            for table, rows in written.items()
        ),
    )
