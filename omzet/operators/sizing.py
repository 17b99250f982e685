"""Joins and shuffles planned after checking the size of a side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small derived table (a few dozen bytes each) that a broadcast may carry.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df``.

    Meant for tables derived from small inputs (request lists, calendars). Past
    the limit the join stays a shuffle join and adaptive execution splits
    skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# About 400,000 lines, which a task joins and sums in a few hundred MB.
ORDERS_PER_TASK = 100_000
# Rows per day and customer or product; each gives a row for every period asked for that holds it.
ENTITY_ROWS_PER_TASK = 50_000
LINES_PER_TASK = 400_000


def tasks_for(df: DataFrame, rows_per_task: int) -> int | None:
    """How many tasks hold the rows of ``df``, or None where Spark's own number will do.

    Spark makes tasks of equal size in bytes as they are shuffled. Sums by order or customer
    take many times that in memory, so large inputs are dealt by their number of rows.
    """
    tasks = -(-df.count() // rows_per_task)
    return tasks if tasks > 1 else None


def order_tasks(orders: DataFrame) -> int | None:
    """How many tasks to deal orders and their lines to."""
    return tasks_for(orders, ORDERS_PER_TASK)


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to that many tasks; as it is without a number."""
    return df.repartition(tasks, *keys) if tasks else df
