"""Products that are bought together.

Every pair of products in an order has to be counted, so an order's work grows with the
square of its size. Large orders are therefore dealt into groups of about 100 products, and
each two groups of an order meet as a unit of their own: no task has to hold or pair up a
whole order, and the units of one order spread over the cluster. Ordinary orders are a single
group. Nearly every pair of products is rare, so there are about as many pairs as lines: they are
counted and ranked in as many tasks as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omzet.operators.sizing import BROADCAST_ROW_LIMIT, LINES_PER_TASK, deal, tasks_for
from omzet.sources.tables import SalesTables

GROUP_SIZE = 100


def product_pairs(baskets: DataFrame, group_size: int = GROUP_SIZE, tasks: int | None = None) -> DataFrame:
    """How many orders hold both products of each pair (``low`` < ``high``, n_orders).

    ``baskets`` has one row per order_id and product_id. ``tasks`` counts the pairs in that many tasks.
    """
    groups = F.ceil(F.count("*").over(Window.partitionBy("order_id")) / group_size)
    dealt = baskets.select("order_id", "product_id", groups.alias("groups")).withColumn(
        "part", F.pmod(F.xxhash64("product_id"), "groups")
    )
    # A product goes wherever its group meets another one, or itself.
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0L, groups - 1)"))).select(
        "order_id", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "product_id"
    )
    unit = ["order_id", "first", "second"]
    units = (
        (met.repartition(tasks, *unit) if tasks else met.repartition(*unit))
        .groupBy(*unit)
        .agg(F.collect_list(F.struct("part", "product_id")).alias("goods"))
    )
    partners = "filter(goods, g -> g.product_id > one.product_id AND (first = second OR g.part <> one.part))"
    pairs = (
        units.withColumn("one", F.explode("goods"))
        .select(F.col("one.product_id").alias("low"), F.explode(F.expr(partners)).alias("two"))
        .select("low", F.col("two.product_id").alias("high"))
    )
    return deal(pairs, tasks, "low", "high").groupBy("low", "high").agg(F.count("*").alias("n_orders"))


def products_bought_together(tables: SalesTables, k: int = 5, group_size: int = GROUP_SIZE) -> DataFrame:
    """For each catalogue product the ``k`` others that share the largest part of its orders.

    The share is the orders that hold both products over those that hold either, so that a
    product which is in every order isn't the best companion of all. Orders without a header
    and products outside the catalogue don't count.
    """
    catalogue = tables.products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.min("product_name").alias("companion_name")
    )
    tasks = tasks_for(tables.lines, LINES_PER_TASK)
    lines = tables.lines.select("order_id", "product_id").join(catalogue, "product_id", "left_semi")
    # Dealt once by order, for the lookup, for repeated lines and for counting an order's groups.
    baskets = deal(lines, tasks, "order_id").join(tables.orders, "order_id", "left_semi").distinct()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    if tasks_for(catalogue, BROADCAST_ROW_LIMIT) is None:
        sold = F.broadcast(sold)  # at most a row for each product
    shares = (
        product_pairs(baskets, group_size, tasks)
        .join(sold.selectExpr("product_id AS low", "n AS n_low"), "low")
        .join(sold.selectExpr("product_id AS high", "n AS n_high"), "high")
        .selectExpr("low", "high", "n_orders", "n_orders / CAST(n_low + n_high - n_orders AS DOUBLE) AS share")
    )
    directions = F.array(
        *(F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id")) for a, b in (("low", "high"), ("high", "low")))
    )
    both_ways = deal(shares.select(F.inline(directions), "n_orders", "share"), tasks, "product_id")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("share"), "companion_id"))
    best = both_ways.withColumn("rank", place.cast("long")).where(F.col("rank") <= k)
    return best.join(catalogue.withColumnRenamed("product_id", "companion_id"), "companion_id").select(
        "product_id", "rank", "companion_id", "companion_name", "n_orders", "share"
    )
