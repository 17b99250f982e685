"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omzet.session import job_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each node of ``links`` (a, b) is connected to: (node, component).

    Every round takes the smallest label among a node's neighbours and then that label's own
    label, so that long chains shorten quickly. Labels are written to the shared folder after
    each round, which keeps plans short and survives lost executors. A node should come with
    few different ``b``; a ``b`` may have any number of nodes.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "components")
    links = fewer_links(links)
    links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    step, before = 0, None
    while True:
        labels.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before or total is None:
            return labels
        before, step = total, step + 1
        # A node's label can only fall, so an unchanged sum means that none did.
        near = (
            links.join(labels, links.b == labels.node)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .withColumnRenamed("a", "node")
        )
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = lower.join(jump, "component", "left").select("node", F.coalesce("further", "component").alias("component"))


def fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: one for each ``a``, and those among the ``b`` of each ``a``.

    Where many nodes share the same few neighbours, nearly one link a node is left.
    """
    near = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("near"))
    first = near.select("a", F.col("near")[0].alias("b"))
    among = near.filter("size(near) > 1").select(F.explode(F.slice("near", 2, F.size("near"))).alias("a"), F.col("near")[0].alias("b"))
    return first.unionByName(among.distinct())
