"""Repeated order-line keys, watched on the streamed line table.

Each micro-batch counts its rows by key and stores the counts under ``counts/batch=<id>``; a
batch that runs again after a stop overwrites its own. The findings add the counts up. No
streaming state grows with the keys seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omzet.sources import tables as src

_KEYS = ["order_id", "product_id"]


class LineKeyAudit:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*_KEYS).agg(F.count("*").alias("n_rows"))
        counts.write.mode("overwrite").parquet(f"{self.folder}/counts/batch={batch_id}")

    def start(self, order_details: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            src.scan_order_details(order_details).select(*_KEYS)
            .writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def findings(self) -> DataFrame:
        """The keys that two or more lines hold, with their number of lines."""
        schema = "order_id long, product_id long, n_rows long"
        try:
            counts = self.spark.read.schema(schema).parquet(f"{self.folder}/counts")
        except AnalysisException:  # no batch has come yet
            return self.spark.createDataFrame([], schema)
        return counts.groupBy(*_KEYS).agg(F.sum("n_rows").alias("n_rows")).where("n_rows > 1")
