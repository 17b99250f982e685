"""Figures per day or week, kept current while orders and their lines stream in.

Headers may arrive long after their order date, and a line before or after its header.
Nothing is kept in streaming state. Each micro-batch

1. stores its rows under ``rows/batch=<id>``, divided by blocks of order numbers;
2. joins orders to lines where one of the two is new, looking for the other in the same blocks
   only, and stores new orders and newly joined lines under ``dated/batch=<id>``, divided by month;
3. works the periods of these rows out anew from their months, and stores the result under
   ``results/batch=<id>``. The latest result of a period counts.

A batch that runs again after a stop overwrites its own folders, so no row is lost or counted
twice. As each order and line is joined once and filed under its month, a batch costs what its
own periods hold, however much is stored: a few orders with a wrong, far-off date don't make it
read the rest. Should order numbers not follow the calendar, step 2 reads more blocks and the
result is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omzet.functions.amounts import line_amount
from omzet.functions.periods import GRAIN_TYPE, period_end, period_start
from omzet.operators import reports, rollup
from omzet.operators.rankings import best_products
from omzet.sources import tables as src

ORDERS_PER_BLOCK = 1_000_000
# Every batch has fixed costs and works out its first and last periods again in the next one.
BYTES_PER_BATCH = 1_000_000_000
ROWS = (
    "order_id long, is_header boolean, customer_id string, order_date date, "
    "product_id long, unit_price float, quantity long, discount float"
)
DATED = (
    "order_id long, is_header boolean, customer_id string, start_date date, "
    "product_id long, unit_price float, quantity long, discount float"
)
_STARTS = ["start_date"]

# What is worked out for periods, from their orders (tagged with start_date) and the lines of
# these orders, each with the start_date and customer_id of its order.
Figures = Callable[[DataFrame, DataFrame], DataFrame]


def report_figures(grain: str, customers: DataFrame, products: DataFrame) -> Figures:
    """The wide sales report of each period."""

    def figures(orders: DataFrame, lines: DataFrame) -> DataFrame:
        results = rollup.finish(rollup.report_rows(orders, lines, _STARTS), customers, products, _STARTS)
        periods = orders.select("start_date").distinct().select(
            F.lit(GRAIN_TYPE[grain]).alias("type"), "start_date", period_end(F.col("start_date"), grain).alias("end_date")
        )
        return reports.attach(periods, results, _STARTS)

    return figures


def revenue_figures(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, orders and units of each period."""
    # All three add up over orders and lines, so no order has to be put together first.
    sold = lines.select("start_date", line_amount().alias("amount"), "quantity", F.lit(0).alias("is_order"))
    rows = sold.unionByName(orders.select("start_date", F.lit(1).alias("is_order")), allowMissingColumns=True)
    return rows.groupBy("start_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
        F.sum("is_order").alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold"),
    )


def best_product_figures(products: DataFrame) -> Figures:
    """The best-selling catalogue product of each period."""

    def figures(orders: DataFrame, lines: DataFrame) -> DataFrame:
        units = lines.groupBy("start_date", "product_id").agg(F.sum("quantity").alias("units"))
        return best_products(units, products, _STARTS)

    return figures


def stream_table(spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """An export as a stream of its files, in the order in which they came."""
    # A stream accepts a single file only as a pattern.
    pattern = f"{folder.rstrip('/')}/{table}.parque[t]"
    return spark.readStream.schema(src.SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


class StreamedPeriods:
    """The figures of every day, week, month or year that holds a dated order, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, grain: str, figures: Figures, orders_per_block: int = ORDERS_PER_BLOCK):
        self.spark, self.folder, self.grain, self.figures = spark, folder, grain, figures
        self.orders_per_block = orders_per_block

    def _store(self, rows: DataFrame, name: str, batch_id: int, *divided_by: str) -> DataFrame:
        path = f"{self.folder}/{name}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy(*divided_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _stored(self, name: str, columns: str, part: str, parts: DataFrame) -> DataFrame:
        """Stored rows of those values of ``part`` that ``parts`` has: a number for a million orders, a date for a month."""
        wanted = [r[0] for r in parts.select(part).distinct().collect()]
        return self.spark.read.schema(f"{columns}, batch long").parquet(f"{self.folder}/{name}").where(F.col(part).isin(wanted))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and work out the periods that it touches."""
        block = F.floor(F.col("order_id") / self.orders_per_block)
        new = self._store(batch.where("order_id IS NOT NULL").withColumn("block", block), "rows", batch_id, "block")
        stored = self._stored("rows", f"{ROWS}, block long", "block", new)
        dated = stored.where("is_header AND order_date IS NOT NULL").select(
            "order_id", "customer_id", period_start(F.col("order_date"), self.grain).alias("start_date"), "batch"
        )
        lines = stored.where("NOT is_header").select(
            "order_id", "product_id", "unit_price", "quantity", "discount", F.col("batch").alias("line_batch")
        )
        # Each order meets each of its lines in the later one's batch.
        met = dated.join(lines, "order_id").where(F.greatest("batch", "line_batch") == batch_id).drop("line_batch")
        arrived = (
            dated.where(F.col("batch") == batch_id).withColumn("is_header", F.lit(True))
            .unionByName(met.withColumn("is_header", F.lit(False)), allowMissingColumns=True)
            .drop("batch").withColumn("month", F.trunc("start_date", "month"))
        )
        touched = self._store(arrived, "dated", batch_id, "month")
        periods = touched.select("start_date").distinct()
        known = self._stored("dated", f"{DATED}, month date", "month", touched).join(F.broadcast(periods), "start_date", "left_semi")
        orders = known.where("is_header").select("start_date", "order_id", "customer_id")
        self._store(self.figures(orders, known.where("NOT is_header")), "results", batch_id)

    def start(self, order_headers: DataFrame, order_details: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start, or go on after a stop, over the streamed exports."""
        headers = src.scan_orders(order_headers).withColumn("is_header", F.lit(True))
        lines = src.scan_order_details(order_details).withColumn("is_header", F.lit(False))
        rows = headers.unionByName(lines, allowMissingColumns=True)
        writer = rows.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def results(self) -> DataFrame:
        """The latest figures of every period."""
        try:
            stored = self.spark.read.parquet(f"{self.folder}/results")
        except AnalysisException:  # no batch has come yet
            rows = self.spark.createDataFrame([], DATED)
            return self.figures(rows, rows)
        figures = F.struct(*[c for c in stored.columns if c != "batch"])
        return stored.groupBy("start_date").agg(F.max_by(figures, "batch").alias("latest")).select("latest.*")
