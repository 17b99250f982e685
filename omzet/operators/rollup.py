"""The shared rollup behind every report, as one chain of aggregations.

Each fact table is read once (orders twice: once for the join, once for order
counts) and every intermediate result has a single consumer, so nothing is
recomputed for different report columns:

1. Orders (tagged with a period key) are inner-joined to their lines on
   ``order_id`` and grouped per (period, order, product). With a narrow period
   the filtered orders are the small side: the join can broadcast them or
   inject a runtime filter instead of moving the line table.
2. One grouping-sets aggregation turns those pairs into per-order rows and
   per-product rows at once.
3. Per-order rows become customer contributions; orders without lines enter
   through the orders themselves. Both are unioned with the product
   rows and summed per (period, kind, customer, product): the *entity rows*.
   Their columns are additive, which is how day-level rows roll up into
   longer, overlapping periods.
4. ``finish`` marks the entities that are registered or in the catalogue with
   one lookup on the entity key (a left join, so unregistered customers still
   count), computes the nine metrics and both winners in one aggregation per
   period, and fetches names for the winners alone. ``finish_metrics`` needs no
   lookup at all.

A period key is any list of columns (a literal bound pair, a period start, or
``order_date`` for day-level rows). A customer or product holding a large share
of the rows is pre-aggregated per period before any shuffle on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omzet.functions.amounts import line_amount
from omzet.operators.sizing import deal

CUSTOMER, PRODUCT = "customer", "product"
_LINE = "_is_line"

# Additive columns of entity rows; finer periods roll up into coarser ones by summing them.
SUMS = ("n_orders", "n_with_lines", "n_priced_orders", "revenue", "units", "n_lines", "n_pairs")

METRIC_COLUMNS = (
    "total_revenue",
    "order_count",
    "customer_count",
    "order_product_pairs",
    "units_sold",
    "mean_revenue_per_order",
    "mean_lines_per_order",
    "mean_orders_per_customer",
    "mean_revenue_per_customer",
)


def line_rows(lines: DataFrame) -> DataFrame:
    """Lines reduced to what the rollup reads: keys, amount, quantity, a line marker."""
    return lines.select(
        "order_id",
        "product_id",
        line_amount().alias("amount"),
        "quantity",
        F.lit(True).alias(_LINE),
    )


def _sum_all(columns) -> list[Column]:
    return [F.expr(f"sum({c}) AS {c}") for c in columns]


def entity_rows(orders: DataFrame, lines: DataFrame, keys: Sequence[str], tasks: int | None = None,
                in_place: bool = False) -> DataFrame:
    """Customer and product rows per period key (see the module notes).

    ``tasks`` deals orders and lines to that many tasks (see ``sizing.order_tasks``). ``in_place``
    saves a shuffle of orders and products, but revenue is added up in another order, which can
    change its last digits; reports that print every digit go without it.
    """
    tagged, sold = orders.select(*keys, "order_id", "customer_id"), line_rows(lines)
    sold = deal(tagged, tasks, "order_id").join(deal(sold, tasks, "order_id"), "order_id")
    return sold_entity_rows(tagged, sold, keys, in_place)


def _marked_contributions(sold: DataFrame, keys: list[str]) -> DataFrame:
    """What each line adds to its customer and to its product.

    The join has brought the lines of an order together, so marking one for each order (a priced
    one if there is any) and one for each of its products takes no shuffle. Sorting by order first
    is cheap, as the join leaves lines in that order.
    """
    order = Window.partitionBy("order_id", "customer_id", *keys)
    pair = Window.partitionBy("order_id", "customer_id", *keys, "product_id")
    marked = sold.withColumns({
        "first_of_order": F.row_number().over(order.orderBy(F.col("amount").isNull())) == 1,
        "first_of_pair": F.row_number().over(pair.orderBy("product_id")) == 1,
    }).withColumn("kind", F.explode(F.array(F.lit(CUSTOMER), F.lit(PRODUCT))))
    return marked.selectExpr(
        *keys,
        "kind",
        f"IF(kind = '{CUSTOMER}', customer_id, NULL) AS customer_id",
        f"IF(kind = '{PRODUCT}', product_id, NULL) AS product_id",
        "0L AS n_orders",
        f"IF(kind = '{CUSTOMER}' AND first_of_order, 1L, 0L) AS n_with_lines",
        f"IF(kind = '{CUSTOMER}' AND first_of_order AND amount IS NOT NULL, 1L, 0L) AS n_priced_orders",
        f"IF(kind = '{CUSTOMER}', amount, NULL) AS revenue",
        "quantity AS units",
        f"IF(kind = '{CUSTOMER}', 1L, 0L) AS n_lines",
        f"IF(kind = '{CUSTOMER}' AND first_of_pair, 1L, 0L) AS n_pairs",
    )


def _summed_contributions(sold: DataFrame, keys: list[str]) -> DataFrame:
    """What each order adds to its customer, and the totals of each product."""
    pairs = (
        sold.groupBy(*keys, "order_id", "customer_id", "product_id")
        .agg(
            F.expr("sum(amount) AS revenue"),
            F.expr("count(amount) AS n_priced"),
            F.expr("sum(quantity) AS units"),
            F.expr(f"count({_LINE}) AS n_lines"),
        )
    )
    both = pairs.groupingSets(
        [[*keys, "order_id", "customer_id"], [*keys, "product_id"]],
        *keys, "order_id", "customer_id", "product_id",
    ).agg(
        *_sum_all(("revenue", "n_priced", "units", "n_lines")),
        F.expr("count(1) AS n_pairs"),
        F.expr("grouping(product_id) = 1 AS per_order"),
    )
    return both.selectExpr(
        *keys,
        f"IF(per_order, '{CUSTOMER}', '{PRODUCT}') AS kind",
        "IF(per_order, customer_id, NULL) AS customer_id",
        "IF(per_order, NULL, product_id) AS product_id",
        "0L AS n_orders",
        "IF(per_order, 1L, 0L) AS n_with_lines",
        "IF(per_order AND n_priced > 0, 1L, 0L) AS n_priced_orders",
        "IF(per_order, revenue, NULL) AS revenue",
        "units",
        "IF(per_order, n_lines, 0L) AS n_lines",
        "IF(per_order, n_pairs, 0L) AS n_pairs",
    )


def sold_entity_rows(orders: DataFrame, sold: DataFrame, keys: Sequence[str], in_place: bool = False) -> DataFrame:
    """``entity_rows`` from orders and ``sold``: their ``line_rows``, each with the columns of its order."""
    keys = list(keys)
    contributions = _marked_contributions(sold, keys) if in_place else _summed_contributions(sold, keys)
    # Summed with the rest: an aggregation of its own would be small enough to end up in one task.
    counts = orders.selectExpr(
        *keys,
        f"'{CUSTOMER}' AS kind",
        "customer_id",
        "CAST(NULL AS BIGINT) AS product_id",
        "1L AS n_orders",
        "0L AS n_with_lines",
        "0L AS n_priced_orders",
        "CAST(NULL AS DOUBLE) AS revenue",
        "CAST(NULL AS BIGINT) AS units",
        "0L AS n_lines",
        "0L AS n_pairs",
    )
    return regroup(counts.unionByName(contributions), keys)


def report_rows(orders: DataFrame, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entity rows without ``n_pairs`` (no report shows it), from lines that carry their order's columns.

    Without pairs, the lines of an order can be summed before they are shuffled, and products need
    neither orders nor a join.
    """
    keys = list(keys)
    sold = lines.select(*keys, "order_id", "customer_id", line_amount().alias("amount"), "quantity", F.lit(0).alias("is_order"))
    headers = orders.select(*keys, "order_id", "customer_id", F.lit(1).alias("is_order"))
    per_order = sold.unionByName(headers, allowMissingColumns=True).groupBy(*keys, "order_id", "customer_id").agg(
        F.expr("sum(is_order) AS n_orders"),
        F.expr("sum(1 - is_order) AS n_lines"),
        F.expr("count(amount) AS n_priced"),
        F.expr("sum(amount) AS revenue"),
        F.expr("sum(quantity) AS units"),
    )
    customers = per_order.groupBy(*keys, "customer_id").agg(
        F.expr("sum(n_orders) AS n_orders"),
        F.expr("count_if(n_lines > 0) AS n_with_lines"),
        F.expr("count_if(n_priced > 0) AS n_priced_orders"),
        *_sum_all(("revenue", "units", "n_lines")),
    )
    products = lines.groupBy(*keys, "product_id").agg(F.expr("sum(quantity) AS units"))
    return customers.withColumn("kind", F.lit(CUSTOMER)).unionByName(
        products.withColumn("kind", F.lit(PRODUCT)), allowMissingColumns=True
    ).withColumn("n_pairs", F.lit(None).cast("long"))


def regroup(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entity rows summed per period key (finer periods into coarser ones)."""
    return rows.groupBy(*keys, "kind", "customer_id", "product_id").agg(*_sum_all(SUMS))


# Winner ordering: a null total first, then the largest total, then the smallest id.
_BEST_CUSTOMER = (
    f"min(IF(kind = '{CUSTOMER}' AND customer_id IS NOT NULL AND n_with_lines > 0 AND _known,"
    " named_struct('has_total', revenue IS NOT NULL, 'neg_total', -revenue, 'id', customer_id,"
    " 'total', revenue), NULL)) AS _bc"
)
_BEST_PRODUCT = (
    f"min(IF(kind = '{PRODUCT}' AND _known,"
    " named_struct('has_total', units IS NOT NULL, 'neg_total', -units, 'id', product_id), NULL)) AS _bp"
)
_PERIOD_SUMS = [
    f"sum(IF(kind = '{CUSTOMER}', revenue, NULL)) AS _revenue",
    f"sum(IF(kind = '{CUSTOMER}', n_orders, 0L)) AS _orders",
    f"count(IF(kind = '{CUSTOMER}', customer_id, NULL)) AS _customers",
    f"sum(IF(kind = '{CUSTOMER}', n_pairs, 0L)) AS _pairs",
    f"sum(IF(kind = '{CUSTOMER}', units, NULL)) AS _units",
    f"sum(IF(kind = '{CUSTOMER}', n_priced_orders, 0L)) AS _priced_orders",
    f"sum(IF(kind = '{CUSTOMER}', n_lines, 0L)) AS _lines",
    f"sum(IF(kind = '{CUSTOMER}', n_with_lines, 0L)) AS _orders_with_lines",
    f"count(IF(kind = '{CUSTOMER}' AND n_with_lines > 0, customer_id, NULL)) AS _buyers",
]
_METRICS = [
    "coalesce(_revenue, 0.0D) AS total_revenue",
    "coalesce(_orders, 0L) AS order_count",
    "CAST(_customers AS BIGINT) AS customer_count",
    "coalesce(_pairs, 0L) AS order_product_pairs",
    "coalesce(_units, 0L) AS units_sold",
    "coalesce(try_divide(coalesce(_revenue, 0.0D), _priced_orders), 0.0D) AS mean_revenue_per_order",
    "coalesce(CAST(bround(try_divide(_lines, _orders_with_lines), 0) AS BIGINT), 0L) AS mean_lines_per_order",
    "coalesce(CAST(bround(try_divide(_orders, _customers), 0) AS BIGINT), 0L) AS mean_orders_per_customer",
    "coalesce(try_divide(coalesce(_revenue, 0.0D), _buyers), 0.0D) AS mean_revenue_per_customer",
]


def _known_entities(register: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The entity keys that can win: one row per registered customer and catalogue product."""
    customers = register.selectExpr(f"'{CUSTOMER}' AS kind", "customer_id", "CAST(NULL AS BIGINT) AS product_id")
    products = catalogue.selectExpr(f"'{PRODUCT}' AS kind", "CAST(NULL AS STRING) AS customer_id", "product_id")
    return customers.unionByName(products).withColumn("_known", F.lit(True))


def _register(customers: DataFrame) -> DataFrame:
    return customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.expr("min(company_name) AS name"))


def _catalogue(products: DataFrame) -> DataFrame:
    return products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.expr("min(struct(product_name AS name, unit_price AS price)) AS first")
    )


def with_known(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Entity rows with ``_known``: true for registered customers and catalogue products, else null."""
    known = _known_entities(_register(customers), _catalogue(products)).alias("known")
    # Null-safe on all three, so that rows spread over the join's partitions by customer and product.
    same = F.expr(
        "rows.kind = known.kind AND rows.customer_id <=> known.customer_id AND rows.product_id <=> known.product_id"
    )
    return rows.alias("rows").join(known, same, "left").select("rows.*", "_known")


def finish_known(marked: DataFrame, customers: DataFrame, products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``finish`` for rows that already have ``_known``."""
    sums = marked.groupBy(*keys).agg(*[F.expr(e) for e in (*_PERIOD_SUMS, _BEST_CUSTOMER, _BEST_PRODUCT)])
    winners = sums.selectExpr(
        *keys, *_METRICS, "_bp.id AS best_product_id", "_bc.id AS best_customer_id", "_bc.total AS best_customer_spending"
    )
    names = _register(customers).selectExpr("customer_id AS best_customer_id", "name AS best_customer_name")
    goods = _catalogue(products).selectExpr(
        "product_id AS best_product_id", "first.name AS best_product_name", "first.price AS best_product_price"
    )
    return winners.join(names, "best_customer_id", "left").join(goods, "best_product_id", "left")


def finish(rows: DataFrame, customers: DataFrame, products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per period key: the nine metrics and both winners (id, name, and price or spending).

    Unregistered customers and unknown products still count in the metrics. A
    customer or product that is listed twice counts once, under its first name.
    """
    return finish_known(with_known(rows, customers, products), customers, products, keys)


def finish_metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per period key: the nine metrics, from the customer rows alone."""
    sums = rows.where(F.col("kind") == CUSTOMER).groupBy(*keys).agg(*[F.expr(e) for e in _PERIOD_SUMS])
    return sums.selectExpr(*keys, *_METRICS)


def period_results(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                   keys: Sequence[str], tasks: int | None = None, in_place: bool = False) -> DataFrame:
    """Metrics and winners per period key of period-tagged orders (``in_place``: see ``entity_rows``)."""
    return finish(entity_rows(orders, lines, keys, tasks, in_place), customers, products, keys)


def zero_filled(metrics: DataFrame) -> DataFrame:
    """Metric columns with nulls (periods without orders) replaced by zeros."""
    doubles = {"total_revenue", "mean_revenue_per_order", "mean_revenue_per_customer"}
    fills = {c: F.expr(f"coalesce({c}, {'0.0D' if c in doubles else '0L'})") for c in METRIC_COLUMNS}
    return metrics.withColumns(fills)
