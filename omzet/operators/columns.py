"""Per-line derived columns over the order line table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from omzet.functions import amounts
from omzet.sources.tables import SalesTables


def discount_amount(tables: SalesTables) -> DataFrame:
    """Every line with ten percent of its unit price (the discount, not the net price)."""
    return tables.lines.select(
        "order_id", "product_id", "unit_price",
        amounts.discount_amount("unit_price").alias("discount_amount"),
    )


def double_value(tables: SalesTables) -> DataFrame:
    """Every line with its quantity doubled."""
    return tables.lines.select(
        "order_id", "product_id", "quantity", amounts.double_value("quantity").alias("doubled")
    )
