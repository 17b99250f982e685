"""Money and quantity expressions over order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(
    price: str = "unit_price", quantity: str = "quantity", discount: str = "discount"
) -> Column:
    """Net amount of a line, ``unit_price * quantity * (1 - discount)``, in double.

    Float inputs are widened to double before multiplying; any null factor gives
    a null amount, which sums then skip.
    """
    return (
        F.col(price).cast("double")
        * F.col(quantity).cast("double")
        * (F.lit(1.0) - F.col(discount).cast("double"))
    )


def discount_amount(price: Column | str) -> Column:
    """Ten percent of a price, in double: the discount itself, not the net price."""
    c = F.col(price) if isinstance(price, str) else price
    return c.cast("double") * F.lit(0.10)


def double_value(n: Column | str) -> Column:
    """Twice a number; null stays null."""
    c = F.col(n) if isinstance(n, str) else n
    return c * F.lit(2)
