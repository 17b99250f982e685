"""Printing numbers as text for the key/value reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precisions tried, in significant digits. Any decimal of at most 15 digits
# survives a trip through a double, so printing at 15 digits and dropping
# trailing zeros already yields the shortest text when one that short exists;
# 17 digits always read back. Spark's own cast is the last resort.
_PRECISIONS = (15, 16, 17)


def _scientific_to_plain(s: Column) -> Column:
    """'-1.2345e+07' or '1.2345E7' -> '-12345000'; plain text passes through; zeros trimmed."""
    s = F.lower(s)
    negative = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "e", 1)
    exponent = F.when(body.contains("e"), F.substring_index(body, "e", -1).cast("int")).otherwise(
        F.length(F.substring_index(mantissa, ".", 1)) - F.lit(1)
    )
    digits = F.regexp_replace(mantissa, "[.]", "")
    n = F.length(digits)
    point = exponent + F.lit(1)  # digits before the decimal point
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(
            F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))
        )
    )
    trimmed = F.regexp_replace(F.regexp_replace(plain, "([.][0-9]*?)0+$", "$1"), "[.]$", "")
    trimmed = F.regexp_replace(trimmed, "^0+([0-9])", "$1")
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), trimmed)


def shortest_scientific(x: Column | str) -> Column:
    """The shortest scientific text of a double that reads back as the same double."""
    d = (F.col(x) if isinstance(x, str) else x).cast("double")
    candidates = [F.format_string(f"%.{p - 1}e", d) for p in _PRECISIONS]
    return F.coalesce(*[F.when(c.cast("double") == d, c) for c in candidates], d.cast("string"))


def plain_text(x: Column | str, scientific: Column | str) -> Column:
    """Plain text of a double from its shortest scientific text; '0' for zero, null for null."""
    d = (F.col(x) if isinstance(x, str) else x).cast("double")
    sci = F.col(scientific) if isinstance(scientific, str) else scientific
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d == 0, F.lit("0")).otherwise(
        _scientific_to_plain(sci)
    )


def double_text(x: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same double.

    Plain notation only: no exponent, no trailing zeros, no trailing point, and
    zero prints as '0'. Runs inside the JVM: the value is printed at a few
    precisions with ``format_string`` and the first text that parses back to
    the same value is kept. Null stays null. For many columns at once, select
    ``shortest_scientific`` first and finish with ``plain_text``, which keeps
    the generated code small.
    """
    return plain_text(x, shortest_scientific(x))
