"""Telling rows apart whose ids may be null or repeat."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """A key of a document's id and text, never null; only rows equal in both share it."""
    return F.concat_ws("|", F.md5("text"), F.col("doc_id").cast("string"))
