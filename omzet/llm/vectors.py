"""Embedding rows as whole numbers, which every machine adds up alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_number_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """The rows with a filled, finite ``embedding``, each component x as floor(scale * x).

    The numbers must fit 32 bits; larger ones fail the job instead of giving wrong sums.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    # Spark may evaluate a filter after what stands above it, so the numbers carry the test with them.
    return rows.filter(finite).withColumn("embedding", F.when(finite, whole))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls, its rows all ``width`` long, as a table of numbers."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)
