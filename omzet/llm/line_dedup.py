"""Line deduplication by a deletion-neighbourhood join.

A line is dropped when an equal line, or one that a single inserted, deleted or replaced
character away, stands earlier in the corpus (by document id, then place in the text).
Lines match without their outer white space. Of those shorter than ``shortest`` characters
only equal ones count as repeats, since one edit makes another word of them; blank lines always
stay.

Equal lines are first reduced to their earliest copy. Of those, only lines that share one
half with another line can be one edit apart; they emit a hashed key for themselves and for
each way to delete one character. Two lines with the same key are at most one edit apart if
the character was deleted at the same place, or if one of them is the key itself. For each
key only the earliest line is looked up, so large groups never form pairs, and the edit
distance of the texts is checked before a line goes.

Null and empty texts stay as they are. Document ids must be unique; of rows with a null id
nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from omzet.session import job_folder

_PRIMES = (2_147_483_629, 2_147_483_587)
_BASES = (1_000_003, 69_621)
_KEYS_AT_ONCE = 200_000
#: In place of the numbers of the lines that stay.
_EVERY = -1


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.concatenate((powers, powers * pow(base, len(powers), prime) % prime))
    return powers[:n]


def neighbour_keys(line: str) -> tuple[int, np.ndarray]:
    """Hash of the line, and of the line without its i-th character for every i."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
    whole, without = 0, np.zeros(len(codes), np.int64)
    for prime, base in zip(_PRIMES, _BASES):
        sums = np.concatenate(([0], np.cumsum(codes * _powers(base, prime, len(codes)) % prime)))
        after = (sums[-1] - sums[1:]) % prime * pow(base, -1, prime) % prime
        without = without << 31 | (sums[:-1] + after) % prime
        whole = whole << 31 | int(sums[-1] % prime)
    return whole, without


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, place of the deletion or -1, line) for every line of (line id, text)."""
    names = ["key", "place", "line"]
    for batch in batches:
        keys, places, lines, size = [], [], [], 0
        for i, text in enumerate(batch.column(1)):
            whole, without = neighbour_keys(text.as_py())
            keys += [np.array([whole]), without]
            places.append(np.arange(-1, len(without), dtype=np.int32))
            lines.append(np.full(len(without) + 1, i))
            size += len(without) + 1
            if size > _KEYS_AT_ONCE or i == batch.num_rows - 1:
                ids = batch.column(0).take(pa.array(np.concatenate(lines)))
                arrays = [pa.array(np.concatenate(keys)), pa.array(np.concatenate(places)), ids]
                yield pa.RecordBatch.from_arrays(arrays, names)
                keys, places, lines, size = [], [], [], 0


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = [], []
        for text, stay in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, stay, seen, kept = (text or "").split("\n"), set(stay or ()), set(), []
            for line in lines:
                bare = line.strip(" \t\r")
                first = bare not in seen and len(seen) in stay
                seen.add(bare)
                if first or not bare or _EVERY in stay:
                    kept.append(line)
            texts.append(text if len(kept) == len(lines) else "\n".join(kept))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(dropped, pa.int32()), *batch.columns[3:]],
            ["doc_id", "text", "dropped_lines", *batch.schema.names[3:]],
        )


def _near_halves(lines: DataFrame) -> DataFrame:
    """The lines that share their first or second half with another of about their length."""
    halves = [
        F.xxhash64(F.lit(side), length, part(F.col("text"), length))
        for length in (F.char_length("text"), F.char_length("text") - 1)
        for side, part in (
            (0, lambda text, n: F.substring(text, F.lit(1), F.floor(n / 2).cast("int"))),
            (1, lambda text, n: F.right(text, (n - F.floor(n / 2)).cast("int"))),
        )
    ]
    keyed = lines.select("line", F.explode(F.array(*halves)).alias("half"))
    shared = keyed.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    return lines.join(keyed.join(shared, "half"), "line", "left_semi")


def near_copies(lines: DataFrame) -> DataFrame:
    """Lines one edit away from an earlier one, among distinct lines (line, text).

    ``line`` is any orderable id that rises with the line's place in the corpus.
    """
    spark = lines.sparkSession
    folder = job_folder(spark, "near-lines")
    _near_halves(lines).write.parquet(folder)
    near = spark.read.schema(lines.schema).parquet(folder)
    line_type = lines.schema["line"].dataType.simpleString()
    keys = near.select("line", "text").mapInArrow(_emit, f"key long, place int, line {line_type}")
    # Lines are distinct, so a key is held by one line for each character that can stand at
    # each place: the windows stay small. All three use one shuffle and one sort.
    same_key = Window.partitionBy("key")
    looked_up = keys.select(
        "line",
        F.when(F.col("place") >= 0, F.first("line").over(Window.partitionBy("key", "place").orderBy("line"))).alias("replaced"),
        F.when(
            F.col("place") >= 0, F.first(F.when(F.col("place") < 0, F.col("line"))).over(same_key.orderBy("place", "line"))
        ).alias("shorter"),
        F.when(F.col("place") < 0, F.min(F.when(F.col("place") >= 0, F.col("line"))).over(same_key)).alias("longer"),
    )
    found = (
        looked_up.filter("replaced < line OR shorter < line OR longer < line")
        .select("line", F.explode(F.array("replaced", "shorter", "longer")).alias("earliest"))
        .filter("earliest < line")
        .distinct()
    )
    return (
        found.join(near, "line")
        .join(near.select(F.col("line").alias("earliest"), F.col("text").alias("other")), "earliest")
        .filter(F.levenshtein("text", "other", 1) >= 0)
        .select("line")
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, carried: tuple[str, ...] = ()) -> DataFrame:
    """Per document: its text without the lines that stand earlier, and how many went.

    The columns named in ``carried`` come along unchanged.
    """
    rows = docs.select("doc_id", "text", *carried)
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\r")))
    lines = (
        rows.filter("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.array_distinct(trimmed)).alias("place", "text"))
        .filter("text != ''")
    )
    # A document has each line once here, so its id alone tells the earliest copy.
    first = (
        lines.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place"))
        .select(F.struct("doc_id", "place").alias("line"), "text")
    )
    folder = job_folder(docs.sparkSession, "distinct-lines")
    first.select("line", "text").write.parquet(folder)
    distinct = docs.sparkSession.read.schema(first.select("line", "text").schema).parquet(folder)
    stay = (
        distinct.select("line")
        .join(near_copies(distinct.filter(F.char_length("text") >= shortest)), "line", "left_anti")
        .groupBy(F.col("line.doc_id").alias("doc_id"))
        .agg(F.collect_list("line.place").alias("stay"))
    )
    unnamed = F.when(F.col("doc_id").isNull(), F.array(F.lit(_EVERY)))
    whole = rows.join(stay, "doc_id", "left").withColumn("stay", F.coalesce("stay", unnamed))
    schema = StructType([rows.schema["doc_id"], StructField("text", StringType()), StructField("dropped_lines", IntegerType())])
    return whole.select("doc_id", "text", "stay", *carried).mapInArrow(_rebuild, StructType([*schema, *(rows.schema[c] for c in carried)]))
