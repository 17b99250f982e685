"""Short codes for vectors: each part is replaced by its nearest codebook entry.

The codebooks come from rounds of k-means over all vectors. To find a part's nearest entry
again without measuring its distance to all of them, a table keeps for every part its ``b``
closest entries with a lower bound of the distance to each, in order, and one more bound for
all other entries. When entries move, the bounds fall by as much. Only entries whose bound
does not exceed the distance to the last nearest one are measured, and all entries only when
the last bound doesn't either. ``b`` shrinks to what nearly all parts needed in the round before.

Vectors are whole numbers. Bounds only rule entries out, with a margin for rounding; what
they leave open is decided by exact distances, so the codes equal those of a full search.

Only codebooks and their sums, of fixed size, pass through Spark's driver. The table of each
round is written to the shared folder and replaces the one before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.llm.vectors import matrix, whole_number_vectors
from omzet.session import job_folder

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
FIRST_KEPT, LEAST_KEPT = 16, 2
_RESULT = "code string, error long, label_error long, codebooks_sha256 string"


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each part to its own row of entries."""
    apart = parts[:, None, :] - entries
    return np.einsum("ijk,ijk->ij", apart, apart)


def _nearest(squares: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries in order, equal distances by entry, and their squares."""
    order = squares * ENTRIES + entries
    if keep < order.shape[1]:
        order = np.partition(order, keep - 1, axis=1)[:, :keep]
    order = np.sort(order, axis=1)
    return order % ENTRIES, order // ENTRIES


def search_parts(
    parts: np.ndarray, book: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, from what is known of it.

    ``near`` has its closest entries, and ``bounds`` lower bounds of the distances to them and,
    last, to all others. Returns both anew, the squared distance to the nearest entry, and how
    many bounds left the matter open.
    """
    kept = near.shape[1]
    best = _squares(parts, book[near[:, :1]])[:, 0]
    # The margin covers the rounding of bounds and roots.
    at_most = np.sqrt(best) * (1 + 1e-5) + 1e-2
    opened = (bounds[:, 1:] <= at_most[:, None]).sum(axis=1)
    near, bounds = near.copy(), bounds.copy()
    bounds[:, 0] = np.sqrt(best)
    some, every = np.flatnonzero((opened > 0) & (opened < kept)), np.flatnonzero(opened == kept)
    if len(some):
        near[some], squares = _nearest(_squares(parts[some], book[near[some]]), near[some].astype(np.int64), kept)
        bounds[some, :kept], best[some] = np.sqrt(squares), squares[:, 0]
    for rows in np.array_split(every, 1 + len(every) // 4096):
        found, squares = _all_nearest(parts[rows], book, kept)
        near[rows], best[rows] = found[:, :kept], squares[:, 0]
        bounds[rows] = np.sqrt(squares)
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    return near, bounds, best, opened


def _all_nearest(parts: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``kept`` + 1 entries of the whole book and their squares."""
    real, other = parts.astype(float), book.astype(float)
    squares = (real**2).sum(axis=1)[:, None] - 2 * real @ other.T + (other**2).sum(axis=1)
    found, squares = _nearest(squares.astype(np.int64), np.arange(len(book)), kept + 1)
    if found.shape[1] == kept:  # no entry is left for the last bound
        squares = np.column_stack([squares, np.full(len(parts), 1 << 52)])
    return found, squares


def _search_task(books: np.ndarray, moves: np.ndarray | None, kept: int, final: bool):
    """Search all parts of a table's rows: the next table, or codes and errors if ``final``."""
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            values = matrix(batch["embedding"], parts * size).astype(np.int64).reshape(rows, parts, size)
            if moves is None:  # nothing is known yet
                near, bounds = np.zeros((rows, parts, kept), np.uint8), np.zeros((rows, parts, kept + 1), np.float32)
            else:
                near = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8).reshape(rows, parts, -1)
                bounds = np.frombuffer(b"".join(batch["bounds"].to_pylist()), np.float32).reshape(rows, parts, -1)
            new_near, new_bounds = np.empty((rows, parts, kept), np.uint8), np.empty((rows, parts, kept + 1), np.float32)
            opened, error = np.empty((rows, parts), np.uint8), np.zeros(rows, np.int64)
            for p in range(parts):
                listed, lower = near[:, p, :kept], bounds[:, p, : kept + 1]
                if moves is not None:
                    fallen = np.column_stack([moves[p][listed], np.full(rows, moves[p].max())])
                    # Where fewer are kept, the first bound beyond them holds for all others.
                    lower = np.minimum.accumulate((lower - fallen)[:, ::-1], axis=1)[:, ::-1]
                new_near[:, p], new_bounds[:, p], squares, opened[:, p] = search_parts(values[:, p], books[p], listed, lower)
                error += squares
            if final:
                codes = [c.tobytes().hex() for c in np.ascontiguousarray(new_near[:, :, 0])]
                columns = {"code": pa.array(codes, pa.string()), "error": pa.array(error)}
            else:
                columns = {
                    "embedding": batch["embedding"],
                    "near": pa.array([r.tobytes() for r in new_near], pa.binary()),
                    "bounds": pa.array([r.tobytes() for r in new_bounds], pa.binary()),
                    "opened": pa.array([r.tobytes() for r in opened], pa.binary()),
                }
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "label": batch["label"], **columns})

    return run


def _totals_task(parts: int, entries: int, size: int):
    """Sums and counts of each entry's parts, and how many parts left how many bounds open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        depths = np.zeros(ENTRIES, np.int64)
        for batch in batches:
            rows = batch.num_rows
            values = matrix(batch["embedding"], parts * size).reshape(rows * parts, size)
            first = np.array([[row[p * (len(row) // parts)] for p in range(parts)] for row in batch["near"].to_pylist()])
            slots = (first + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, values)
            counts += np.bincount(slots, minlength=len(counts))
            depths += np.bincount(np.frombuffer(b"".join(batch["opened"].to_pylist()), np.uint8), minlength=ENTRIES)
        used, seen = np.flatnonzero(counts), np.flatnonzero(depths)
        slots, n = np.concatenate([used, -1 - seen]), np.concatenate([counts[used], depths[seen]])
        values = np.concatenate([sums[used], np.zeros((len(seen), size), np.int64)])
        yield pa.RecordBatch.from_pydict(
            {"slot": pa.array(slots, pa.int64()), "n": pa.array(n), "sums": pa.array(list(values), pa.list_(pa.int64()))}
        )

    return run


def _moved_books(table: DataFrame, books: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
    """The mean of every entry's parts, rounded down, and the counts of open bounds."""
    parts, entries, size = books.shape
    totals = (
        table.select("embedding", "near", "opened")
        .mapInArrow(_totals_task(parts, entries, size), "slot long, n long, sums array<long>")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    )
    moved, opened = books.reshape(-1, size).copy(), {}
    for slot, n, sums in totals.collect():  # one row for each entry and each number of bounds
        if slot < 0:
            opened[-1 - slot] = n
        else:
            moved[slot] = [total // n for total in sums]
    return moved.reshape(books.shape), opened


def _enough(opened: dict[int, int], kept: int) -> int:
    """As many entries as nine of ten parts needed, but no more than before."""
    total, seen = sum(opened.values()), 0
    for depth in sorted(opened):
        seen += opened[depth]
        if 10 * seen >= 9 * total:
            return min(kept, max(LEAST_KEPT, depth + 1))
    return kept


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a table that this run wrote and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The code of every vector: two hexadecimal digits for each of its four parts.

    ``vectors`` has vec_id, embedding and label. Rows with a null vector or a component that is
    null or not finite have no code, nor have those of another length than the vector with the
    smallest id. ``error`` is the squared distance between a vector and what its code stands
    for, ``label_error`` its sum over the rows with that label, nulls together. Repeated rows
    count each. The codebooks start as the parts of the vectors with the smallest ids; with
    fewer than 256 vectors they are shorter. An empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, job_folder(vectors.sparkSession, "vector-codes")
    whole = whole_number_vectors(vectors.select("vec_id", "embedding", "label"), SCALE)
    whole = whole.filter(f"size(embedding) > 0 AND size(embedding) % {PARTS} = 0")
    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    keys = f"vec_id {types['vec_id']}, label {types['label']}"
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {types['vec_id']}, {_RESULT}")
    length = len(first[0].embedding)
    start = np.array([r.embedding for r in first if len(r.embedding) == length], np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), PARTS, -1).transpose(1, 0, 2))
    table, kept, moves, last = whole.filter(F.size("embedding") == length), min(FIRST_KEPT, len(start)), None, None
    for step in range(rounds):
        schema = f"{keys}, embedding array<int>, near binary, bounds binary, opened binary"
        table.mapInArrow(_search_task(books, moves, kept, False), schema).write.parquet(f"{folder}/{step}")
        if last:
            _remove(spark, last)
        last = f"{folder}/{step}"
        table = spark.read.parquet(last)
        moved, opened = _moved_books(table, books)
        moves, books = np.sqrt(((moved - books) ** 2).sum(axis=2)), moved
        kept = _enough(opened, kept)
    found = table.mapInArrow(_search_task(books, moves, kept, True), f"{keys}, code string, error long")
    found.write.parquet(f"{folder}/codes")
    if last:
        _remove(spark, last)
    codes = spark.read.parquet(f"{folder}/codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
