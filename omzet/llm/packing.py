"""Best-fit packing of documents into fixed-length token sequences.

Texts are tokenised once; only their piece lengths take part in the packing. The
histogram of lengths, which has at most ``capacity`` bars however many documents there
are, is packed on the driver: few-document patterns of coarse lengths that fill a
sequence are fitted to it by non-negative least squares, the fitted repeat counts are
rounded and realised with exact lengths, and what is left is packed best-fit. The result
is a short table of patterns with repeats, from which every piece finds its sequence by
its rank among the pieces of its length.

A null or empty text is a document of the end token alone. Repeated rows are packed each
on their own. An empty table gives no sequences.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omzet.llm.token_ids import text_encoder
from omzet.session import job_folder

CAPACITY = 2048
_END = (0).to_bytes(4, "little")
_ROWS_PER_BUCKET = 200_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenise(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for batch in batches:
            out = defaultdict(list)
            for row, words in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = words.astype("<u4").tobytes() + _END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out["doc_id"].append(row)
                    out["piece"].append(piece)
                    out["start"].append(at // 4)
                    out["length"].append(len(part) // 4)
                    out["ids_crc32"].append(zlib.crc32(part))
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types)], names)

    return run


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document: at most ``capacity`` tokens each, the end token included."""
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(_tokenise(tokenizer or default_tokenizer(), capacity), schema)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 minimising |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def _coarse_patterns(bins: int, most: int = 4) -> list[tuple[int, ...]]:
    """Sets of up to four coarse lengths whose middles add up to a whole sequence."""
    found = []
    for parts in range(2, most + 1):
        total = bins + parts // 2
        for head in itertools.combinations_with_replacement(range(1, bins + 1), parts - 1):
            last = total - sum(head)
            if last >= head[-1] and last <= bins:
                found.append((*head, last))
    return found


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY, bins: int = 32) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with repeat counts that use up the histogram."""
    left = Counter({n: c for n, c in histogram.items() if c > 0})
    packed: list[tuple[tuple[int, ...], int]] = []
    width = -(-capacity // bins)
    patterns = _coarse_patterns(bins)
    matrix, wanted = np.zeros((bins + 1, len(patterns))), np.zeros(bins + 1)
    for k, pattern in enumerate(patterns):
        for b in pattern:
            matrix[b, k] += 1
    for n, c in left.items():
        if n < capacity:
            wanted[-(-n // width)] += c
    repeats = np.rint(nonnegative_least_squares(matrix, wanted)).astype(int)
    for k in np.argsort([-max(p) for p in patterns], kind="stable"):
        packed += _realise(patterns[k], int(repeats[k]), left, width, capacity)
    return packed + _best_fit(left, capacity)


def _realise(pattern: tuple[int, ...], repeats: int, left: Counter, width: int, capacity: int) -> list:
    """Up to ``repeats`` sequences with lengths of the pattern's coarse bins that fill it exactly."""
    done = []
    inside = [[x for x in range(min(capacity, b * width), (b - 1) * width, -1) if left[x]] for b in pattern]
    ends = set(inside[-1])
    for head in itertools.product(*inside[:-1]) if repeats > 0 else ():
        last = capacity - sum(head)
        if last not in ends or not left[last]:
            continue
        lengths = Counter((*head, last))
        n = min(repeats, *(left[x] // c for x, c in lengths.items()))
        if n > 0:
            for x, c in lengths.items():
                left[x] -= n * c
            done.append(((*head, last), n))
            repeats -= n
            if not repeats:
                break
    return done


def _best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest open sequence that has room; equal ones together."""
    spaces: dict[int, list[list]] = defaultdict(list)  # room left: [pattern, number of such sequences]
    for length in sorted((n for n, c in left.items() if c > 0), reverse=True):
        count = left[length]
        for room in sorted(r for r in spaces if r >= length):
            while count and spaces[room]:
                pattern, n = spaces[room].pop()
                each = min(room // length, count)
                use = min(n, count // each)
                if use < n:
                    spaces[room].append([pattern, n - use])
                spaces[room - each * length].append([pattern + (length,) * each, use])
                count -= use * each
            if not count:
                break
        each = capacity // length
        for per, n in ((each, count // each), (count % each, 1)):
            if per and n:
                spaces[capacity - per * length].append([(length,) * per, n])
    return [(pattern, n) for groups in spaces.values() for pattern, n in groups]


def _slots(packed: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """For each length, which ranks go to which sequences and at what offset."""
    used, sequence, rows = Counter(), 0, []
    for pattern, repeats in packed:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + repeats, sequence - used[length], offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    return rows


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length into one task.

    Pieces are dealt into buckets by hash; a piece's rank is its place among its length in
    its bucket, after all such pieces of the earlier buckets.
    """
    buckets = 1 + total // _ROWS_PER_BUCKET * 8
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(16 * buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "bucket")
        .agg(F.count("*").alias("n"))
        .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "bucket"])
        .withColumn("rank", F.col("earlier") + F.col("place"))
        .drop("bucket", "place", "earlier")
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    The pieces, without their tokens, are written to the shared folder first, so that the
    texts are tokenised once.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "token-pieces")
    token_pieces(docs, capacity, tokenizer).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        _slots(pack_lengths(histogram, capacity)),
        "length long, first long, beyond long, shift long, offset long",
    )
    # The slots follow the histogram, not the corpus: at most a few for each length.
    return (
        _ranked(pieces, sum(histogram.values()))
        .join(F.broadcast(slots), "length")
        .filter("rank >= first AND rank < beyond")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
        )
    )
