"""Benchmark decontamination with suffix arrays over the training text.

Each task builds a suffix array over its share of the documents (a shard) and looks up
every benchmark suffix in it by binary search, which yields the verbatim matches with
their places. Only stretches of words that the benchmark knows can match, so the array
covers just those. No rows are shuffled.

Words are runs of letters, digits and non-ASCII characters; A-Z are lower-cased. Null
and empty texts have no words. Repeated ids are judged row by row. Benchmark rows
without words are ignored; a null item id is reported as ``null``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omzet.llm.rows import row_key

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_SHARD_CHARS = 8_000_000
_BLOCK_WORDS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order, by doubling the compared length."""
    n, step = len(tokens), 1
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    order = np.argsort(rank, kind="stable")
    while step < n:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:]
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([1], 1 + np.cumsum(in_order[1:] != in_order[:-1])))
        if new[order[-1]] == n:
            break
        rank, step = new, step * 2
    return order


class Benchmark:
    """Benchmark items as numbered words, with the windows whose occurrences count."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        items = [(item, words) for item, words in items if words]
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.items = [item for item, _ in items]
        numbered = [np.array([number(w) for w in words], np.int64) for _, words in items]
        starts = np.cumsum([0] + [len(x) + 1 for x in numbered])
        self.tokens = np.concatenate([np.append(x, 0) for x in numbered] or [np.zeros(0, np.int64)])
        self.starts, self.lengths, self.owner = [], [], []
        for k, x in enumerate(numbered):
            size = min(window, len(x))
            for at in range(len(x) - size + 1):
                self.starts.append(starts[k] + at)
                self.lengths.append(size)
                self.owner.append(k)
        self.starts = np.array(self.starts, np.int64)
        self.lengths = np.array(self.lengths, np.int64)
        self.shortest = int(self.lengths.min(initial=window))


def _bounds(text: np.ndarray, order: np.ndarray, test: np.ndarray, starts: np.ndarray, size: int, upper: bool) -> np.ndarray:
    """For each test suffix, the first place in ``order`` not below (or above) its first ``size`` words."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order), np.int64)
    padded = np.concatenate((text, np.zeros(size, np.int64)))
    wanted = test[starts[:, None] + np.arange(size)]
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        found = padded[order[middle][:, None] + np.arange(size)]
        differs = found != wanted
        at = differs.argmax(1)
        rows = np.arange(len(starts))
        below = np.where(differs.any(1), found[rows, at] < wanted[rows, at], upper)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def occurrences(tokens: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Where benchmark windows occur in numbered text: (place in the text, window number)."""
    # Runs of known words that are long enough, each followed by a 0.
    edges = np.flatnonzero(np.diff(np.concatenate(([0], tokens > 0, [0]))))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= benchmark.shortest]
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.concatenate([np.arange(a, b + 1) for a, b in runs])
    text = np.append(tokens, 0)[places]
    order = suffix_array(text)
    at, which = [], []
    for size in np.unique(benchmark.lengths):
        windows = np.flatnonzero(benchmark.lengths == size)
        starts = benchmark.starts[windows]
        first = _bounds(text, order, benchmark.tokens, starts, int(size), False)
        last = _bounds(text, order, benchmark.tokens, starts, int(size), True)
        counts = last - first
        which.append(np.repeat(windows, counts))
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at.append(places[order[np.repeat(first, counts) + inside]])
    return np.concatenate(at), np.concatenate(which)


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """The batch's ids and texts, cut so that a shard holds a bounded amount of text."""
    ids, texts, chars = [], [], 0
    for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        text = text.as_py()
        ids.append(row)
        texts.append(text)
        chars += len(text or "")
        if chars >= _SHARD_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def _scan(benchmark: Benchmark):
    owner = np.array(benchmark.owner, np.int64)
    number = benchmark.vocabulary.get
    names = ["null" if x is None else str(x) for x in benchmark.items]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _shards(batch):
                numbered = [np.array([number(w, 0) for w in words_of(t)] + [0], np.int64) for t in texts]
                ends = np.cumsum([len(x) for x in numbered])
                at, which = occurrences(np.concatenate(numbered), benchmark)
                document = np.searchsorted(ends, at, side="right")
                by_document = np.argsort(document, kind="stable")
                at, which, document = at[by_document], which[by_document], document[by_document]
                cuts = np.searchsorted(document, np.arange(len(ids) + 1))
                rows = []
                for k, words in enumerate(numbered):
                    here = slice(cuts[k], cuts[k + 1])
                    begin = at[here] - (ends[k] - len(words))
                    end = begin + benchmark.lengths[which[here]]
                    # Joined stretches of words inside any occurrence.
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, end, -1)
                    covered = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change)[:-1] > 0, [0]))))
                    rows.append(
                        {
                            "doc_id": ids[k],
                            "n_words": len(words) - 1,
                            "items": sorted({names[i] for i in owner[which[here]]}),
                            "matches": [{"start": int(a), "end": int(b)} for a, b in covered.reshape(-1, 2)],
                        }
                    )
                schema = pa.schema(
                    [
                        ("doc_id", batch.schema.field(0).type),
                        ("n_words", pa.int64()),
                        ("items", pa.list_(pa.string())),
                        ("matches", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ]
                )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return scan


def _benchmark_blocks(items: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, so that what each task gets is bounded."""
    block, size = [], 0
    for item, text in items.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        block.append((item, words))
        size += len(words)
        if size >= _BLOCK_WORDS:
            yield Benchmark(block, window)
            block, size = [], 0
    yield Benchmark(block, window)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its number of words, the items found in it, and the matching stretches.

    A match is an occurrence of ``window`` consecutive words of an item, or of all words of
    a shorter one; matches that touch or overlap are joined. ``matches`` holds word places.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, items array<string>, matches array<struct<start: long, end: long>>"
    parts = [rows.mapInArrow(_scan(block), schema) for block in _benchmark_blocks(items, window)]
    if len(parts) == 1:
        return parts[0]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"),
    )


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: counted words, words inside matches, and a digest of the items found."""
    # Stretches found by different benchmark blocks can overlap: count from the furthest end so far.
    n_hit = F.expr(
        "aggregate(matches, struct(0L AS n, 0L AS till), (a, m) -> "
        "struct(a.n + greatest(0L, m.end - greatest(a.till, m.start)) AS n, greatest(a.till, m.end) AS till), a -> a.n)"
    )
    return benchmark_matches(docs, items, window).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, with all their columns.

    Ids may be null or repeat: every row stays or goes for its own text.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = benchmark_matches(keyed, items, window).filter(F.size("items") > 0).select(F.col("doc_id").alias("_key"))
    rows = docs.select(F.struct("*").alias("_row"), row_key().alias("_key"))
    return rows.join(found, "_key", "left_anti").select("_row.*")
