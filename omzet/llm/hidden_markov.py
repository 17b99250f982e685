"""Hidden Markov language model over whole texts.

Hidden states follow each other and emit words. States and emissions are trained by
Baum-Welch: each pass sums the expected count of every word in every state over all training
texts. Texts are held in groups, each with a list of its words. The lists are cut into slices by
a checksum of the word, and travel between two places in every pass: by group, where the texts
are, and by slice, where the counts of all groups are added up. A row holds a whole slice of one
group's list as arrays, so that no word costs a row. The lists grow with the corpus.

The likelihood of a text is exact, from a scaled forward recursion; long texts are cut into
stretches whose transfer matrices are worked out side by side and then chained.

A word that was never learned has the same probability in every state, so with a single state
the model is the single-word model with one added to each count.

A-Z are lower-cased; tokens are runs without ASCII white space, then one end token. Null and
empty texts are the end token alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.session import job_folder

STATES = 4
ROUNDS = 4
_STRETCH = 64
#: Steps after which products of probabilities are scaled, well before they leave the range of a float.
_SCALED = 8
_TOKENS_AT_ONCE = 400_000
_TEXTS_AT_ONCE = 250
_GROUP_TOKENS = 4_000_000
#: Slices of the word lists: this many, and one more for every so many characters of text.
_SLICES, _SLICE_CHARS = 256, 1 << 28
_END = b"\n"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GROUPED = "part long, held_out boolean, ids array<long>, sizes array<long>, tokens binary, slice long, places binary, words binary, n binary"
#: Odd numbers that spread a checksum over the states.
_ODD = np.random.default_rng(3).integers(1, 2**63, STATES, dtype=np.uint64) | np.uint64(1)
_LISTS = "part long, slice long, places binary, numbers binary, n binary, counts binary, totals array<double>"


def _tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, their tokens as places among them, and their number by text."""
    split = [[*(t or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), _END] for t in texts.to_pylist()]
    tokens = list(chain.from_iterable(split))
    place = {word: i for i, word in enumerate(dict.fromkeys(tokens))}
    return list(place), np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens)), np.array([len(t) for t in split])


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of the documents, by checksum of their id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _group(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts in groups of a bounded number of tokens.

    A group has a row for each portion of its texts, with their tokens as places in the group's
    word list, and a row for each slice of that list, with the counts in the texts to learn from.
    """
    blob, longs = pa.binary(), pa.list_(pa.int64())
    types = [pa.int64(), pa.bool_(), longs, longs, blob, pa.int64(), blob, blob, blob]
    schema = pa.schema(list(zip((field.split()[0] for field in _GROUPED.split(", ")), types)))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places, texts, size = TaskContext.get().partitionId() << 32, defaultdict(), {False: [], True: []}, 0
        places.default_factory = places.__len__

        def rows() -> Iterator[dict]:
            n = np.zeros(len(places), np.int64)
            for unseen, found in texts.items():
                for portion in _portions(found):
                    ids, tokens = zip(*portion)
                    joined = np.concatenate(tokens)
                    if not unseen:
                        n += np.bincount(joined, minlength=len(n))
                    packed = pa.compress(joined.tobytes(), "zstd", asbytes=True)
                    yield {"part": part, "held_out": unseen, "ids": ids, "sizes": [len(t) for t in tokens], "tokens": packed}
            words = list(places)
            dealt = np.fromiter(map(crc32, words), np.int64, len(words)) % slices
            order = np.argsort(dealt, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(dealt[order])) + 1):
                listed = b" ".join([words[i] for i in at])
                yield {"part": part, "slice": int(dealt[at[0]]), "places": at.astype(np.uint32).tobytes(), "words": listed, "n": n[at].tobytes()}

        # A few texts at a time, so that their words stay in the processor's cache.
        for batch in (whole.slice(i, _TEXTS_AT_ONCE) for whole in batches for i in range(0, len(whole), _TEXTS_AT_ONCE)):
            words, tokens, sizes = _tokens(batch.column(2))
            place = np.array([places[word] for word in words], np.uint32)
            found = np.split(place[tokens], np.cumsum(sizes)[:-1])
            for doc_id, out, text in zip(*(c.to_pylist() for c in batch.columns[:2]), found):
                texts[out].append((doc_id, text))
            size += len(tokens)
            if size >= _GROUP_TOKENS:
                yield pa.RecordBatch.from_pylist(list(rows()), schema)
                part, size = part + 1, 0
                for held in (places, *texts.values()):
                    held.clear()
        if size:
            yield pa.RecordBatch.from_pylist(list(rows()), schema)

    return group


def _portions(texts: list[tuple]) -> Iterator[list[tuple]]:
    """Texts (id, tokens), a bounded number of tokens at a time."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text[1]) > _TOKENS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text[1])
    if held:
        yield held


class Model:
    """Start, transition and emission probabilities; emission has a row for each word."""

    def __init__(self, start: np.ndarray, step: np.ndarray, emit: np.ndarray):
        self.start, self.step, self.emit = start, step, emit

    def forward(self, texts: list[np.ndarray]):
        """Natural log likelihood of each text, with what a backward pass needs.

        Texts are cut into stretches, the longest first, so that the stretches with a t-th token
        are the first ones for every t. All arrays have the states before the stretches.
        """
        k, sizes = len(self.start), np.array([len(t) for t in texts])
        counts = -(-sizes // _STRETCH)
        first = np.cumsum(counts) - counts
        number = np.arange(counts.sum()) - np.repeat(first, counts)
        lengths = np.minimum(np.repeat(sizes, counts) - number * _STRETCH, _STRETCH)
        begins = np.repeat(np.cumsum(sizes) - sizes, counts) + number * _STRETCH
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        live = [int(n) for n in np.searchsorted(-lengths[order], -np.arange(_STRETCH), "left")]
        tokens = np.concatenate(texts)[np.concatenate([begins[order[:n]] + t for t, n in enumerate(live)])]
        emitted = np.ascontiguousarray(self.emit[tokens].T)
        ends = np.cumsum(live)
        steps = [(n, slice(end - n, end)) for n, end in zip(live, ends) if n]

        kind = self.emit.dtype
        matrix, scale = np.repeat(np.eye(k, dtype=kind)[:, :, None], len(order), 2), np.zeros(len(order))
        for t, (n, at) in enumerate(steps):
            matrix[:, :, :n] = (self.step.T @ matrix[:, :, :n]) * emitted[:, at]
            if t % _SCALED == _SCALED - 1 or t == len(steps) - 1:
                size = matrix[:, :, :n].max((0, 1))
                matrix[:, :, :n] /= size
                scale[:n] += np.log(size)

        before = np.zeros((k, len(order)), kind)
        state, total = np.repeat(self.start[:, None], len(texts), 1), np.zeros(len(texts))
        for i in range(counts.max(initial=0)):
            rows = np.flatnonzero(counts > i)
            at = rank[first[rows] + i]
            before[:, at] = state[:, rows]
            new = (state[:, None, rows] * matrix[:, :, at]).sum(0)
            size = new.sum(0)
            state[:, rows], total[rows] = new / size, total[rows] + np.log(size) + scale[at]
        return total, counts, first, rank, steps, tokens, emitted, matrix, before

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions of the texts."""
        _, counts, first, rank, steps, tokens, emitted, matrix, before = self.forward(texts)
        k = len(self.start)
        beta, state = np.ones_like(before), np.ones((k, len(texts)), before.dtype)
        for i in range(counts.max(initial=0) - 1, -1, -1):
            rows = np.flatnonzero(counts > i)
            at = rank[first[rows] + i]
            beta[:, at] = state[:, rows]
            new = (matrix[:, :, at] * state[None, :, rows]).sum(1)
            state[:, rows] = new / new.max(0)
        alpha, reached = before.copy(), np.empty_like(emitted)
        came = np.empty_like(emitted)
        for n, at in steps:
            came[:, at] = alpha[:, :n]
            reached[:, at] = self.step.T @ alpha[:, :n]
            new = reached[:, at] * emitted[:, at]
            alpha[:, :n] = new / new.sum(0)
        moves = np.zeros((k, k))
        for n, at in reversed(steps):
            ahead = emitted[:, at] * beta[:, :n]
            back = self.step @ ahead
            ahead /= (came[:, at] * back).sum(0)
            moves += came[:, at] @ ahead.T
            reached[:, at] *= ahead
            beta[:, :n] = back / back.max(0)
        at = rank[first]
        starts = before[:, at] * beta[:, at]
        words = np.stack([np.bincount(tokens, here, len(self.emit)) for here in reached], 1)
        return (starts / starts.sum(0)).sum(1), self.step * moves, words


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove each write's shuffle files as it ends, so that the passes don't add up on disk."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_arrays(column, kind)])


def _texts(table: pa.Table) -> Iterator[list[np.ndarray]]:
    """The texts of a group, a portion at a time."""
    for tokens, sizes in zip(table.column("tokens"), table.column("sizes").to_pylist()):
        joined = np.frombuffer(pa.decompress(tokens.as_buffer(), 4 * sum(sizes), "zstd"), np.uint32)
        yield np.split(joined, np.cumsum(sizes)[:-1])


def _lists(rows: pa.Table, n: list[np.ndarray], numbers: list[np.ndarray], counts: list[np.ndarray], totals: np.ndarray) -> pa.Table:
    """Slices of word lists with new counts; the first row carries the totals."""
    blobs = {k: pa.array([x.tobytes() for x in v], pa.binary()) for k, v in (("numbers", numbers), ("n", n), ("counts", counts))}
    carried = pa.array([totals.ravel().tolist(), *[None] * (len(rows) - 1)], pa.list_(pa.float64()))
    return pa.table({"part": rows["part"], "slice": rows["slice"], "places": rows["places"], **blobs, "totals": carried})


def _number(rows: pa.Table) -> pa.Table:
    """Number the words of a slice alike in all groups, and count them over all groups.

    The totals are the learned words, their tokens, and the tokens by state. The states start
    with shares that differ from word to word.
    """
    known = defaultdict()
    known.default_factory = known.__len__
    numbers = [np.array([known[w] for w in words.as_py().split(b" ")], np.uint32) for words in rows["words"]]
    n = np.zeros(len(known), np.int64)
    for at, here in zip(numbers, _arrays(rows["n"], np.int64)):
        n[at] += here
    codes = np.fromiter(map(crc32, known), np.uint64, len(known))
    shares = 0.5 + (codes[:, None] * _ODD >> np.uint64(40)) / 2**24
    counts = (n[:, None] * shares / shares.sum(1, keepdims=True)).astype(np.float32)
    totals = np.array([np.count_nonzero(n), n.sum(), *counts.sum(0, float)])
    return _lists(rows, [n[at] for at in numbers], numbers, [counts[at] for at in numbers], totals)


def _add_up(rows: pa.Table) -> pa.Table:
    """Replace each group's counts of the words of a slice by their sums over all groups."""
    numbers = _arrays(rows["numbers"], np.uint32)
    sums = np.zeros((1 + max(int(at.max()) for at in numbers), STATES))
    for at, here in zip(numbers, _arrays(rows["counts"], np.float32)):
        sums[at] += here.reshape(-1, STATES)
    totals = np.sum([x for x in rows["totals"].to_pylist() if x] or [[0.0] * STATES * (STATES + 1)], 0)
    return _lists(rows, _arrays(rows["n"], np.int64), numbers, [sums[at].astype(np.float32) for at in numbers], totals)


def _count(model: Model, texts: pa.Table, words: pa.Table) -> pa.Table:
    """Expected counts of one group's words; the totals are the starts, then the transitions."""
    start, step, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emit)
    # Only a word's ratios between the states matter here, and single precision does for those.
    ratios = model.emit / model.emit.max(1, keepdims=True)
    single = Model(*(x.astype(np.float32) for x in (model.start, model.step, ratios)))
    for portion in _texts(texts):
        for total, part in zip((start, step, emitted), single.expected(portion)):
            total += part
    counts = [emitted[at].astype(np.float32) for at in _arrays(words["places"], np.uint32)]
    return _lists(words, _arrays(words["n"], np.int64), _arrays(words["numbers"], np.uint32), counts, np.vstack([start, step]))


class _Learned:
    """What a pass has learned: starts, transitions, and the word lists of all groups.

    A list has the corpus-wide count ``n`` of each of its words, and the expected ones by state.
    """

    def __init__(self, start: np.ndarray, step: np.ndarray, in_state: np.ndarray, lists: DataFrame, n_tokens: int, n_words: int):
        self.start, self.step, self.lists, self.n_tokens, self.n_words = start, step, lists, n_tokens, n_words
        self.share = np.divide(n_tokens, in_state, out=np.zeros(STATES), where=in_state > 0)

    def over(self, texts: DataFrame, work: Callable[[Model, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``work`` on every group, given its model, its texts and its word list."""
        start, step, share, size = self.start, self.step, self.share, self.n_tokens + self.n_words + 1

        def run(texts: pa.Table, words: pa.Table) -> pa.Table:
            counts = _by_place(words, _joined(words["counts"], np.float32).reshape(-1, STATES))
            return work(Model(start, step, (counts * share + 1) / size), texts, words)

        return texts.groupBy("part").cogroup(self.lists.groupBy("part")).applyInArrow(run, schema)


def _by_place(words: pa.Table, values: np.ndarray) -> np.ndarray:
    ordered = np.empty_like(values)
    ordered[_joined(words["places"], np.uint32)] = values
    return ordered


def _written(lists: DataFrame, path: str, size: int) -> tuple[DataFrame, np.ndarray]:
    """The lists as written to the shared folder, and the sum of their totals."""
    lists.write.mode("overwrite").option("compression", "zstd").parquet(path)
    lists, totals = lists.sparkSession.read.schema(_LISTS).parquet(path), np.zeros(size)
    for at, total in lists.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect():
        totals[at] = total
    return lists.drop("totals"), totals


def train(texts: DataFrame, words: DataFrame, rounds: int = ROUNDS) -> _Learned:
    """Baum-Welch over grouped texts and the slices of their word lists."""
    folder = job_folder(texts.sparkSession, "word-states")
    lists, (n_words, n_tokens, *in_state) = _written(words.groupBy("slice").applyInArrow(_number, _LISTS), f"{folder}/0", 2 + STATES)
    step = np.eye(STATES) * 0.9 + 0.1 / STATES
    sizes = int(n_tokens), int(n_words)
    learned = _Learned(np.full(STATES, 1 / STATES), step / step.sum(1, keepdims=True), np.array(in_state), lists, *sizes)
    for i in range(1, rounds + 1):
        # Each pass reads what the last one wrote, and takes the place of the one before.
        counted = learned.over(texts.filter("NOT held_out"), _count, _LISTS)
        lists, total = _written(counted.groupBy("slice").applyInArrow(_add_up, _LISTS), f"{folder}/{i % 2}", STATES * (STATES + 1))
        total = total.reshape(-1, STATES)
        start, step = total[0] + 1, total[1:] + 1
        # Every token is reached by one transition.
        learned = _Learned(start / start.sum(), step / step.sum(1, keepdims=True), total[1:].sum(0), lists, *sizes)
    return learned


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 likelihood of every document under the model and under single-word counts.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). Everything is
    learned from all documents outside the held-out seventh.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "language-model")
    slices = _SLICES + (docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // _SLICE_CHARS
    grouped = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(_group(slices), _GROUPED)
    grouped.write.option("compression", "zstd").parquet(folder)
    # Read once for each side, as a table can't be grouped together with itself.
    texts, words = (spark.read.schema(_GROUPED).parquet(folder) for _ in range(2))
    texts = texts.filter("slice IS NULL").select("part", "held_out", "ids", "sizes", "tokens")
    words = words.filter("slice IS NOT NULL").select("part", "slice", "places", "words", "n")
    with _shuffles_removed(spark):
        learned = train(texts, words)
    n, v = learned.n_tokens, learned.n_words

    def score(model: Model, texts: pa.Table, words: pa.Table) -> pa.Table:
        counts = _by_place(words, _joined(words["n"], np.int64))
        base, found = np.log10((counts + 1) / (n + v + 1)), []
        for ids, unseen, portion in zip(texts["ids"].to_pylist(), texts["held_out"].to_pylist(), _texts(texts)):
            likelihood = model.forward(portion)[0] / np.log(10)
            found += [(i, unseen, len(t), np.count_nonzero(counts[t]), n, base[t].sum(), x) for i, t, x in zip(ids, portion, likelihood)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return learned.over(texts, score, schema)
