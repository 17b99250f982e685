"""Similarity join of documents by the Jaccard index of their five-word shingles.

Candidates come from a chosen-path join: every text is reduced to a fixed number of minimum
hashes; a tree node splits its documents by the hashes at a few places drawn from the node's
path, and documents that reach the same node of the last level are compared. One tree finds a
pair with a known chance, so trees are repeated until the target recall is reached.

A document's nodes follow from its own hashes, so the trees need one shuffle of ids. In a node
with many documents, those close to one already seen need no comparison of their own: whatever
is like them is nearly as much like that one.

Candidates that hang together form groups, within which the exact index of every pair is
worked out from the whole shingle sets. Large groups are compared block against block. Links
are counted, not written out, and documents with equal sets are compared once.

Words are lower-cased runs without white space. A text of one to four words has one shingle;
null and empty texts have none and link to nothing. Document ids must be unique integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omzet.llm.components import connected_components
from omzet.session import job_folder

SHINGLE_WORDS = 5
_HASHES = 64
_SMALL = 200
_DEPTH = 3
_BLOCK = 256
_MARGIN = 0.2
_SLACK = 0.2
_ODD = np.random.default_rng(7).integers(1, 2**63, 2 * _HASHES, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles. ``known`` caches hashes of words."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(known) > 1_000_000:
        known.clear()
    codes = []
    for w in words:
        code = known.get(w)
        if code is None:
            code = known[w] = _word_code(w)
        codes.append(code)
    codes = np.array(codes, np.uint64)
    n = min(SHINGLE_WORDS, len(codes))
    total = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        total = _mix(total * _ODD[1] + codes[k : len(codes) - n + 1 + k])
    return np.unique(total)


def _word_code(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key of the set, minimum hashes as 64 unsigned shorts, 16 more bits of each).

    The first bits tell how alike two texts are. A tree needs all 32: with fewer, unrelated texts
    would meet in its nodes, the more often the larger the corpus.
    """
    known: dict[str, int] = {}
    for batch in batches:
        ids, keys, least, more = [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingles(text.as_py(), known)
            if doc is None or not len(found):
                continue
            minima = np.full(_HASHES, 2**64 - 1, np.uint64)
            for part in np.array_split(found, 1 + len(found) // 20_000):
                minima = np.minimum(minima, _mix(part[:, None] * _ODD[:_HASHES] + _ODD[_HASHES:]).min(0))
            ids.append(doc)
            keys.append(f"{len(found):x}-{_word_code(found.tobytes().hex()):x}")
            bits = _mix(minima)
            least.append((bits >> np.uint64(48)).astype(np.uint16).tobytes())
            more.append((bits >> np.uint64(32)).astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.string()), pa.array(least, pa.binary()), pa.array(more, pa.binary())],
            ["doc_id", "set", "sketch", "more"],
        )


def _shorts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _HASHES)


def trees_for(recall: float, threshold: float) -> int:
    """How many trees find a pair at the threshold with the given chance, down to the last level."""
    missed = 0.0
    for _ in range(_DEPTH):
        missed = math.exp(missed - 1)  # a pair shares one child on average at the threshold
    return math.ceil(math.log(1 - recall) / math.log(missed))


def _paths(threshold: float, recall: float):
    """The nodes of the last level that each document of (doc_id, sketch, more) reaches: (node, doc_id)."""
    chosen = np.uint64(int(2**64 / (threshold * _HASHES)))
    places = np.arange(1, _HASHES + 1, dtype=np.uint64) * _ODD[2]
    roots = np.arange(1, trees_for(recall, threshold) + 1, dtype=np.uint64)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = _shorts(batch.column(1)).astype(np.uint64) << np.uint64(16) | _shorts(batch.column(2))
            for docs in np.array_split(np.arange(len(least)), 1 + len(least) // 1000):
                doc, nodes = np.repeat(docs, len(roots)), np.tile(roots, len(docs))
                for _ in range(_DEPTH):
                    row, place = np.nonzero(_mix(_mix(nodes[:, None] + places)) < chosen)
                    doc = doc[row]
                    nodes = _mix(_mix(nodes[row] * _ODD[3] + places[place]) + least[doc, place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), batch.column(0).take(pa.array(doc))], ["node", "doc_id"]
                )

    return paths


def _connected(sketches: np.ndarray, least: float) -> np.ndarray:
    """For each sketch, the first one that it hangs on through overlaps of at least ``least``.

    The share of differing places is a distance. With many sketches, one within ``_SLACK`` of a
    sketch already compared is passed over, and links reach further by as much, so none is lost.
    """
    slack = _SLACK if len(sketches) > _SMALL else 0.0
    label, waiting = np.arange(len(sketches)), np.ones(len(sketches), bool)
    while label.any() and waiting.any():
        one = waiting.argmax()
        alike = (sketches == sketches[one]).mean(1)
        waiting[alike >= 1 - slack] = False
        joined = np.unique(label[alike >= least - slack])
        label[np.isin(label, joined)] = joined[0]
    return label


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by their first column, never parting rows that are equal in it."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if held and keys[-1] != last:
            start = int(np.searchsorted(keys, keys[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held, batch = [], batch.slice(start)
        held.append(batch)
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _candidates(least: float):
    """Links (a, b) that tie together the like documents of each node of (node, doc_id, sketch)."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            nodes, ids, sketches = group.column(0).to_numpy(), group.column(1).to_numpy(), _shorts(group.column(2))
            first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            label = np.concatenate([s + _connected(sketches[s:e], least) for s, e in zip(first, [*first[1:], len(ids)])])
            tied = ids != ids[label]
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label][tied])], ["a", "b"])

    return candidates


def _near(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) that tie together documents whose sketches are alike."""
    placed = sketches.select("doc_id", "sketch", "more").mapInArrow(_paths(threshold, recall), "node long, doc_id long")
    met = placed.withColumn("n", F.count("*").over(Window.partitionBy("node"))).filter("n > 1").drop("n")
    rows = met.join(sketches.select("doc_id", "sketch"), "doc_id").select("node", "doc_id", "sketch")
    # Sorted by id too: the smallest one comes first in all its nodes, so that most links are the same.
    rows = rows.repartition("node").sortWithinPartitions("node", "doc_id")
    return rows.mapInArrow(_candidates(threshold - _MARGIN), "a long, b long").distinct()


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal components of ``n`` rows into pairs of blocks, so that every pair of rows meets once."""
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (
        rows.select("component", "doc_id", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            (F.col("own") == F.col("other")).alias("within"),
            "doc_id",
            "shingles",
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "side")
    )


def _exact_overlap(data: list[bytes]) -> np.ndarray:
    sets = [np.frombuffer(d, np.uint64) for d in data]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1, 8192):
        part = slice(*np.searchsorted(column, [low, low + 8192]))
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    return common / (sizes[:, None] + sizes - common)


def _compare(threshold: float):
    """Links within each cell: per document their number, and the smallest id it hangs on."""

    def cell(rows: list[tuple]) -> Iterator[tuple]:
        ids, side = np.array([r[3] for r in rows]), np.array([r[1] for r in rows])
        linked = _exact_overlap([r[4] for r in rows]) >= threshold
        linked &= ids[:, None] != ids
        if not rows[0][2]:
            linked &= side[:, None] != side
        counts, label = linked.sum(1), ids.copy()
        while True:
            lower = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(1))
            if (lower == label).all():
                break
            label = lower
        return zip(ids[counts > 0], counts[counts > 0], label[counts > 0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in _and_end(batches):
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else [None]:
                if rows and (row is None or row[0] != rows[0][0]):
                    out += cell(rows) if len(rows) > 1 else ()
                    rows = []
                if row is not None:
                    rows.append(row)
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], ["a", "links", "b"])

    return compare


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    for batch in batches:
        found = [shingles(t.as_py(), known).tobytes() for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary()), batch.column(3)], ["component", "doc_id", "shingles", "n"])


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: (doc_id, class_id, n_links, representative).

    ``class_id`` is the smallest id among all documents it is linked to, directly or not;
    ``representative`` the smallest with the same shingle set; ``n_links`` the number of other
    shingle sets at or above the threshold.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "similar-documents")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(_sketches, "doc_id long, set string, sketch binary, more binary").write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    sketched.groupBy("set").agg(F.min(F.struct("doc_id", "sketch", "more")).alias("first")).select("set", "first.*").write.parquet(
        f"{folder}/distinct"
    )
    distinct = spark.read.parquet(f"{folder}/distinct")
    first = distinct.select("set", F.col("doc_id").alias("representative"))
    copies = sketched.select("doc_id", "set").join(first, "set").groupBy("doc_id").agg(F.min("representative").alias("representative"))

    groups = connected_components(_near(distinct, threshold, recall))
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    # Stored, so that Spark knows how few they are and need not shuffle all texts to find theirs.
    groups.join(sizes, "component").withColumnRenamed("node", "doc_id").write.parquet(f"{folder}/members")
    sets = (
        rows.join(spark.read.parquet(f"{folder}/members"), "doc_id")
        .select("component", "doc_id", "text", "n")
        .mapInArrow(_sets, "component long, doc_id long, shingles binary, n long")
    )
    _in_blocks(sets).mapInArrow(_compare(threshold), "a long, links long, b long").write.parquet(f"{folder}/links")
    exact = spark.read.parquet(f"{folder}/links")
    classes = connected_components(exact.filter("a > b").select("a", "b")).select(F.col("node").alias("representative"), "component")
    counts = exact.groupBy(F.col("a").alias("representative")).agg(F.sum("links").alias("links"))
    linked = classes.join(counts, "representative")
    return (
        docs.select("doc_id")
        .join(copies, "doc_id", "left")
        .join(linked, "representative", "left")
        .select(
            "doc_id",
            F.coalesce("component", "representative", "doc_id").alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("representative", "doc_id").alias("representative"),
        )
    )


def drop_similar(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Rows with a null id belong to no class and stay.
    """
    kept = similar_documents(docs, threshold, recall).filter("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.filter("doc_id IS NULL"))
