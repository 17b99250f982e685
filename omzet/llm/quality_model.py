"""Text quality classifier: histogram gradient-boosted trees over document statistics.

The statistics of every text are worked out once and written to the shared folder; the
model is trained on labelled rows and applied to all of them. Trees are kept as flat
arrays, so a batch of documents walks down each tree in a few numpy steps.

A null or empty text has all statistics at 0 and is scored like any other. Rows without a
label, or with a null one, are not learned from; repeated rows are scored each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.session import job_folder

STATISTICS = (
    "log_words mean_word_chars longest_word distinct_words repeated_neighbours symbols exclamations "
    "upper_case title_case digits commas full_stops lines distinct_lines ended_lines commonest_word"
).split()
_SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's shape, by word, in the order of ``STATISTICS``."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, counts = len(words), Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        float(np.log(n)),
        sum(map(len, words)) / n,
        float(max(map(len, counts))),
        len(counts) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        (len(text) - len(text.translate(_SYMBOLS))) / n,
        text.count("!") / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.istitle, words)) / n,
        sum(map(str.isdigit, words)) / n,
        text.count(",") / n,
        text.count(".") / n,
        len(lines) / n,
        len(set(lines)) / len(lines),
        sum(x.rstrip().endswith((".", "!", "?")) for x in lines) / len(lines),
        counts.most_common(1)[0][1] / n,
    ]


class Trees(NamedTuple):
    """A forest as flat arrays: leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of ``x``."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, shrink: float = 1.0
) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned features."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1) if len(x) else x.astype(int)
    prior = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    nodes, roots, margin = [[0, 0.0, 0, 0, prior]], [0], np.full(len(y), prior)
    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append(None)
        waiting = [(roots[-1], np.arange(len(y)), 0)]
        while waiting:
            at, rows, level = waiting.pop()
            g, h = slope[rows].sum(), curve[rows].sum()
            value = rate * g / (h + shrink)
            best = (1e-6, 0, 0)
            for f in range(x.shape[1] if level < depth else 0):
                gl = np.cumsum(np.bincount(binned[rows, f], slope[rows], bins))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], curve[rows], bins))[:-1]
                gain = gl**2 / (hl + shrink) + (g - gl) ** 2 / (h - hl + shrink) - g**2 / (h + shrink)
                gain[(hl < 1) | (h - hl < 1)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0] and k < len(cuts[f]):
                    best = (gain[k], f, k)
            if best[0] <= 1e-6:
                nodes[at] = [0, 0.0, at, at, value]
                margin[rows] += value
                continue
            _, f, k = best
            nodes[at] = [f, cuts[f][k], len(nodes), len(nodes) + 1, 0.0]
            nodes += [None, None]
            low = binned[rows, f] <= k
            waiting += [(nodes[at][2], rows[low], level + 1), (nodes[at][3], rows[~low], level + 1)]
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(feature, threshold, left, right, value, np.array(roots), depth)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 50_000, good_from: float = 0.7) -> DataFrame:
    """Score every document of ``docs``: (doc_id, held_out, score, predicted).

    ``labels`` (doc_id, quality) marks good texts with 1. The trees are fitted to at most
    ``most_rows`` labelled documents outside the held-out quarter, picked by hash of their
    id; ids and labels are not inputs of the score.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, statistics array<double>"
    folder = job_folder(spark, "text-statistics")
    rows.mapInArrow(_describe, schema).write.parquet(folder)
    described = spark.read.parquet(folder)
    sample = (
        described.filter(~held_out())
        .join(labels.select("doc_id", "quality").filter("quality IS NOT NULL"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
        .select("statistics", "quality")
        .toPandas()
    )
    x = np.array(sample["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    model = fit_trees(x, sample["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(numbers))], ["doc_id", "score"])

    return described.mapInArrow(score, schema.replace("statistics array<double>", "score double")).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= good_from, 1).otherwise(0).alias("predicted")
    )
