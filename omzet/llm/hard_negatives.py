"""Hard negatives for training embeddings: unlike rows that score nearly as high as like ones.

Each anchor is compared with all rows. The rows are dealt into blocks, and every block meets
every anchor once to find the anchor's positives and once to find the negatives near them.

Within a block the components lie in columns. They are added up in the order of the anchor's
largest components first, for all rows at once. After every few columns, the smallest and
largest values of the columns still to come bound every row's score, and the rows whose
bounds rule them out leave the scan. The scores of those that stay to the end are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omzet.llm.vectors import matrix, whole_number_vectors

SCALE = 256
LOWEST, HIGHEST = 80, 100  # a negative's score as percent of its positive's
_STEP = 8  # columns between two looks at the bounds
_BLOCK_ROWS = 1 << 17
_POSITIVES = "array<struct<positive_id: long, positive_score: long>>"
_SMALL_BLOCK_ROWS, _SMALL_BLOCKS = 1 << 13, 256


@dataclass(frozen=True)
class Block:
    """Rows in order of their ids, one row of ``columns`` for each component, and its range."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def scan(
        self, anchor: np.ndarray, rows: np.ndarray, stays: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay, given lower and upper bounds of all scores, and their exact scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([self.low * anchor, self.high * anchor], axis=0)[:, order]
        below, above = ends[:, ::-1].cumsum(axis=1)[:, ::-1]
        scores = np.zeros(len(rows))
        for at in range(0, len(order), _STEP):
            if not len(rows):
                break
            now = order[at : at + _STEP]
            scores += anchor[now] @ self.columns[np.ix_(now, rows)]
            to_come = (below[at + _STEP], above[at + _STEP]) if at + _STEP < len(order) else (0, 0)
            kept = stays(scores + to_come[0], scores + to_come[1])
            rows, scores = rows[kept], scores[kept]
        return rows, scores


def _at_least(scores: np.ndarray, count: int) -> float:
    """The score of the last of the ``count`` highest; anything counts where there are fewer."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else -np.inf


def _first(rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, equal ones by row."""
    return np.lexsort((rows, -scores))[:count]


def best_alike(block: Block, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The highest-scoring other rows with the anchor's label: (id, score)."""
    rows = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
    rows, scores = block.scan(anchor, rows, lambda low, high: high >= _at_least(low, count))
    return [(int(block.ids[rows[i]]), int(scores[i])) for i in _first(rows, scores, count)]


def best_unlike(
    block: Block, label: int, anchor: np.ndarray, positives: list[tuple[int, int]], count: int
) -> list[tuple[int, int, int, int]]:
    """For each positive the highest-scoring rows of other labels in its window of scores."""
    limits = [score for _, score in positives if score >= 0]  # the window of a negative score is empty
    if not limits:
        return []
    least, most = min(limits) * LOWEST / HIGHEST, max(limits)

    def stays(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        # Rows under every positive count in all windows, so that lower ones aren't needed.
        needed = _at_least(low[high <= min(limits)], count)
        return (low <= most) & (high >= max(least, needed))

    rows, scores = block.scan(anchor, np.flatnonzero(block.labels != label), stays)
    found = []
    for positive, limit in positives:
        inside = np.flatnonzero((LOWEST * limit <= HIGHEST * scores) & (scores <= limit))
        for i in _first(rows[inside], scores[inside], count):
            found.append((positive, limit, int(block.ids[rows[inside[i]]]), int(scores[inside[i]])))
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The batches cut where the block or the kind of row changes."""
    for batch in batches:
        kinds = batch["block"].to_numpy() * 2 + batch["is_anchor"].to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(kinds)) + 1, [len(kinds)]])
        for start, end in zip(starts[:-1], starts[1:]):
            if end > start:
                yield int(kinds[start]) // 2, bool(kinds[start] % 2), batch.slice(start, end - start)


def _block(parts: list[pa.RecordBatch], width: int) -> Block:
    ids = np.concatenate([p["vec_id"].to_numpy() for p in parts])
    labels = np.concatenate([p["label"].to_numpy() for p in parts])
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # one row for each id
    columns = np.concatenate([matrix(p["embedding"], width) for p in parts])[first].T.astype(float, order="C")
    return Block(ids[first], labels[first], columns, columns.min(axis=1), columns.max(axis=1))


def _meet(width: int, count: int, positives_known: bool):
    """Let each block's rows, which come first, meet the anchors that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for number, is_anchor, rows in _runs(batches):
            if number != current:
                current, parts, block = number, [], None
            if not is_anchor:
                parts.append(rows)
                continue
            if not parts:
                continue
            block = block or _block(parts, width)
            found = []
            vectors = matrix(rows["embedding"], width).astype(float)
            for anchor, label, vector, known in zip(
                rows["vec_id"].to_pylist(), rows["label"].to_pylist(), vectors, rows["positives"].to_pylist()
            ):
                if positives_known:
                    pairs = [(p["positive_id"], p["positive_score"]) for p in known]
                    found += [(anchor, *f) for f in best_unlike(block, label, vector, pairs, count)]
                else:
                    found += [(anchor, *f) for f in best_alike(block, anchor, label, vector, count)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            names = names if positives_known else names[:3]
            columns = list(zip(*found)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor and positive, the negatives that score nearly as high.

    ``vectors`` has vec_id, embedding and label; its anchors are the rows whose id is divisible
    by ``every``. An anchor's positives are the other rows of its label with the highest inner
    products, and a positive's negatives are the rows of other labels that score from 80 to 100
    percent of it, the highest first and equal ones by id. Rows with a null id, label or vector, or
    with a component that is null or not finite, take no part, nor do vectors of another length
    than the longest. Of rows that share an id, the one with the smallest label and vector
    counts. An empty table gives no rows.
    """
    whole = whole_number_vectors(vectors.select("vec_id", "embedding", "label"), SCALE)
    whole = whole.filter("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    )
    total, width = whole.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 0
    whole = whole.filter(F.size("embedding") == width)
    blocks = max(-(-total // _BLOCK_ROWS), min(-(-total // _SMALL_BLOCK_ROWS), _SMALL_BLOCKS), 1)
    none = F.lit(None).cast(_POSITIVES)
    rows = whole.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_anchor"), "*", none.alias("positives")
    )
    anchors = (
        whole.filter(F.col("vec_id") % every == 0)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.label", "row.embedding")
    )

    def met(anchors: DataFrame, count: int, positives_known: bool, schema: str) -> DataFrame:
        everywhere = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
        sent = anchors.select(everywhere, F.lit(True).alias("is_anchor"), "vec_id", "label", "embedding", "positives")
        return (
            rows.unionByName(sent)
            .repartition(blocks, "block")
            .sortWithinPartitions("block", "is_anchor", "vec_id", "label", "embedding")
            .mapInArrow(_meet(width, count, positives_known), schema)
        )

    schema = "anchor_id long, positive_id long, positive_score long"
    order = F.struct((-F.col("positive_score")).alias("down"), "positive_id", "positive_score")
    alike = (
        met(anchors.withColumn("positives", none), positives, False, schema)
        .groupBy("anchor_id")
        .agg(F.slice(F.sort_array(F.collect_list(order)), 1, positives).alias("found"))
        .select(
            F.col("anchor_id").alias("vec_id"),
            F.transform("found", lambda p: F.struct(p.positive_id, p.positive_score)).cast(_POSITIVES).alias("positives"),
        )
    )
    unlike = met(anchors.join(alike, "vec_id"), negatives, True, schema + ", negative_id long, negative_score long")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        unlike.withColumn("rank", F.row_number().over(place))
        .filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
