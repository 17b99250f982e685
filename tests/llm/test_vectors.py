"""Vector codes and hard negatives against full searches, on invented vectors."""

import hashlib

import numpy as np
import pytest

from omzet.llm.hard_negatives import hard_negatives
from omzet.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def invented_rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random.normal(size=16) * 0.4).tolist(), i // 12 % 4, "extra") for i in range(700)]
    rows += [(700 + i, rows[3][1], 1 + i % 2, "equal vectors") for i in range(60)]
    rows += [(900, None, 1, None), (901, [1.0] * 15 + [None], 1, None), (902, [1.0] * 15 + [float("nan")], 2, None)]
    rows += [(903, [float("inf")] + [0.0] * 15, 1, None), (1000, rows[5][1], None, None), (1001, [0.0] * 16, None, None)]
    return rows


def complete(rows, scale):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * scale).astype(int)
    return kept, vectors


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(invented_rows(), SCHEMA).repartition(5)


def full_search_codes(rows):
    kept, vectors = complete(rows, 1024)
    parts = vectors.reshape(len(kept), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for step in range(5):
        squares = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = squares.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]) if step < 4 else ():
            if (nearest[:, p] == e).any():
                members = parts[nearest[:, p] == e, p]
                books[p, e] = members.sum(axis=0) // len(members)
    errors, by_label = squares.min(axis=2).sum(axis=1), {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return {
        row[0]: (bytes(code.tolist()).hex(), int(error), by_label[row[2]], digest)
        for row, code, error in zip(kept, nearest, errors)
    }


@pytest.mark.parametrize("count", [766, 100, 1])
def test_codes_equal_a_full_search(spark, count):
    chosen = invented_rows()[:count]
    found = compress_vectors(spark.createDataFrame(chosen, SCHEMA).repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == full_search_codes(chosen)


def test_repeated_vectors_keep_their_rows(spark):
    row = (1, [0.5] * 8, None, None)
    found = compress_vectors(spark.createDataFrame([row, row, (2, [0.25] * 8, 3, None)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (1, 0), (2, 0)]


def test_hard_negatives_equal_a_full_search(rows):
    kept, vectors = complete([r for r in invented_rows() if r[2] is not None], 256)
    ids, labels = np.array([r[0] for r in kept]), np.array([r[2] for r in kept])
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:3]:
            near = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            expected |= {(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(near[:4])}
    found = hard_negatives(rows, every=50, positives=3, negatives=4).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected


def test_repeated_ids_count_once(rows):
    again = rows.union(rows.filter("vec_id % 3 = 0"))
    assert sorted(hard_negatives(again).collect()) == sorted(hard_negatives(rows).collect())


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert compress_vectors(empty).collect() == hard_negatives(empty).collect() == []
