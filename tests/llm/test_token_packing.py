"""Token ids of whole tables, and sequences under several limits, against the tokenizer itself."""

import os
import tracemalloc
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from omzet.llm import packing
from omzet.llm.example_packing import Limits, pack_examples, pack_for_training
from omzet.llm.token_ids import text_encoder

# Deliberately odd text: broken words, rare white space, combining marks and special tokens.
SCRAPS = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "'S", "'", "1", "23", ".", "!'", " ", " ", "\xa0", "　", "\x85"]
SCRAPS += ["\x1c", "\x00", "😀", "é", "<|endoftext|>", "<|startoftext|>", "Σ", "ΑΣ", "_", "ǅ", "²", "‍", "word", "İ"]


def odd_texts(count):
    random = Random(4)
    return [None, "", " ", *("".join(random.choices(SCRAPS, k=random.randint(1, 14))) for _ in range(count))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer(name):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], name), odd_texts(20_000)
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = text_encoder(path)(pa.array(texts, pa.string()))
    assert all(ids.tolist() == e.ids for ids, e in zip(found, expected, strict=True))


def test_many_texts_take_little_memory():
    path, text = packing.default_tokenizer(), "the small boat went to an old town. " * 120
    encode, texts = text_encoder(path), pa.array([""] * 5 + [text, ""] * 3000 + [None])
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    tracemalloc.start()
    try:
        sizes = [len(ids) for ids in encode(texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [0] * 5 + [len(expected), 0] * 3000 + [0]
    assert peak < 4 * texts.nbytes


@pytest.fixture(scope="module")
def texts():
    random = Random(8)
    words = "the small boat went to an old town, with 12 people.".split()
    return odd_texts(150) + [" ".join(random.choices(words, k=random.choice([3, 80, 700, 5000]))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, -1) for i, text in enumerate(texts)] + [(None, "no id", 0), (7, "an id again", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")


def test_short_sequences_hold_every_token_without_padding(docs, texts):
    rows = pack_for_training(docs, cut=True).toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id")["length"]
    assert (sizes.cumsum() - rows["length"] == rows["offset"]).all()
    assert all(n <= 1024 and (n == 1024 or n & (n - 1) == 0) for n in sizes.sum())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rows["doc_id"].isna().sum() == 1
    for doc, pieces in rows[rows["doc_id"] != 7].groupby("doc_id"):
        ids, at = ids_of(tokenizer, texts[int(doc)]), 0
        for piece in pieces.sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)


def test_long_sequences_hold_the_ids_of_the_tokenizer(docs, texts):
    rows = packing.pack_documents(docs.filter("length < 0")).toPandas()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for piece in rows.itertuples():
        ids = ids_of(tokenizer, texts[piece.doc_id])
        assert piece.start == 2048 * piece.piece and piece.length == min(2048, len(ids) - piece.start)
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())
    assert set(rows["doc_id"]) == set(range(len(texts)))


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 20), Limits(100, 2, 100), Limits(10, 50, 1)])
def test_sequences_keep_all_limits(limits, cut):
    random = Random(2)
    sizes = [random.choice([1, 2, random.randint(1, 90), random.randint(1, 400)]) for _ in range(800)]
    prompts = [random.randint(0, n) for n in sizes]
    held = {i: [] for i in range(len(sizes))}
    for sequence in pack_examples(sizes, prompts, limits, cut):
        assert len(sequence) <= limits.segments
        assert sum(end - start for _, start, end in sequence) <= limits.tokens
        assert sum(max(0, end - max(start, prompts[i])) for i, start, end in sequence) <= limits.loss_tokens
        for i, start, end in sequence:
            held[i].append((start, end))
    for i, pieces in held.items():
        pieces.sort()
        assert [0, *(end for _, end in pieces)] == [*(start for start, _ in pieces), sizes[i]]
        if not cut and sizes[i] <= limits.tokens and sizes[i] - prompts[i] <= limits.loss_tokens:
            assert len(pieces) == 1


def test_prompts_bear_no_loss(spark):
    # Invented chat turns.
    rows = [(1, "What is a boat?", "It floats."), (2, None, "Hello"), (3, "Only asked", None)]
    packed = pack_for_training(spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1)).collect()
    assert {r.doc_id: r.doc_tokens - r.loss_tokens for r in packed} == {1: 5, 2: 0, 3: 2}
    assert len({r.sequence_id for r in packed}) == 1


def test_no_documents(spark):
    assert pack_for_training(spark.createDataFrame([], "doc_id long, text string")).collect() == []
