"""Token ids of many texts at once, for byte-level vocabularies.

Such tokenizers never join text across certain borders: between letters, digits and signs,
and before a space that starts a word. Texts are cut there, each different chunk is encoded
once, and the ids are gathered back into texts with numpy. Encoding whole texts one by one
gives the same ids and takes several times as long.

Cutting and gathering take some 20 times the memory of the texts, so they go over a small part of
a slice at a time; only the different chunks are held for a whole slice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20
PART_BYTES = 1 << 20
CHUNKS_AT_ONCE = 10_000
_OTHER, _SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = range(6)
_PROBE = "It's the 1st Test, of 24 words  (naïve ones)!\n\n\tDon't mind: x  y &c.'s end "


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    for code in range(128):
        char = chr(code)
        if char in "\t\n\v\f\r ":
            classes[code] = _SPACE
        elif char == "'":
            classes[code] = _APOSTROPHE
        else:
            classes[code] = _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _SIGN
    return classes


_CLASSES = _byte_classes()
# First bytes of the characters that may be white space outside ASCII.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _borders(drops_space: bool, single_digits: bool) -> np.ndarray:
    """Whether text is never joined between a byte of one class and a byte of the next."""
    border = np.zeros((6, 6), bool)
    for a in (_LETTER, _DIGIT, _SIGN):
        for b in (_LETTER, _DIGIT, _SIGN, _APOSTROPHE):
            border[a, b] = a != b and (a, b) != (_SIGN, _APOSTROPHE)
    border[_DIGIT, _DIGIT] = single_digits
    if drops_space:
        border[_SPACE] = True
        border[:, _SPACE] = True
    return border


def _chunks(texts: pa.Array, border: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at their borders, and the first chunk of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    kinds = _CLASSES[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = border[kinds[:-1], kinds[1:]]
    # The last white-space character before a word of the same text begins a chunk.
    word = np.append((kinds != _SPACE) & ~_MAYBE_SPACE[data], False)
    word[offsets - offsets[0]] = False
    starts[:-1] |= (kinds == _SPACE) & word[1:]
    starts[offsets - offsets[0]] = True
    at = np.flatnonzero(starts).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return chunks, np.searchsorted(at, offsets - offsets[0])


def _slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """The texts in order, in runs of at most ``most`` bytes or a single text."""
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(first, last - first)
        first = last


def text_encoder(path: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function from texts to the ids of each (a null text has none), for a tokenizer file."""
    # Spark keeps every core busy already; threads for a few words at a time only cost.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def plain(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    uncased, drops_space = plain("A") == plain("a"), plain(" a") == plain("a")
    single_digits = plain("12") == plain("1") + plain("2")
    border = _borders(drops_space, single_digits)
    # Plain words reach the vocabulary unchanged, but for the sign that stands for a space.
    word = re.compile("[a-z]+" if drops_space else " ?[A-Za-z]+")

    def encode(chunks: list[str]) -> list[list[int]]:
        words = [word.fullmatch(c) is not None for c in chunks]
        others = [c for c, is_word in zip(chunks, words) if not is_word]
        rest = (
            encoded.ids
            for at in range(0, len(others), CHUNKS_AT_ONCE)
            for encoded in tokenizer.encode_batch_fast(others[at : at + CHUNKS_AT_ONCE], add_special_tokens=False)
        )
        look_up = tokenizer.model.tokenize
        return [
            [t.id for t in look_up(c.replace(" ", "Ġ"))] if is_word else next(rest)
            for c, is_word in zip(chunks, words)
        ]

    def by_chunk(texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.ascii_lower(texts) if uncased else texts
        parts = [_chunks(part, border) for part in _slices(texts, PART_BYTES)]
        coded = pa.concat_arrays([chunks for chunks, _ in parts]).dictionary_encode()
        firsts_of_parts = [firsts for _, firsts in parts]
        del parts
        found = encode(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        table = np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        del found
        rest = coded.indices.to_numpy()
        for firsts in firsts_of_parts:
            codes, rest = rest[: firsts[-1]], rest[firsts[-1] :]
            ends = np.cumsum(sizes[codes])
            where = np.repeat(begins[codes] - (ends - sizes[codes]), sizes[codes])
            ids = table[where + np.arange(len(where))]
            bounds = np.concatenate([[0], ends])[firsts]
            for start, end in zip(bounds[:-1], bounds[1:]):
                yield ids[start:end]

    def whole(texts: pa.Array) -> Iterator[np.ndarray]:
        for encoded in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False):
            yield np.array(encoded.ids, np.uint32)

    # A tokenizer of another kind gets whole texts.
    same = next(by_chunk(pa.array([_PROBE]))).tolist() == plain(_PROBE)
    # Special tokens are found across borders.
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())

    def texts_to_ids(texts: pa.Array) -> Iterator[np.ndarray]:
        for part in _slices(pc.fill_null(texts.cast(pa.string()), ""), SLICE_BYTES):
            if not same:
                yield from whole(part)
                continue
            odd = pc.match_substring_regex(part, special) if special else pa.repeat(False, len(part))
            for ids, is_odd, text in zip(by_chunk(part), odd.to_pylist(), part):
                yield np.array(plain(text.as_py()), np.uint32) if is_odd else ids

    return texts_to_ids
