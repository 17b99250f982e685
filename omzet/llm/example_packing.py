"""Packing of training examples under several limits at once.

A sequence may hold so many tokens, so many segments (an attention mask has one block for
each) and so many tokens that bear loss. An example is a prompt, which bears none, and an
answer, which does. Sequences are filled one at a time by the dot-product heuristic: of the
examples that still fit, the next is the one whose demands, each weighed by how scarce that
resource is among the examples, point most to the room that is left. Examples with equal
demands are interchangeable, so a filling found once is repeated while they last.

With ``cut`` an example may be divided. The front of one then takes the room that no whole
example fits, and the rest of it opens the next sequence. A sequence that can't be filled up
is divided into ones whose sizes are powers of two, which need no padding.

Every task packs the rows that it reads, as they come, and keeps no more of them than one
batch and one open sequence. Nothing is shuffled, and a task that runs again gives the same
rows. A null text or prompt is an empty one; each example ends with the end token, so that
none is empty. Repeated rows and null ids are packed like others. An empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omzet.llm.token_ids import text_encoder

_END = np.zeros(1, np.uint32)
Piece = tuple[int, int, int]  # number of the example, start, end


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def pack_examples(sizes: list[int], prompts: list[int], limits: Limits, cut: bool) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of every example once; the last may have room.

    ``prompts`` are the tokens at the start of each example that bear no loss. An example over
    a limit is cut even without ``cut``, as no sequence could hold it.
    """

    def loss(start: int, end: int, example: int) -> int:
        return max(0, end - max(start, prompts[example]))

    def reach(start: int, end: int, example: int, tokens: int, loss_tokens: int) -> int:
        return min(end, start + tokens, max(start, prompts[example]) + loss_tokens)

    alike: dict[tuple[int, int], list[Piece]] = defaultdict(list)
    for example, size in enumerate(sizes):
        start = 0
        while start < size:
            end = reach(start, size, example, limits.tokens, limits.loss_tokens)
            alike[end - start, loss(start, end, example)].append((example, start, end))
            start = end
    kinds = sorted(alike)
    members = [alike[k] for k in kinds]
    demands = np.array([(tokens, 1, borne) for tokens, borne in kinds], float).reshape(-1, 3)
    counts = np.array([len(m) for m in members], int)
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    worth = demands * (counts @ demands) / full**3  # scarce resources weigh more

    sequences: list[list[Piece]] = []
    rest: Piece | None = None
    while rest or counts.any():
        left, pattern, free, opening = full.copy(), [], counts.copy(), [rest] if rest else []
        if rest:
            left -= (rest[2] - rest[1], 1, loss(rest[1], rest[2], rest[0]))
        while True:
            fits = (free > 0) & (demands <= left).all(axis=1)
            if not fits.any():
                break
            best = int(np.where(fits, worth @ left, -1).argmax())
            pattern.append(best)
            free[best] -= 1
            left -= demands[best]
        filled = not cut or left[0] < 1
        repeats = 1
        if filled and not rest:
            needed = np.bincount(pattern, minlength=len(counts))
            repeats = int((counts[needed > 0] // needed[needed > 0]).min())
        for _ in range(repeats):
            sequences.append(opening + [members[k].pop() for k in pattern])
            counts[pattern] = [len(members[k]) for k in pattern]
        rest = None
        if filled or not counts.any():
            continue
        longest = int(np.flatnonzero(counts)[-1])
        example, start, end = members[longest][-1]
        middle = reach(start, end, example, int(left[0]), int(left[2])) if left[1] >= 1 else start
        if middle > start:
            members[longest].pop()
            counts[longest] -= 1
            sequences[-1].append((example, start, middle))
            rest = (example, middle, end)
        if middle - start < left[0]:
            sequences[-1:] = unpadded(sequences[-1])
    return sequences


def unpadded(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces in sequences whose sizes are powers of two, cut where one ends."""
    left, room, sequences = sum(end - start for _, start, end in pieces), 0, []
    for example, start, end in pieces:
        while start < end:
            if not room:
                room = 1 << (left.bit_length() - 1)
                left -= room
                sequences.append([])
            part = min(room, end - start)
            sequences[-1].append((example, start, start + part))
            start, room = start + part, room - part
    return sequences


@dataclass(frozen=True)
class _Example:
    """What is still to be packed of one row."""

    row: object
    start: int
    ids: np.ndarray
    prompt: int
    tokens: int


def _pack_task(tokenizer: str, limits: Limits, cut: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[_Example] = []

        def rows(examples: list[_Example], sequences: list[list[Piece]], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal next_id
            out = defaultdict(list)
            for sequence in sequences:
                offset = 0
                for number, start, end in sequence:
                    example = examples[number]
                    out["doc_id"].append(example.row)
                    out["start"].append(example.start + start)
                    out["length"].append(end - start)
                    out["ids_crc32"].append(zlib.crc32(example.ids[start:end].astype("<u4").tobytes()))
                    out["doc_tokens"].append(example.tokens)
                    out["sequence_id"].append(next_id)
                    out["offset"].append(offset)
                    out["loss_tokens"].append(max(0, end - max(start, example.prompt)))
                    offset += end - start
                next_id += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
            return pa.RecordBatch.from_arrays(
                [pa.array(out[n], id_type if n == "doc_id" else pa.int64()) for n in names], names
            )

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for row, prompt, answer in zip(batch.column(0).to_pylist(), encode(batch.column(1)), encode(batch.column(2))):
                ids = np.concatenate([prompt, answer, _END])
                waiting.append(_Example(row, 0, ids, len(prompt), len(ids)))
            sequences = pack_examples([len(e.ids) for e in waiting], [e.prompt for e in waiting], limits, cut)
            # The last sequence may have room for examples of the next batch.
            last = sequences.pop() if sequences else []
            yield rows(waiting, sequences, id_type)
            waiting = [
                _Example(e.row, e.start + start, e.ids[start:end].copy(), max(0, e.prompt - start), e.tokens)
                for e, start, end in ((waiting[n], start, end) for n, start, end in last)
            ]
        if waiting:
            last = [(n, 0, len(e.ids)) for n, e in enumerate(waiting)]
            yield rows(waiting, unpadded(last) if cut else [last], id_type)

    return run


def pack_for_training(
    examples: DataFrame, limits: Limits = Limits(), cut: bool = False, tokenizer: str | None = None
) -> DataFrame:
    """Where each piece of each example goes in the training sequences.

    ``examples`` has doc_id, text (what is learned) and, for instruction data, prompt (what is
    only read). ``tokenizer`` is by default ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    rows = examples.select("doc_id", prompt.alias("prompt"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"""doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long,
        sequence_id long, offset long, loss_tokens long"""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return rows.mapInArrow(_pack_task(path, limits, cut), schema)
