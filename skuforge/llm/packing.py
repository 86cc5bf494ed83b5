"""Packing of tokenised examples into training sequences, as vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of different examples) and tokens that
bear loss. An open sequence takes, of the waiting pieces that fit, the one whose needs point most
in the direction of what it has left: the largest dot product of the two vectors, each measured in
shares of the limits. When nothing fits, the best piece is cut to fill what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.byte_bpe import byte_bpe
from skuforge.llm.textblocks import bound_batches, task_input, text_blocks, utf8

POOL = 2048


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold. Pieces shorter than `shortest_cut` aren't cut off to fill a gap."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    shortest_cut: int = 4


class Packer:
    """Packs waiting pieces (example, start, length, prompt) into sequences, a pool of them at a time.

    prompt: how many of the example's leading tokens bear no loss."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.waiting: list[tuple[int, int, int, int]] = []
        self.sequence = 0

    @staticmethod
    def loss(start, length, prompt):
        return length - np.clip(prompt - start, 0, length)

    def pack(self, finish: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """(example, start, length, sequence, offset) of the pieces placed: all of them at the finish,
        else as long as there are enough to choose from."""
        items = np.array(self.waiting, dtype=np.int64).reshape(-1, 4)
        example, start, length, prompt = items.T.copy()
        needs = np.stack([length, np.ones(len(items)), self.loss(start, length, prompt)], axis=1) / self.size
        left = np.ones(len(items), dtype=bool)
        number = len(items)
        while number > (0 if finish else POOL // 2):
            room, offset = np.ones(3), 0
            while number:
                fits = left & (needs <= room + 1e-9).all(axis=1)
                score = needs @ room
                cut = not fits.any()
                if cut and room[1] * self.limits.segments < 0.5:
                    break
                best = int(np.argmax(np.where(fits if not cut else left, score, -1.0)))
                take = int(length[best])
                if cut:
                    take = int(round(room[0] * self.limits.tokens))
                    spare = int(round(room[2] * self.limits.loss_tokens))
                    take = min(take, max(0, int(prompt[best] - start[best])) + spare, int(length[best]) - 1)
                    if take < self.limits.shortest_cut:
                        break
                yield int(example[best]), int(start[best]), take, self.sequence, offset
                offset += take
                room = room - np.array([take, 1, self.loss(start[best], take, prompt[best])]) / self.size
                start[best] += take
                length[best] -= take
                needs[best] = np.array([length[best], 1, self.loss(start[best], length[best], prompt[best])]) / self.size
                if not length[best]:
                    left[best] = False
                    number -= 1
                if room[0] * self.limits.tokens < 0.5:
                    break
            self.sequence += 1
        self.waiting = [tuple(x) for x in np.stack([example, start, length, prompt], axis=1)[left].tolist()]


def pack(documents: DataFrame, ranks: bytes, limits: Limits = Limits(), end_id: int = 0,
         prompt_tokens: str | None = None) -> DataFrame:
    """Tokenise every text by a byte-level BPE, append end_id, and pack the ids into sequences.

    prompt_tokens names a column that says how many leading tokens of an example bear no loss (null
    or no column: none). Returns (doc_id, start, ids, doc_tokens, sequence_id, offset) for each piece:
    where it starts in its document, its ids as little-endian unsigned 32-bit integers, the
    document's tokens with the end id, its sequence and its place there. Pieces fill a sequence from
    0 without gaps, and each id lies in exactly one piece. Stretches as long as a whole sequence are
    cut off first and the remainders packed together. Tasks pack what they read, so nothing is
    shuffled and each task leaves at most its last sequence partly filled.

    Null and empty texts consist of the end id. Repeated rows and null ids are packed like any other;
    an empty table gives an empty result. Other columns aren't read."""
    bound_batches(documents.sparkSession)
    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0).cast("long")
    whole = min(limits.tokens, limits.loss_tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer, first = byte_bpe(ranks), Packer(limits), TaskContext.get().partitionId() << 32
        rests: dict[int, tuple] = {}  # number of a document that waits: its id, remaining ids, their start, its tokens
        number = 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = zip(*found) if found else [()] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed(finish: bool) -> pa.RecordBatch:
            found = []
            for key, start, length, sequence, offset in packer.pack(finish):
                doc, ids, at, total = rests[key]
                found.append((doc, start, ids[start - at : start - at + length].tobytes(), total, first + sequence, offset))
            waiting = {x[0] for x in packer.waiting}
            for key in [k for k in rests if k not in waiting]:
                del rests[key]
            return rows(found)

        for block in text_blocks(batches):
            ids, lengths = bpe.encode(*utf8(block.column("text")))
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            ends = np.cumsum(lengths + 1)
            full = []
            for doc, own, size, end in zip(block.column("doc_id").to_pylist(), block.column("prompt").to_pylist(),
                                           (lengths + 1).tolist(), ends.tolist()):
                at = 0
                while size - at >= whole:
                    full.append((doc, at, ids[end - size + at : end - size + at + whole].tobytes(), size, first + packer.sequence, 0))
                    packer.sequence += 1
                    at += whole
                if at < size:
                    rests[number] = (doc, ids[end - size + at : end].copy(), at, size)
                    packer.waiting.append((number, at, size - at, own))
                    number += 1
            yield rows(full)
            if len(packer.waiting) >= POOL:
                yield packed(False)
        yield packed(True)

    return task_input(documents, F.col("doc_id").cast("long"), prompt.alias("prompt")).mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
