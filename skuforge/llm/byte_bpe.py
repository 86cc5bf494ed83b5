"""Byte-level BPE encoding and decoding from a table of merge ranks.

Pieces are found without a regular expression. Every code point has a class, and every class is a
transition function on the few states a left-to-right reader of the text can be in. Functions
compose associatively, so the state before each character comes from a scan over whole arrays: a
composition table combines functions within short rows side by side, then the rows. A piece starts
where the state and the class say so. Each distinct piece is then merged once per worker.

The pieces are those of the pattern
`'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from skuforge.llm.slicetokens import SliceTokens, gather
from skuforge.llm.textblocks import bound_batches, cut_by_size, task_input, text_blocks, utf8

# Classes of characters. An apostrophe that one or two letters of a short form follow has its own.
LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT1, SHORT2 = range(7)
# States after a character: FRESH follows a blank, a finished short form or the start of a text;
# LEFT1 and LEFT2 wait for the last one or two letters of a short form.
FRESH, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, LEFT1, LEFT2 = range(7)
ROW = 128


def _step(state: int, kind: int) -> int:
    if state in (LEFT1, LEFT2):
        return FRESH if state == LEFT1 else LEFT1
    if kind in (SHORT1, SHORT2):
        return IN_OTHERS if state in (AFTER_SPACE, IN_OTHERS) else (LEFT1 if kind == SHORT1 else LEFT2)
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: AFTER_SPACE, BLANK: FRESH}[kind]


def _starts_piece(state: int, kind: int) -> bool:
    """Whether a piece starts at a character that isn't white space."""
    return state == FRESH or state in (IN_LETTERS, IN_NUMBERS, IN_OTHERS) and state != {
        LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; state after each function from each state; composition of two
    functions; piece starts by state and class. Functions 0-6 are the classes within a text, 7-13
    the same at its first character, where the state before doesn't matter."""
    points = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for found in regex.finditer(pattern, points):
            classes[found.start() : found.end()] = kind
    classes[0x20] = SPACE
    functions = [tuple(_step(s, k) for s in range(7)) for k in range(7)]
    functions += [(_step(FRESH, k),) * 7 for k in range(7)]
    functions.append(tuple(range(7)))
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while new compositions turn up
        for g in functions[:15]:
            if (both := tuple(g[s] for s in f)) not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint8)
    starts = np.array([[kind not in (SPACE, BLANK) and _starts_piece(s, kind) for kind in range(7)] for s in range(7)])
    return classes, np.array(functions, dtype=np.uint8), compose, starts


IDENTITY = 14


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each position, in order."""
    n = len(functions)
    if n <= 1:
        return functions
    rows = -(-n // ROW)
    table = np.full(rows * ROW, IDENTITY, dtype=np.uint8)
    table[:n] = functions
    table = np.ascontiguousarray(table.reshape(rows, ROW).T)
    for i in range(1, ROW):
        table[i] = compose[table[i - 1], table[i]]
    if rows > 1:
        before = _scan(table[-1], compose)[:-1]
        table[:, 1:] = compose[before, table[:, 1:]]
    return table.T.ravel()[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts start. The texts are valid UTF-8."""
    if not len(data):
        return np.zeros(0, np.int64)
    classes, after, compose, starts_piece = _tables()
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 1, dtype=bool)
    first[np.searchsorted(at, offsets)] = True
    kinds = classes[points]
    for i in np.flatnonzero(points == 39).tolist():  # short forms: 's 't 'm 'd 're 've 'll
        after_it = "".join(map(chr, points[i + 1 : i + 3].tolist()))
        if after_it[:1] in tuple("stmd") and not first[i + 1]:
            kinds[i] = SHORT1
        elif after_it in ("re", "ve", "ll") and not first[i + 1 : i + 3].any():
            kinds[i] = SHORT2
    here = first[:-1]
    states = after[_scan(kinds + np.uint8(7) * here, compose), FRESH]
    before = np.r_[np.uint8(FRESH), states[:-1]]
    before[here] = FRESH
    blank = (kinds == SPACE) | (kinds == BLANK)
    begins = here | ~np.r_[True, blank[:-1]]
    last = ~np.r_[blank[1:], True] & ~first[1:]  # the blank that something else follows
    return at[here | np.where(blank, begins | last, starts_piece[before, kinds])]


class ByteBpe:
    """The pieces, merges and token bytes of one rank table."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        merges = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.pieces = SliceTokens(lambda found: [merges.encode_ordinary(x.decode("utf-8", "replace")) for x in found])
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        starts = piece_starts(data, offsets)
        ids, lengths = self.pieces(data, starts, np.r_[starts[1:], len(data)] if len(starts) else starts)
        upto = np.r_[0, np.cumsum(lengths)]
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> ByteBpe:
    """The worker's encoder for a rank table, with the pieces it remembers from earlier tasks."""
    return ByteBpe(ranks)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(values))


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids array<int>, starts array<int>) of every text: its token ids without special
    tokens, and the byte at which each token starts.

    Null and empty texts have empty arrays. Repeated rows and null ids are kept as they are; an
    empty table gives an empty result. Other columns aren't read."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for block in text_blocks(batches):
            data, offsets = utf8(block.column("text"))
            ids, lengths = bpe.encode(data, offsets)
            sizes = bpe.sizes[ids]
            starts = (np.cumsum(sizes) - sizes - np.repeat(offsets[:-1], lengths)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), _lists(ids, lengths), _lists(starts, lengths)], ["doc_id", "ids", "starts"])

    return task_input(documents, "doc_id").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The encoded rows with `content`: the bytes that their ids stand for, each token at its start."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in batches:
            for rows in cut_by_size(batch, batch.column("ids").value_lengths(), 250_000):
                ids = rows.column("ids").flatten().to_numpy()
                lengths = rows.column("ids").value_lengths().to_numpy()
                content = gather(bpe.bytes, bpe.starts[ids], bpe.sizes[ids])
                upto = np.r_[0, np.cumsum(bpe.sizes[ids])][np.r_[0, np.cumsum(lengths)]].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(upto), pa.py_buffer(content)])
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "content"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{fields}, content binary")
