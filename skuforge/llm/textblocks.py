"""Arrow text columns as numpy arrays, in blocks of bounded size, for operators that run inside tasks.

Texts stay UTF-8 bytes. White space is the six ASCII characters space, tab, LF, VT, FF and CR; no
byte of a longer UTF-8 sequence equals one of them, so bytes can be split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5


def bound_batches(spark: SparkSession, max_bytes: int = 16 << 20) -> None:
    """Limit the Arrow batches that Spark hands to Python by bytes, so long texts don't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds (null ids: fold of '')."""
    return F.crc32(F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))) % folds


def task_input(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns plus `text`, with null texts as empty ones."""
    return documents.select(*columns, F.coalesce(F.col("text"), F.lit("")).alias("text"))


def text_blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding at most max_bytes of text, one row at least."""
    for batch in batches:
        yield from cut_by_size(batch, pc.fill_null(pc.binary_length(batch.column("text")), 0), max_bytes)


def cut_by_size(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes add up to at most `most`, one row at least."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n + 1 offsets between them. No nulls."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (maximal runs without white space, within one text), and the
    number of words that lie before each of the n + 1 offsets."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = _IS_WORD[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ~word[1:] | ~word[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPAN = 1 << 20
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions in a window of 2 * SPAN bytes."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(2 * SPAN + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def _window_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverse = _power_tables()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice data[start:end], the same wherever the slice stands.

    The data are read in windows, so memory beside the result doesn't grow with them."""
    lengths = ends - starts
    if len(data) <= 2 * SPAN:
        values = _window_sums(data, starts, ends)
    else:
        values = np.zeros(len(starts), dtype=np.uint64)
        order = np.argsort(starts, kind="stable")
        cuts = np.searchsorted(starts[order], np.arange(0, len(data) + SPAN, SPAN))
        for at, (a, b) in enumerate(zip(cuts, cuts[1:])):
            here = order[a:b][lengths[order[a:b]] <= SPAN]
            if len(here):
                window = data[at * SPAN : (at + 2) * SPAN]
                values[here] = _window_sums(window, starts[here] - at * SPAN, ends[here] - at * SPAN)
        for i in np.flatnonzero(lengths > SPAN):
            value = 0
            for at in range(int(starts[i]), int(ends[i]), SPAN):
                part = data[at : min(at + SPAN, int(ends[i]))]
                value += int(_window_sums(part, np.array([0]), np.array([len(part)]))[0]) * pow(_BASE, at - int(starts[i]), 2**64)
            values[i] = value % 2**64
    return mix(values + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
