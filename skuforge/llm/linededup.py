"""Removal of long lines that many documents share.

Most lines occur once, so few need to be compared. Each task lists the hashes of its documents' long
lines, and the hashes are dealt to shards. A shard keeps two Bloom filters: a hash that isn't in the
first, for lines seen once, is added there; any other is added to the second, for lines seen twice. The
second filters together are of fixed size and go to all tasks. Only the lines found there, the suspects,
are shuffled, to count their documents exactly. A false suspect costs time but changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuforge.llm.slicetokens import gather
from skuforge.llm.textblocks import SPACES, bound_batches, lower_ascii, slice_hashes, task_input, text_blocks, utf8
from skuforge.session import new_run_location

FILTER_BYTES = 32 << 20
SHARD_BYTES = 1 << 30
ID_SLOTS = 1 << 26
_NEWLINE = 10
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def long_lines(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each stripped line of at least `least` code points, and the text it belongs to."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    breaks = np.flatnonzero(data == _NEWLINE)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    long = np.flatnonzero(ends - starts >= least)
    inked = np.flatnonzero(~_IS_SPACE[data])
    first, last = np.searchsorted(inked, starts[long]), np.searchsorted(inked, ends[long]) - 1
    some = last >= first
    starts, ends = inked[first[some]], inked[last[some]] + 1
    follow = np.r_[0, np.cumsum((data & 0xC0) == 0x80)]  # bytes that continue a code point
    whole = ends - starts - (follow[ends] - follow[starts]) >= least
    starts, ends = starts[whole], ends[whole]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class BloomFilter:
    """A set of 64-bit hashes that may also report others. Each hash sets four bits of one 64-bit word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = np.zeros(len(hashes), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return ((hashes >> np.uint64(24)) % np.uint64(len(self.words))).astype(np.int64), bits

    def add(self, hashes: np.ndarray) -> None:
        place, bits = self._place(hashes)
        np.bitwise_or.at(self.words, place, bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place, bits = self._place(hashes)
        return self.words[place] & bits == bits


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64) * shards >> 16


def _line_hashes(documents: DataFrame, least: int, shards: int) -> DataFrame:
    """(shard, hashes, counts): distinct hashes of long lines, and for each whether it came twice, a row per shard and block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            cuts = np.searchsorted(_shard_of(hashes, shards), np.arange(shards + 1))
            used = np.flatnonzero(np.diff(cuts))
            parts = [(hashes[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]] > 1) for i in used]
            return pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int64()), pa.array([a.tobytes() for a, _ in parts], pa.binary()),
                 pa.array([np.packbits(b).tobytes() for _, b in parts], pa.binary())], ["shard", "hashes", "again"])

        for block in text_blocks(batches):
            data, offsets = utf8(block.column("text"))
            data = lower_ascii(data)
            starts, ends, _ = long_lines(data, offsets, least)
            waiting.append(slice_hashes(data, starts, ends))
            if sum(map(len, waiting)) > 1 << 20:
                yield send()
        if waiting:
            yield send()

    return task_input(documents).mapInArrow(run, "shard long, hashes binary, again binary")


def _repeated(hashes: DataFrame, shards: int, once_bytes: int, twice_bytes: int) -> DataFrame:
    """(shard, bits): each shard's filter of the hashes that came at least twice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[BloomFilter, BloomFilter]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.column("shard")[row].as_py()
                if shard not in filters:
                    filters[shard] = tuple(BloomFilter(np.zeros(n // 8, np.uint64)) for n in (once_bytes, twice_bytes))
                once, twice = filters[shard]
                new = np.frombuffer(batch.column("hashes")[row].as_buffer(), np.uint64)
                again = np.unpackbits(np.frombuffer(batch.column("again")[row].as_buffer(), np.uint8), count=len(new)) > 0
                twice.add(new[again | once.has(new)])
                once.add(new)
        for shard, (_, twice) in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([twice.words.tobytes()], pa.binary())], ["shard", "bits"])

    return hashes.repartition(shards, "shard").mapInArrow(run, "shard long, bits binary")


def _suspects(documents: DataFrame, least: int, filters: dict[int, bytes], shards: int) -> DataFrame:
    """(doc_id, line): the long lines, stripped and in lower case, whose hash is in the filters."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {shard: BloomFilter(np.frombuffer(bits, np.uint64)) for shard, bits in shared.value.items()}
        for block in text_blocks(batches):
            data, offsets = utf8(block.column("text"))
            data = lower_ascii(data)
            starts, ends, text = long_lines(data, offsets, least)
            hashes = slice_hashes(data, starts, ends)
            shard = _shard_of(hashes, shards)
            found = np.zeros(len(hashes), bool)
            for i in np.unique(shard):
                here = np.flatnonzero(shard == i)
                found[here] = known[i].has(hashes[here])
            lengths = (ends - starts)[found]
            at = pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int64))
            lines = pa.LargeStringArray.from_buffers(len(lengths), at, pa.py_buffer(gather(data, starts[found], lengths)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(text[found])), lines.cast(pa.string())], ["doc_id", "line"])

    return task_input(documents, "doc_id").mapInArrow(run, T.StructType([documents.schema["doc_id"], T.StructField("line", T.StringType())]))


def shared_lines(documents: DataFrame, least: int = 40, documents_least: int = 5, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(doc_id, lines): for each document that loses lines, the SHA-256 digests of their keys.

    `filter_bytes` bounds what is sent to every task."""
    spark = documents.sparkSession
    bound_batches(spark)
    size = int(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    shards = max(8, -(-size // SHARD_BYTES))
    once = 1 << max(10, (size // shards // 24).bit_length())  # about a byte for each line of 24 bytes
    twice = max(8, min(once, filter_bytes // shards) // 8 * 8)
    filters = {r.shard: bytes(r.bits) for r in _repeated(_line_hashes(documents, least, shards), shards, once, twice).collect()}
    place = new_run_location(spark, "shared-lines")
    _suspects(documents, least, filters, shards).select("doc_id", F.unhex(F.sha2("line", 256)).alias("line")).write.parquet(f"{place}/suspects")
    suspects = spark.read.parquet(f"{place}/suspects").distinct()
    # A missing id counts as one document, smaller than all others.
    holders = suspects.groupBy("line").agg((F.count("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("n"), F.max("doc_id").alias("keeper"))
    lost = suspects.join(holders.where(F.col("n") >= documents_least), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost.groupBy("doc_id").agg(F.collect_list("line").alias("lines")).write.parquet(f"{place}/lost")
    return spark.read.parquet(f"{place}/lost")


def drop_shared_lines(documents: DataFrame, least: int = 40, documents_least: int = 5) -> DataFrame:
    """The documents without the long lines that many of them share, and with `n_lines` (before) and `n_dropped`.

    Lines end at LF. They are compared without ASCII white space at both ends and with A-Z in lower case. A line of
    `least` code points or more that stands in `documents_least` documents or more stays only in the one with the
    largest doc_id, there as often as it came. Rows with the same doc_id count as one document, as do all rows without an
    id, which come before all others. Null and empty texts are one empty line. All other columns are kept, apart
    from any named n_lines or n_dropped. An empty table gives an empty result."""
    lost = shared_lines(documents, least, documents_least)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(
        *(F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped"))).alias("row"))
    # A bit for each slot of ids that holds a loser, 64 to a row: at most a million rows. Only texts of these slots are shuffled.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {ID_SLOTS}) % 64 AS int))")
    marks = lost.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("losers"))
    marked = rows.join(F.broadcast(marks), F.shiftright(slot, 6) == F.col("place"), "left").withColumn(
        "loses", F.coalesce(F.col("losers").bitwiseAND(bit) != 0, F.lit(False)))
    joined = marked.where("loses").join(lost.withColumnRenamed("doc_id", "loser").hint("merge"), F.col("doc_id").eqNullSafe(F.col("loser")), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, lines in zip(batch.column("text"), batch.column("lines")):
                drop = set(lines.as_py() or ())
                kept = []
                every = text.as_py().split("\n")
                for line in every:
                    key = line.strip(" \t\n\v\f\r")
                    if len(key) < least or hashlib.sha256(bytes(lower_ascii(np.frombuffer(key.encode(), np.uint8)))).digest() not in drop:
                        kept.append(line)
                texts.append("\n".join(kept))
                dropped.append(len(every) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(dropped, pa.int64())],
                                             ["row", "new_text", "n_dropped"])

    lines = (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long")
    changed = joined.select(F.struct("row.*", lines.alias("n_lines")).alias("row"), "text", "lines")
    schema = T.StructType([changed.schema["row"], T.StructField("new_text", T.StringType()), T.StructField("n_dropped", T.LongType())])
    changed = changed.mapInArrow(run, schema).select("row.*", F.col("new_text").alias("text"), "n_dropped")
    same = marked.where("NOT loses").select("row.*", lines.alias("n_lines"), "text", F.lit(0).cast("long").alias("n_dropped"))
    order = [*(c for c in documents.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped"]
    return same.unionByName(changed).select(*(F.col(f"`{c}`") for c in order))
