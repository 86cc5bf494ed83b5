"""SimHash near-duplicate detection with multi-index hashing.

A document's fingerprint takes the majority of each bit over the hashes of its word shingles.
Fingerprints that differ in at most `distance` bits are linked. To find them, the 64 bits are cut
into segments: with m segments, two linked fingerprints differ in at most distance // m bits of one
segment at least. Each distinct fingerprint is therefore entered into a table under every value of
the small Hamming ball around each of its segments, and the fingerprints that meet under one value
are compared in full. Linked fingerprints are then joined into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.components import connected_components
from skuforge.llm.textblocks import bound_batches, task_input
from skuforge.session import shared_folder

BITS = 64
SEED = 42
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """The SimHash of one UTF-8 text: 0 without words; a text of fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(words_per_shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    counts = np.concatenate([np.bincount(plane, minlength=256) @ _BIT_OF_BYTE
                             for plane in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T])
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint's 64 bits as a long."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes(), words_per_shingle) for t in batch.column("text")]
            bits = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "fingerprint"])

    return task_input(documents, F.col("doc_id").cast("long")).mapInArrow(run, "doc_id long, fingerprint long")


def _segment_balls(distance: int, segments: int) -> list[tuple[int, int, np.ndarray]]:
    """For each segment its lowest bit, its mask, and the bit changes of the ball around a value."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    balls = []
    for low, high in zip(edges, edges[1:]):
        changes = [sum(1 << i for i in flips) for r in range(distance // segments + 1)
                   for flips in combinations(range(high - low), r)]
        balls.append((low, (1 << (high - low)) - 1, np.array(changes, dtype=np.uint64)))
    return balls


def _stars(values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """The components of a set of fingerprints: of each, one member and all the others. Every
    member is compared only with those not reached yet, so close copies cost little."""
    left = np.unique(values)
    while len(left) > 1:
        root, queue, left, found = left[0], [left[0]], left[1:], []
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= distance
            if near.any():
                reached = left[near]
                queue.extend(reached)
                found.append(reached)
                left = left[~near]
        if found:
            yield root, np.concatenate(found)


def near_links(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly those within `distance` bits.

    Of the fingerprints that meet in the table and belong together, each is linked to one of them,
    so a group of n copies gives links in proportion to n, not to its pairs. Fewer segments mean
    larger balls and fewer chance meetings: 3 suit up to some hundred million fingerprints, 2 more."""
    balls = _segment_balls(distance, segments)

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50_000):
                values = batch.column("fingerprint").slice(at, 50_000).to_numpy().view(np.uint64)
                for i, (low, mask, changes) in enumerate(balls):
                    own = (values >> np.uint64(low)) & np.uint64(mask)
                    slots = ((own[:, None] ^ changes) * np.uint64(segments) + np.uint64(i)).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(slots.view(np.int64)), pa.array(np.repeat(values, len(changes)).view(np.int64))],
                        ["slot", "fingerprint"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(slots: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            """All links of complete slots; slots of two fingerprints are compared at once."""
            starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
            sizes = np.diff(np.r_[starts, len(slots)])
            pairs = starts[sizes == 2]
            left, right = values[pairs], values[pairs + 1]
            near = np.bitwise_count(left ^ right) <= distance
            a, b = [left[near]], [right[near]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for root, others in _stars(values[start : start + size], distance):
                    a.append(np.full(len(others), root, dtype=np.uint64))
                    b.append(others)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        slots, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            slots = np.concatenate([slots, batch.column("slot").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(slots, slots[-1])) if len(slots) else 0  # the last slot may go on
            if whole:
                yield links(slots[:whole], values[:whole])
                slots, values = slots[whole:], values[whole:]
        if len(slots):
            yield links(slots, values)

    entries = prints.select("fingerprint").distinct().mapInArrow(enter, "slot long, fingerprint long")
    return entries.repartition("slot").sortWithinPartitions("slot").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    The fingerprint is 16 hexadecimal digits; component_id is the smallest doc_id that links reach,
    the document's own included. Null, empty and blank texts have fingerprint zero and link like any
    other. Repeated rows stay repeated; rows without an id keep a null doc_id and take their
    component's id. An empty table gives an empty result. Other columns aren't read."""
    spark = documents.sparkSession
    shared_folder(spark)
    prints = fingerprints(documents, words_per_shingle).checkpoint()
    roots = connected_components(near_links(prints, distance, segments))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = (least.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
