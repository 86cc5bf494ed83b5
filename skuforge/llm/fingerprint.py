"""Document fingerprints from improbable features, and the likeness of two fingerprints.

Every window of WINDOW bytes has an entropy. Entropies that few windows of the whole corpus have are
improbable, and so are their windows. Where a window is the least probable of many stretches around
it, it becomes a feature. Features go into a chain of Bloom filters, a new one after every FEATURES
features. Two fingerprints are as alike as their filters' common bits exceed what chance would give.

Short texts have too few such windows, so all their short stretches count instead. Every text also has
filters of sampled stretches, by which a short text is compared with a long one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.classify import as_bytes
from skuforge.llm.textblocks import bound_batches, slice_hashes, task_input, text_blocks, utf8

WINDOW = 64
LEVELS = 1000
POPULAR = 12
FEATURES = 160
BITS = 2048
HASHES = 5
#: Windows of fewer than LEAST thousandths of the largest entropy say little, and are no features.
LEAST = 100
PART_BYTES = 16 << 20
SHORT = 512
GRAM = 8
SAMPLE = 16
KINDS = 3

_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**20).astype(np.int64)
_STEPS = np.diff(_TERMS, prepend=0)


def entropy_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The entropy of the window that starts at each byte, from 0 to LEVELS - 1; -1 where none fits in the text.

    From one window to the next only two counts change. How often a byte occurs in the window that it
    opens or ends comes from its neighbours in the list of all positions of its value."""
    size = len(data)
    levels = np.full(size, -1, np.int64)
    if size < WINDOW:
        return levels
    order = np.argsort(data, kind="stable")
    keys = data[order].astype(np.int64) * (size + 2 * WINDOW) + order
    at = np.arange(size)
    opens, ends = np.empty(size, np.int64), np.empty(size, np.int64)
    opens[order] = np.searchsorted(keys, keys + WINDOW) - at
    ends[order] = at - np.searchsorted(keys, keys - WINDOW + 1) + 1
    change = _STEPS[np.minimum(ends[WINDOW:], WINDOW)] - _STEPS[opens[: size - WINDOW]]
    sums = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum() + np.r_[0, np.cumsum(change)]
    levels[: size - WINDOW + 1] = (_TERMS[WINDOW] - sums) * (LEVELS - 1) // _TERMS[WINDOW]
    left = np.repeat(offsets[1:], np.diff(offsets)) - at
    levels[left < WINDOW] = -1
    return levels


def rarity_ranks(documents: DataFrame) -> np.ndarray:
    """The rank of each entropy level over all windows of all documents, the least frequent first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for block in text_blocks(batches, 1 << 20):
            levels = entropy_levels(*utf8(block.column("text")))
            counts += np.bincount(levels[levels >= 0], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    bound_batches(documents.sparkSession)
    counts = np.zeros(LEVELS, np.int64)
    for row in task_input(documents).mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def _popular_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each window that is the least probable of many stretches around it."""
    levels = entropy_levels(data, offsets)
    usable = levels >= LEAST
    rank = np.where(usable, ranks[np.maximum(levels, 0)], LEVELS)
    least = _least_ahead((rank << 40) + np.arange(len(data)), WINDOW)
    chosen = least[levels >= 0] & ((1 << 40) - 1)
    popular = np.flatnonzero((np.bincount(chosen, minlength=len(data)) >= POPULAR) & usable)
    return np.searchsorted(offsets, popular, side="right") - 1, slice_hashes(data, popular, popular + WINDOW)


def _grams(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of all distinct stretches of GRAM bytes in the wanted texts. A shorter text is one stretch."""
    sizes = np.diff(offsets)
    number = np.where(wanted, np.maximum(sizes - GRAM + 1, np.minimum(sizes, 1)), 0)
    owner = np.repeat(np.arange(len(sizes)), number)
    grams = offsets[owner] + np.arange(len(owner)) - (np.cumsum(number) - number)[owner]
    hashes = slice_hashes(data, grams, np.minimum(grams + GRAM, offsets[owner + 1]))
    _, once = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True)
    once.sort()
    return owner[once], hashes[once]


def _samples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of sampled stretches of SAMPLE bytes: of any SAMPLE that follow each other the one with the least hash.

    Texts with 2 * SAMPLE - 1 bytes in a row in common thus have a sample in common, however long they are."""
    sizes = np.diff(offsets)
    at, ends = np.arange(len(data)), np.repeat(offsets[1:], sizes)
    hashes = slice_hashes(data, at, np.minimum(at + SAMPLE, ends))
    whole = at + SAMPLE <= ends
    least = np.where(whole, _least_ahead(np.where(whole, hashes, np.uint64(2**64 - 1)), SAMPLE), hashes)
    whole[offsets[:-1][sizes > 0]] = True  # a shorter text is one stretch
    text, least = np.repeat(np.arange(len(sizes)), sizes)[whole], least[whole]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
    return text[new], least[new]


def _least_ahead(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each value and the count - 1 after it, by doubling; count is a power of two."""
    least, width = values.copy(), 1
    while width < count and len(least):
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    return least


def _filters(text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[list[bytes], np.ndarray]:
    """The chained Bloom filters of each text's features, which come in the order of the texts, and their numbers."""
    counts = np.bincount(text, minlength=texts)
    filters = -(-counts // FEATURES)
    first = np.cumsum(filters) - filters
    place = first[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) // FEATURES
    bits = np.zeros((int(filters.sum()), BITS), dtype=bool)
    for i in range(HASHES):
        bits[place, (hashes >> np.uint64(11 * i)).astype(np.int64) & (BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n].tobytes() for a, n in zip(first.tolist(), filters.tolist())], filters


def digests(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[bytes]:
    """The fingerprint of each text: the numbers of filters of each kind, then the filters.

    The kinds are grams, popular windows and samples. Short texts and those without popular windows have
    grams, the others windows. All have samples, so that any two texts have a kind in common."""
    texts = len(offsets) - 1
    text, hashes = _popular_windows(data, offsets, ranks)
    plain = (np.diff(offsets) < SHORT) | (np.bincount(text, minlength=texts) == 0)
    kept = ~plain[text]
    kinds = [_filters(*features, texts) for features in (
        _grams(data, offsets, plain), (text[kept], hashes[kept]), _samples(data, offsets))]
    heads = np.stack([numbers for _, numbers in kinds], axis=1).astype("<u8")
    return [b"".join([head.tobytes(), *parts]) for head, *parts in zip(heads, *(filters for filters, _ in kinds))]


def _by_kind(fingerprint: bytes) -> list[np.ndarray]:
    numbers = np.frombuffer(fingerprint, "<u8", KINDS)
    return np.split(np.frombuffer(fingerprint, np.uint64, offset=8 * KINDS).reshape(-1, BITS // 64), np.cumsum(numbers[:-1]).astype(np.int64))


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (no more in common than by chance) to 1: for each filter of the shorter fingerprint its best match.

    Only filters of one kind are compared, the first that both fingerprints have."""
    if a == b:
        return 1.0
    shared = [sorted(pair, key=len) for pair in zip(_by_kind(a), _by_kind(b)) if all(map(len, pair))]
    if not shared:  # one text is empty
        return 0.0
    x, y = shared[0]
    own = np.bitwise_count(y).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one in x:
        count = int(np.bitwise_count(one).sum())
        chance = count * own / BITS
        room = np.minimum(count, own) - chance
        common = np.bitwise_count(y & one).sum(axis=1, dtype=np.int64)
        total += float(np.max(np.clip((common - chance) / np.maximum(room, 1e-9), 0, 1) * (room > 0)))
    return total / len(x)


def _with_successor(documents: DataFrame) -> DataFrame:
    """Rows (part, doc_id, text, extra) dealt into ranges of doc_id and sorted downwards in each. A range ends
    with a copy (extra) of the first row of the next, the last range with the very first row, so every
    row's successor in descending order of doc_id follows it."""
    rows = task_input(documents, F.col("doc_id").cast("long").alias("doc_id")).withColumn(
        "key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308)))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = int(size // PART_BYTES) + 1
    cuts = sorted(set(rows.approxQuantile("key", [i / number for i in range(1, number)], 0.1 / number))) if number > 1 else []
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="key", outputCol="part")
    rows = ranges.transform(rows) if cuts else rows.withColumn("part", F.lit(0.0))
    # One row for each range reaches the driver: its largest id, and the range that comes before it.
    heads = sorted((r["part"], r["key"]) for r in rows.groupBy("part").agg(F.max("key").alias("key")).collect())
    spark = documents.sparkSession
    before = [(part, key, heads[(i + 1) % len(heads)][0]) for i, (part, key) in enumerate(heads)]
    wanted = spark.createDataFrame(before, "part double, key double, to double")
    copies = rows.join(F.broadcast(wanted), ["part", "key"]).groupBy("to", "doc_id").agg(F.max("text").alias("text")).select(
        F.col("to").alias("part"), "doc_id", "text", F.lit(True).alias("extra"))
    every = rows.select("part", "doc_id", "text", F.lit(False).alias("extra")).unionByName(copies)
    return every.repartition(max(number, 2), "part").sortWithinPartitions(
        "part", "extra", F.desc_nulls_last("doc_id"), F.desc("text"))


def compare_with_successors(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited version and the next document's text in descending order of doc_id.

    The edited text has the last third of the text's code points (rounded down) replaced by the first as
    many of the next document; after the last comes the first. Returns (doc_id, n_chars, edited,
    fingerprint, edited_fingerprint, near_edited, near_next), fingerprints as binary. Null texts count
    as empty, null ids come last, and repeated ids follow each other by text, downwards. A single row is its
    own successor; an empty table gives an empty result."""
    bound_batches(documents.sparkSession)
    ranks = rarity_ranks(documents)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the row whose successor is still to come
        for block in text_blocks(batches, 1 << 19):
            prints = digests(*utf8(block.column("text")), ranks)
            rows = list(zip(block.column("part").to_pylist(), block.column("doc_id").to_pylist(),
                            block.column("text").to_pylist(), block.column("extra").to_pylist(), prints))
            rows = [last, *rows] if last else rows
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
            edited = [a[2][: len(a[2]) - len(a[2]) // 3] + b[2][: len(a[2]) // 3] for a, b in pairs]
            changed = digests(*as_bytes(edited), ranks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[1] for a, _ in pairs], pa.int64()), pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                 pa.array(edited, pa.string()), pa.array([a[4] for a, _ in pairs], pa.binary()), pa.array(changed, pa.binary()),
                 pa.array([likeness(a[4], c) for (a, _), c in zip(pairs, changed)], pa.float64()),
                 pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64())],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _with_successor(documents).mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint binary, "
                                                 "edited_fingerprint binary, near_edited double, near_next double")
