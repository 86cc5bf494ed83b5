"""Phrases whose words occur together more often than their parts would suggest, by language.

Most phrases of a corpus are rare, so counting all of them exactly would take more room than the texts. Three
passes avoid that:

1. Phrases are counted by hash in a large table of small counters, dealt to shards. Several phrases may share a
   counter, so it is never below the count of any of them.
2. Phrases whose counter and all of whose parts' counters reach the threshold are candidates: no phrase
   that is frequent enough can be missing. Each task packs those that it meets into a few rows, which are merged by hash.
3. Candidates go to all tasks as double-array tries over words. Each text position holds a state, and all states
   of a block of texts advance together, a word at a time. States reached are counted, and tasks' counts are summed.

Tries are of bounded size. If the candidates need more of them than go into one pass, there are more passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuforge.llm.linededup import BloomFilter
from skuforge.llm.slicetokens import gather
from skuforge.llm.textblocks import bound_batches, lower_ascii, mix, slice_hashes, text_blocks, utf8
from skuforge.session import new_run_location

LONGEST = 4
CELL_BITS = 24
SHARD_BYTES = 1 << 29
FILTER_BYTES = 32 << 20
TRIE_PHRASES = 250_000
TRIES_AT_ONCE = 8
REMEMBERED = 1 << 20
WAITING = 1 << 17
PART_PLACES = 1 << 14
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a block of texts: hashes, places in the data, pieces between marks and their text's language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    language: np.ndarray

    def together(self, at: np.ndarray, length: int) -> np.ndarray:
        """Those places from which a phrase of that length stays within its piece."""
        at = at[at + length <= len(self.piece)]
        return at[self.piece[at + length - 1] == self.piece[at]]

    def longer(self, keys: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Keys of phrases of that length at the given places, from those of all phrases one word shorter."""
        return mix(keys[at] * _STEP + self.hashes[at + length - 1])


def read_words(block: pa.RecordBatch) -> Words:
    data, offsets = utf8(block.column("text"))
    data = lower_ascii(data)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = (kind[1:] > 0) | (kind[:-1] > 0)
    edge[offsets] = True
    starts, ends = np.flatnonzero((kind == 0) & edge[:-1]), np.flatnonzero((kind == 0) & edge[1:]) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    languages = block.column("language").to_numpy(zero_copy_only=False).view(np.uint64)[text]
    return Words(data, starts, ends, slice_hashes(data, starts, ends), np.cumsum(kind == 2)[starts] + text, languages)


def _texts(documents: DataFrame) -> DataFrame:
    named = F.coalesce(F.col("lang"), F.lit("und"))
    return documents.select(F.xxhash64(named).alias("language"), named.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _likely_cells(texts: DataFrame, threshold: int, bits: int) -> DataFrame:
    """(cells): the counters that reach the threshold, packed as 64-bit numbers; there are 2**bits counters."""
    shift, inner = np.uint64(64 - bits), (1 << CELL_BITS) - 1
    shards = 1 << (bits - CELL_BITS)

    def send(waiting: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(waiting), return_counts=True)
        cuts = np.searchsorted(cells >> np.uint64(CELL_BITS), np.arange(shards + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[i], cuts[i + 1]) for i in used]
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array([(cells[p] & np.uint64(inner)).astype("<u4").tobytes() for p in parts], pa.binary()),
             pa.array([np.minimum(counts[p], 255).astype(np.uint8).tobytes() for p in parts], pa.binary())], ["shard", "cells", "counts"])

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for block in text_blocks(batches):
            words = read_words(block)
            keys, at = mix(words.language * _STEP + words.hashes), np.arange(len(words.hashes))
            for length in range(2, LONGEST + 1):
                at = words.together(at, length)
                found = words.longer(keys, at, length)
                waiting.append(found >> shift)
                keys = np.zeros(len(keys), np.uint64)
                keys[at] = found
            if sum(map(len, waiting)) > 1 << 21:
                yield send(waiting)
                waiting = []
        if waiting:
            yield send(waiting)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, *packed in zip(batch.column("shard").to_pylist(), batch.column("cells"), batch.column("counts")):
                place, counts = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, ("<u4", np.uint8)))
                if shard not in tables:
                    tables[shard] = np.zeros(1 << CELL_BITS, np.uint8)
                total = tables[shard]
                total[place] = np.minimum(total[place].astype(np.uint16) + counts, 255)
        for shard, total in tables.items():
            likely = np.flatnonzero(total >= threshold).astype(np.uint64) | np.uint64(shard << CELL_BITS)
            for at in range(0, len(likely), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array([likely[at : at + (1 << 20)].tobytes()], pa.binary())], ["cells"])

    return texts.mapInArrow(listed, "shard long, cells binary, counts binary").repartition(shards, "shard").mapInArrow(summed, "cells binary")


def _candidates(texts: DataFrame, likely_cells: np.ndarray, bits: int) -> DataFrame:
    """(lang, phrase): distinct phrases of two words or more that are in the filter together with all their parts.

    Tasks send their phrases packed by shard and language, and remember up to REMEMBERED of them, so as not to send these again."""
    shared = texts.sparkSession.sparkContext.broadcast(likely_cells)
    shift, shards = np.uint64(64 - bits), 1 << (bits - CELL_BITS)

    def send(waiting: list[tuple[np.ndarray, ...]], names: dict[int, str]) -> pa.RecordBatch:
        keys, languages, sizes, text = map(np.concatenate, zip(*waiting))
        order = np.lexsort((keys, languages))
        text = gather(text, (np.cumsum(sizes) - sizes)[order], sizes[order])
        keys, languages, stops = keys[order], languages[order], np.cumsum(sizes[order])
        text[stops - 1] = 10  # no phrase has a line end
        shard = (keys >> np.uint64(64 - bits + CELL_BITS)).astype(np.int64)
        heads = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (languages[1:] != languages[:-1])][: len(keys)])
        ends = np.r_[heads[1:], len(keys)][: len(heads)]
        places = np.r_[0, stops]
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[heads]), pa.array([names[k] for k in languages[heads].tolist()], pa.string()),
             pa.array([keys[a:b].tobytes() for a, b in zip(heads, ends)], pa.binary()),
             pa.array([text[places[a] : places[b]].tobytes() for a, b in zip(heads, ends)], pa.binary())], ["shard", "lang", "keys", "phrases"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, written = BloomFilter(shared.value), np.zeros(0, np.uint64)
        waiting: list[tuple[np.ndarray, ...]] = []
        names: dict[int, str] = {}
        for block in text_blocks(batches):
            words = read_words(block)
            # All words with one blank after each, so that a phrase is one run of bytes.
            sizes = words.ends - words.starts + 1
            stops = np.cumsum(sizes)
            spaced = gather(np.r_[words.data, np.uint8(32)], words.starts, sizes)
            spaced[stops - 1] = 32
            keys, at = mix(words.language * _STEP + words.hashes), np.arange(len(words.hashes))
            likely = np.ones(len(keys), bool)
            names |= dict(zip(block.column("language").to_numpy(zero_copy_only=False).view(np.uint64).tolist(), block.column("lang").to_pylist()))
            for length in range(2, LONGEST + 1):
                at = words.together(at, length)
                at = at[likely[at] & likely[at + 1]]
                found = words.longer(keys, at, length)
                has = known.has(mix(found >> shift))
                at, found = at[has], found[has]
                keys, likely = np.zeros(len(keys), np.uint64), np.zeros(len(keys), bool)
                keys[at], likely[at] = found, True
                distinct, first = np.unique(found, return_index=True)
                place, fresh = _unseen(written, distinct)
                written = np.insert(written, place, distinct[fresh])
                new = at[first[fresh]]
                begin = stops[new] - sizes[new]
                size = stops[new + length - 1] - begin
                waiting.append((distinct[fresh], words.language[new], size, gather(spaced, begin, size)))
            if sum(len(x[0]) for x in waiting) > WAITING:
                yield send(waiting, names)
                waiting = []
            if len(written) > REMEMBERED:
                written = np.zeros(0, np.uint64)
        if waiting:
            yield send(waiting, names)

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for lang, *packed in zip(batch.column("lang").to_pylist(), batch.column("keys"), batch.column("phrases")):
                keys, text = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, (np.uint64, np.uint8)))
                place, fresh = _unseen(seen, keys)
                seen = np.insert(seen, place, keys[fresh])
                stops = np.flatnonzero(text == 10)
                starts = np.r_[0, stops[:-1] + 1][fresh]
                size = stops[fresh] - starts
                phrases = pa.LargeStringArray.from_buffers(
                    len(size), pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64)), pa.py_buffer(gather(text, starts, size)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(size), pa.string()), phrases.cast(pa.string())], ["lang", "phrase"])

    packed = texts.mapInArrow(run, "shard long, lang string, keys binary, phrases binary")
    return packed.repartition(shards, "shard").mapInArrow(merged, "lang string, phrase string")


def _unseen(seen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys are not among those seen, and where these belong. Both are in order, without repeats."""
    place = np.searchsorted(seen, keys)
    fresh = np.flatnonzero(place == np.searchsorted(seen, keys, side="right"))
    return place[fresh], fresh


@dataclass
class Trie:
    """A double-array trie. From state s symbol c leads to state base[s] + c, if check there names s. State 0 is the start.

    A word is its hash's place in `words`, read as two symbols, its higher and its lower half: few symbols leave few gaps.
    The first word of a path is its language."""

    words: np.ndarray
    base: np.ndarray
    check: np.ndarray

    def read(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words, or -1 for words that are in no phrase."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word, or -1."""
        bits = half_bits(len(self.words))
        at = np.flatnonzero(words >= 0)
        here, found = states[at], np.full(len(states), -1)
        for shift, mask in ((bits, -1), (0, (1 << bits) - 1)):
            to = self.base[here] + (words[at] >> shift & mask)
            fits = self.check[to] == here
            at, here = at[fits], to[fits]
        found[at] = here
        return found

    def count(self, words: Words) -> np.ndarray:
        """How often each state is reached, starting at every word. States of languages count all words."""
        counts = np.zeros(len(self.check), np.int64)
        if not len(words.hashes):
            return counts
        places, at = self.read(words.hashes), np.arange(len(words.hashes))
        states = self.step(np.zeros(len(at), np.int64), self.read(words.language))
        for length in range(1, LONGEST + 2):
            at, states = at[states >= 0], states[states >= 0]
            counts += np.bincount(states, minlength=len(counts))
            if length > LONGEST:
                break
            here = at + length <= len(words.piece)
            here[here] = words.piece[at[here] + length - 1] == words.piece[at[here]]
            at, states = at[here], states[here]
            states = self.step(states, places[at + length - 1])
        return counts


def build_trie(paths: np.ndarray, lengths: np.ndarray) -> tuple[Trie, np.ndarray]:
    """The trie of distinct paths of word hashes, one a row, and the state at the end of each."""
    used = np.arange(paths.shape[1]) < lengths[:, None]
    words = np.unique(paths[used])
    bits = half_bits(len(words))
    places = np.searchsorted(words, np.where(used, paths, words[0]))
    node, ends = np.zeros(len(paths), np.int64), np.zeros(len(paths), np.int64)
    parents, symbols, number = [], [], 1
    for level in range(2 * paths.shape[1]):
        live = np.flatnonzero(lengths > level // 2)
        place = places[live, level // 2]
        edges, which = np.unique(node[live] << bits | (place & (1 << bits) - 1 if level % 2 else place >> bits), return_inverse=True)
        parents.append(edges >> bits)
        symbols.append(edges & (1 << bits) - 1)
        node[live] = number + which
        number += len(edges)
    parent, symbol = np.concatenate(parents), np.concatenate(symbols)
    base, size = _spread(parent, symbol, number, 1 << bits)
    state = np.r_[0, base[parent] + symbol]
    by_state, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    by_state[state] = base
    check[state[1:]] = state[parent]
    return Trie(words, by_state, check), state[node]


def half_bits(words: int) -> int:
    return max(1, (max(words - 1, 1).bit_length() + 1) // 2)


def _spread(parent: np.ndarray, symbol: np.ndarray, nodes: int, width: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two nodes' successors share a place, and the number of places.

    Nodes with most successors come first. Many try random bases at a time; those that fit keep theirs. What doesn't fit
    after some turns gets new places at the end."""
    order = np.argsort(parent, kind="stable")
    owner, first, number = np.unique(parent[order], return_index=True, return_counts=True)
    size = 3 * len(parent) + 4 * width
    taken, claim = np.zeros(size, bool), np.zeros(size, np.int64)
    taken[0] = True
    base, random, late = np.zeros(nodes, np.int64), np.random.default_rng(0), []
    turn = np.argsort(-number, kind="stable")
    cuts = np.searchsorted(np.cumsum(number[turn]), np.arange(0, len(parent) + size // 20, size // 20))
    for a, b in zip(cuts, np.r_[cuts[1:], len(turn)]):
        open_ = turn[a:b]
        for _ in range(60):
            if not len(open_):
                break
            count = number[open_]
            heads = np.cumsum(count) - count
            edges = symbol[order[np.repeat(first[open_] - heads, count) + np.arange(int(count.sum()))]]
            tried = random.integers(0, size - width, len(open_))
            place, mine = np.repeat(tried, count) + edges, np.repeat(np.arange(len(open_)), count)
            claim[place] = mine
            fits = np.logical_and.reduceat(~taken[place] & (claim[place] == mine), heads)
            taken[place[fits[mine]]] = True
            base[owner[open_[fits]]] = tried[fits]
            open_ = open_[~fits]
        late.append(open_)
    rest = np.concatenate(late) if late else np.zeros(0, np.int64)
    base[owner[rest]] = size + np.arange(len(rest)) * width
    return base, size + (len(rest) + 1) * width


def _tries(phrases: DataFrame, number: int) -> DataFrame:
    """(trie, lang, phrase, place, words, base, check, ends): a place for each phrase; the arrays are in one row of each trie.
    `ends` has the state at each place.

    A language as a whole is the phrase ''."""

    def build(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table.column("phrase").combine_chunks())
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        word = data != 32
        starts = np.flatnonzero(word & (edge[:-1] | np.r_[True, ~word[:-1]]))
        ends = np.flatnonzero(word & (edge[1:] | np.r_[~word[1:], True])) + 1
        hashes = slice_hashes(data, starts, ends)
        before = np.searchsorted(starts, offsets)
        languages = table.column("language").to_numpy().view(np.uint64)
        lengths = np.diff(before)
        paths = np.zeros((len(lengths), 1 + LONGEST), np.uint64)
        paths[:, 0] = languages
        paths[:, 1:][np.arange(LONGEST) < lengths[:, None]] = hashes
        trie, states = build_trie(paths, lengths + 1)
        ends = np.unique(states)
        once = lambda x: pa.array([x.tobytes()] + [None] * (table.num_rows - 1), pa.binary())
        return pa.table({"trie": table.column("trie"), "lang": table.column("lang"), "phrase": table.column("phrase"), "place": pa.array(np.searchsorted(ends, states)),
                         "words": once(trie.words), "base": once(trie.base), "check": once(trie.check), "ends": once(ends)})

    first = F.element_at(F.split("phrase", " "), 1)
    dealt = phrases.withColumn("trie", F.pmod(F.xxhash64("lang", first), F.lit(number))).withColumn("language", F.xxhash64("lang"))
    whole = dealt.select("trie", "lang", "language").distinct().withColumn("phrase", F.lit(""))
    return dealt.unionByName(whole).groupBy("trie").applyInArrow(
        build, "trie long, lang string, phrase string, place long, words binary, base binary, check binary, ends binary")


def _trie_counts(texts: DataFrame, tries: dict[int, tuple[Trie, np.ndarray]]) -> DataFrame:
    """(trie, place, n): how often each phrase occurs in all texts. tries: each trie with its phrases' states.

    A task adds up its counts and sends them in runs of PART_PLACES, which are then added run by run."""
    shared = texts.sparkSession.sparkContext.broadcast(tries)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros(len(trie.check), np.int64) for i, (trie, _) in shared.value.items()}
        for block in text_blocks(batches):
            words = read_words(block)
            for i, (trie, _) in shared.value.items():
                sums[i] += trie.count(words)
        for i, (_, ends) in shared.value.items():
            counts = sums.pop(i)[ends]
            starts = [at for at in range(0, len(counts), PART_PLACES) if counts[at : at + PART_PLACES].any()]
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(
                [counts[at : at + PART_PLACES].tobytes() for at in starts], pa.binary())], ["trie", "start", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for trie, start, counts in zip(batch.column("trie").to_pylist(), batch.column("start").to_pylist(), batch.column("counts")):
                sums[trie, start] = sums.get((trie, start), 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for (trie, start), counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), trie)), pa.array(start + np.arange(len(counts))), pa.array(counts)],
                                             ["trie", "place", "n"])

    return texts.mapInArrow(count, "trie long, start long, counts binary").repartition("trie", "start").mapInArrow(add, "trie long, place long, n long")


def phrase_counts(documents: DataFrame, threshold: int = 30, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """(lang, phrase, n) with exact counts for all phrases of two to four words that occur `threshold` (1 to 255) times or more
    in a language, and for all their words; rarer ones may be among them. The phrase '' has the number of all words."""
    spark = documents.sparkSession
    bound_batches(spark)
    texts = _texts(documents)
    size = int(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    bits = CELL_BITS + max(4, (size // SHARD_BYTES).bit_length())
    place = new_run_location(spark, "phrases")
    _likely_cells(texts, threshold, bits).write.parquet(f"{place}/cells")
    cells = spark.read.parquet(f"{place}/cells")
    number = int(cells.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) // 8
    words = min(FILTER_BYTES // 8, 1 << max(10, (number // 4).bit_length()))
    known = BloomFilter(np.zeros(words, np.uint64))
    for row in cells.toLocalIterator():
        known.add(mix(np.frombuffer(row.cells, np.uint64)))
    _candidates(texts, known.words, bits).write.parquet(f"{place}/candidates")
    phrases = spark.read.parquet(f"{place}/candidates")
    phrases = phrases.unionByName(phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct())
    tries = -(-phrases.count() // trie_phrases)
    _tries(phrases, max(1, tries)).write.parquet(f"{place}/tries")
    states = spark.read.parquet(f"{place}/tries")
    if not tries:
        return states.select("lang", "phrase", F.lit(0).cast("long").alias("n"))
    for at in range(0, tries, TRIES_AT_ONCE):
        rows = states.where(F.col("base").isNotNull() & F.col("trie").between(at, at + TRIES_AT_ONCE - 1)).select("trie", "words", "base", "check", "ends").collect()
        found = {r.trie: (Trie(np.frombuffer(r.words, np.uint64), np.frombuffer(r.base, np.int32), np.frombuffer(r.check, np.int32)),
                          np.frombuffer(r.ends, np.int64)) for r in rows}
        _trie_counts(texts, found).write.parquet(f"{place}/counts/{at}")
    counts = spark.read.parquet(*(f"{place}/counts/{at}" for at in range(0, tries, TRIES_AT_ONCE)))
    return states.join(counts, ["trie", "place"]).groupBy("lang", "phrase").agg(F.max("n").alias("n"))


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, threshold: int = 30, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `most` highest-scoring phrases of two to four words.

    Words are runs without blanks, with A-Z in lower case; phrases don't cross punctuation or line ends. a, l and r
    count the phrase and its two parts, n all words. score is 2000000 * a / (l + r), rounded down, for the cut that gives
    the least. Phrases below the threshold are left out, and so are those that a longer one covers to 80 % or more. Ties
    go to the more frequent phrase, then to the first in code-point order. Documents without a language
    are `und`; null texts are empty; repeated rows count as often as they occur; an empty table gives an empty result."""
    counts = phrase_counts(documents, threshold).checkpoint()
    exact = lambda x: F.col(x).cast("decimal(20,0)")
    frequent = counts.where((F.col("n") >= threshold) & F.col("phrase").contains(" ")).select(
        "lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = frequent.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut", _part("words", F.lit(1), F.col("cut")).alias("left"),
        _part("words", F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    named = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    scored = cuts.join(named("left", "l"), ["lang", "left"]).join(named("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(cast(a AS decimal(20,0)) * 2000000BD) div cast(l + r AS decimal(20,0))"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")
    inner = F.array(*(F.struct(F.lit(start).alias("start"), F.lit(length).alias("length"))
                      for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)))
    covered = frequent.where(F.size("words") > 2).withColumn("part", F.explode(inner)).where(
        (F.col("part.length") < F.size("words")) & (F.col("part.start") + F.col("part.length") - 1 <= F.size("words"))).groupBy(
        "lang", _part("words", F.col("part.start"), F.col("part.length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
