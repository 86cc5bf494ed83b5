"""Language-model scores from a weighted backoff automaton whose counts cover the whole corpus.

The model is a smoothed trigram model. Its automaton has a root and a state for every word and every pair
of words seen in training. A state has an arc for each word seen after it, and a failure arc to the state
of its last word (a word's leads to the root, which has an arc for every word). A text is read once from
left to right: the state is carried along, and the weights of all arcs taken add up to its log-probability.

The counts of a large corpus fit no single machine, and a text needs only those of its own n-grams. So
documents are packed into compressed blocks as they are read; each block lists the n-grams of its texts with its own counts, these are
summed over all blocks in buckets of n-grams, and every block gets back the totals of its n-grams.
From them it builds the part of the automaton that its texts can reach.

A state's words are smoothed by a prior: so many further observations, spread as the shorter context
predicts. The priors are chosen so that training words are most likely when each is left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.llm.textblocks import bound_batches, lower_ascii, mix, slice_hashes, task_input, text_blocks, utf8, word_bounds
from skuforge.session import new_run_location

BLOCK_BYTES = 4 << 20
END = np.uint64(1)
#: Strengths to choose from, for the state of a word and that of a pair.
PRIORS = ((5.0, 100.0, 10_000.0), (2.0, 50.0, 10_000.0))
STRETCH = 512


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end mark after each text, and how many tokens each text has."""
    data, offsets = utf8(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
    starts, ends, before = word_bounds(lower_ascii(data), offsets)
    words = np.insert(slice_hashes(lower_ascii(data), starts, ends), before[1:], END)
    return words, np.diff(before) + 1


def _ngrams(words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Keys of the one, two and three tokens that end at each token; 0 where the text has too few.

    Those of several tokens have 48 bits, so that they take less room on their way."""
    first = np.cumsum(lengths) - lengths
    found = [words]
    for _ in range(2):
        before = np.r_[END, found[-1][:-1]]
        longer = mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & np.uint64(0xFFFFFFFFFFFF0000)
        longer[before == 0] = 0
        longer[first] = 0
        found.append(longer)
    return found


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys or small counts, compressed byte by byte, highest bytes first."""
    return zstandard.compress(keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _pack(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of documents as compressed blocks with max_bytes of text or a little more; a longer text has its own."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(waiting).combine_chunks())
        return pa.record_batch({"texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for part in text_blocks(batches, max_bytes):
        bytes_here = int(utf8(part.column("text"))[1][-1])
        if waiting and size + bytes_here > max_bytes * 5 // 4:
            yield block()
            waiting, size = [], 0
        waiting.append(part)
        size += bytes_here
    if waiting:
        yield block()


def _unpack(texts: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(texts.as_buffer()).read_all()


def corpus_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """(block, bucket, kind, totals, tokens, types): how often each n-gram of a block occurs in the training texts of
    all blocks, in the order of the n-grams' keys. kind 0 is words, 1 pairs, 2 triples. tokens and types are a
    bucket's sums, given once a bucket."""
    bits = np.uint64(64 - buckets.bit_length() + 1)

    def count(block: int, table: pa.Table) -> pa.RecordBatch:
        words, lengths = _words(table.column("text"))
        train = np.repeat(~table.column("held_out").to_numpy(), lengths)
        rows: list[tuple] = []
        for kind, keys in enumerate(_ngrams(words, lengths)):
            distinct, place = np.unique(keys, return_inverse=True)
            own = np.bincount(place[train], minlength=len(distinct))
            bucket = (distinct >> bits).astype(np.int64) if buckets > 1 else np.zeros(len(distinct), np.int64)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows += [(b, kind, _planes(distinct[x:y]), _planes(own[x:y])) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
        bucket, kind, keys, own = zip(*rows)
        return pa.record_batch({"block": pa.array([block] * len(rows), pa.int64()), "bucket": pa.array(bucket, pa.int64()),
                                "kind": pa.array(kind, pa.int64()), "keys": pa.array(keys, pa.binary()), "own": pa.array(own, pa.binary())})

    def count_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block"), batch.column("texts")):
                yield count(block.as_py(), _unpack(texts))

    def total(table: pa.Table) -> pa.Table:
        keys = [_from_planes(x.as_buffer()) for x in table.column("keys")]
        own = np.concatenate([_from_planes(x.as_buffer()) for x in table.column("own")])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, own, len(distinct)).astype(np.int64)
        ends = np.cumsum([len(x) for x in keys])
        rows = table.num_rows
        once = lambda n: pa.array([int(n)] + [0] * (rows - 1), pa.int64())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "kind": table.column("kind"),
                         "totals": pa.array([_planes(sums[place[a:b]]) for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.binary()),
                         "tokens": once(sums.sum()), "types": once((sums > 0).sum())})

    return (blocks.mapInArrow(count_all, "block long, bucket long, kind long, keys binary, own binary")
            .groupBy("bucket", "kind").applyInArrow(total, "block long, bucket long, kind long, totals binary, tokens long, types long"))


@dataclass
class Automaton:
    """States are numbered: 0 the root, then words, then pairs. The root's arcs come first, one for each word."""

    keys: np.ndarray  # source state * number of words + word, sorted, of all arcs but the root's
    arcs: np.ndarray  # the arc of each key
    target: np.ndarray  # the state that an arc leads to
    back: np.ndarray  # the state that a failure arc leads to
    words: int

    def read(self, word: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the arc taken, and the states left by a first and a second failure arc before it (0: none).

        All texts are read side by side. Long ones are cut into stretches: since a state stands for two words at
        most, a stretch that starts two words early at the root is in the right state when it begins. What it
        notes for these two words is overwritten when the stretch before reaches them."""
        ends = np.cumsum(lengths)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = (ends - lengths)[text] + np.maximum(nth * STRETCH - 2, 0)
        size = np.minimum((ends - lengths)[text] + (nth + 1) * STRETCH, ends[text]) - begin
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        taken, once, twice = (np.zeros(len(word), np.int32) for _ in range(3))
        state = np.zeros(len(begin), np.int64)
        for step in range(size[0] if len(size) else 0):
            live = np.searchsorted(-size, -step)  # stretches longer than this
            at, state = begin[:live] + step, state[:live]
            label = word[at]
            arc = label.copy()
            once[at] = twice[at] = 0
            looking = np.flatnonzero(state)
            here = state[looking]
            for left in (once, twice):
                wanted = here * self.words + label[looking]
                place = np.searchsorted(self.keys, wanted)
                hit = self.keys[place] == wanted
                arc[looking[hit]] = self.arcs[place[hit]]
                looking, here = looking[~hit], here[~hit]
                left[at[looking]] = here
                here = self.back[here]
                looking, here = looking[here > 0], here[here > 0]
            taken[at] = arc
            state = self.target[arc]
        return taken, once, twice


def _score(texts: pa.Table, totals: pa.Table, tokens: int, types: int, priors: tuple[tuple[float, ...], ...]) -> pa.Table:
    """Each text's number of tokens and known tokens, its score by words alone, and its score under each setting of
    the priors; `fit` has the sums of the left-out training words, on a block's first row."""
    words, lengths = _words(texts.column("text"))
    rows = sorted((kind, bucket, i) for i, (kind, bucket) in enumerate(zip(totals.column("kind").to_pylist(), totals.column("bucket").to_pylist())))
    counts, places, last = [], [], []
    for n, keys in enumerate(_ngrams(words, lengths)):
        distinct, place = np.unique(keys, return_inverse=True)
        count = np.concatenate([_from_planes(totals.column("totals")[i].as_buffer()) for kind, _, i in rows if kind == n]).astype(np.float64)
        count[distinct == 0] = 0
        where = np.zeros(len(distinct), np.int64)
        where[place] = np.arange(len(place))
        counts.append(count), places.append(place), last.append(where)
    (one, two, three), (word, pair, triple), (_, in_pair, in_triple) = counts, places, last
    size, end = len(one), word[-1]  # the last token of a text is the end mark

    seen, seen3 = np.flatnonzero(two), np.flatnonzero(three)
    after = lambda at: np.where(word[at] == end, 0, 1 + size + pair[at])
    keys = np.r_[(1 + word[in_pair[seen] - 1]) * size + word[in_pair[seen]],
                 (1 + size + pair[in_triple[seen3] - 1]) * size + word[in_triple[seen3]]]
    order = np.argsort(keys)
    automaton = Automaton(np.r_[keys[order], np.iinfo(np.int64).max], size + order,
                          np.r_[np.where((one > 0) & (np.arange(size) != end), 1 + np.arange(size), 0), after(in_pair[seen]), after(in_triple[seen3])],
                          np.r_[np.zeros(1 + size, np.int64), 1 + word[in_pair]], size)
    del keys, order
    taken, once, twice = automaton.read(word, lengths)
    del automaton

    text = np.repeat(np.arange(len(lengths)), lengths)
    per_text = lambda x: np.bincount(text, x, len(lengths))
    root = (one + 1) / (tokens + types + 1)
    first = np.cumsum(lengths) - lengths
    train = np.flatnonzero(np.repeat(~texts.column("held_out").to_numpy(), lengths))
    context, context2 = np.r_[0.0, one[word[:-1]]], np.r_[0.0, two[pair[:-1]]]
    context[first] = context2[first] = 0  # texts start at the root
    less = lambda x: np.maximum(x[train] - 1, 0)
    left_out = [less(x) for x in (two[pair], context, three[triple], context2)]
    alone = root[word[train]]
    lower, before = root[word[in_pair]], one[word[in_pair - 1]]
    shorter_pair, before3, count3 = pair[in_triple[seen3]], two[pair[in_triple[seen3] - 1]], three[seen3]
    scores, fit = [], []
    for a in priors[0]:
        by_pair = (two + a * lower) / (before + a)
        arcs, failure = np.log(np.r_[root, by_pair[seen]]), np.log(np.r_[1.0, a / (one + a)])
        shorter, shorter3 = (left_out[0] + a * alone) / (left_out[1] + a), by_pair[shorter_pair]
        for b in priors[1]:
            weight = np.r_[arcs, np.log((count3 + b * shorter3) / (before3 + b))]
            fail = np.r_[failure, np.log(b / (two + b))]
            scores.append(per_text(weight[taken] + fail[once] + fail[twice]) / np.log(10))
            fit.append(float(np.log((left_out[2] + b * shorter) / (left_out[3] + b)).sum()))
    scores = np.stack(scores, axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1, dtype=np.int32) * len(fit)), pa.array(scores.ravel()))
    return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(lengths),
                     "n_known": pa.array(per_text(one[word] > 0).astype(np.int64)), "base_score": pa.array(per_text(np.log10(root)[word])),
                     "scores": lists, "fit": pa.array([fit] + [None] * (len(lengths) - 1), pa.list_(pa.float64()))})


def score_documents(documents: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES,
                    priors: tuple[tuple[float, ...], tuple[float, ...]] = PRIORS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from the documents that aren't held out. Words are runs without white space, A-Z in
    lower case, and every text ends in an end mark that counts as a token. base_score is the
    log10-probability by word frequencies alone (add-one), score that by the trigram model, with the best of the
    given priors. Null and empty texts consist of the end mark. Repeated rows count and are scored as often as they
    occur; an empty table gives an empty result. Intermediate counts are written to the cluster's shared folder."""
    spark = documents.sparkSession
    bound_batches(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = new_run_location(spark, "lm-scores")
    rows = task_input(documents, F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"))
    packed = rows.mapInArrow(lambda batches: _pack(batches, block_bytes), "texts binary")
    packed.select(F.monotonically_increasing_id().alias("block"), "texts").write.parquet(f"{place}/texts")
    blocks = spark.read.parquet(f"{place}/texts")
    buckets = 1 << max(0, int(size // block_bytes // 2).bit_length())
    corpus_counts(blocks, buckets).write.parquet(f"{place}/counts")
    counts = spark.read.parquet(f"{place}/counts")
    tokens, types = counts.where("kind = 0").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = int(tokens or 0), int(types or 0)
    blocks.groupBy("block").cogroup(counts.select("block", "bucket", "kind", "totals").groupBy("block")).applyInArrow(
        lambda texts, totals: _score(_unpack(texts.column("texts")[0]), totals, tokens, types, priors),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, scores array<double>, fit array<double>",
    ).write.parquet(f"{place}/scores")
    found = spark.read.parquet(f"{place}/scores")
    fit = found.where("fit IS NOT NULL").agg(*(F.sum(F.get("fit", F.lit(i))) for i in range(len(priors[0]) * len(priors[1])))).first()
    best = int(np.argmax([x or 0.0 for x in fit]))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
                        F.get("scores", F.lit(best)).alias("score"))
