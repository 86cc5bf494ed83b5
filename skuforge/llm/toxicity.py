"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, all of which share a bounded table of vectors
by hash, so an unseen misspelling still has most of the vectors of the word it stands for. The
vectors of a passage are averaged and a linear softmax gives its probability of being toxic. The
vectors and the softmax are trained together with numpy. A document is as toxic as its worst
passage: long texts are read in short overlapping passages, so that one insult isn't averaged away.
Long runs of letters, as in scripts without spaces, are read as several overlapping words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.llm.classify import as_bytes, labelled_sample, score_texts
from skuforge.llm.slicetokens import gather
from skuforge.llm.textblocks import lower_ascii, slice_hashes

WIDTH = 8
TABLE_BITS = 17
GRAMS = (3, 4, 5)
LONGEST = 24
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[48:58] = _LETTER[128:] = True
_LETTER[list(b"@$*")] = True


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of all subwords in word order, the number of subwords before each word's first, and
    the number of words before each offset. White space and signs stand for a word's edges.

    A run of over LONGEST bytes gives words of that size, one starting every half of it; the last may be shorter."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    data = lower_ascii(data)
    letter = _LETTER[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = letter[1:] != letter[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1][letter[cuts[:-1]]], cuts[1:][letter[cuts[:-1]]]
    step = LONGEST // 2
    number = np.maximum(-(-(ends - starts - LONGEST) // step), 0) + 1
    starts = np.repeat(starts, number) + (np.arange(int(number.sum())) - np.repeat(np.cumsum(number) - number, number)) * step
    ends = np.minimum(starts + LONGEST, np.repeat(ends, number))
    sizes = ends - starts
    # Each word between two edge marks, then its n-grams by start position, then the whole word.
    padded = np.zeros(int((sizes + 2).sum()), np.uint8)
    begin = np.cumsum(sizes + 2) - sizes - 2
    padded[np.repeat(begin + 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))] = gather(data, starts, sizes)
    places, lengths, words = [], [], []
    for n in GRAMS:
        count = np.maximum(sizes + 3 - n, 0)
        places.append(np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(int(count.sum())))
        lengths.append(np.full(len(places[-1]), n))
        words.append(np.repeat(np.arange(len(starts)), count))
    places.append(begin)
    lengths.append(sizes + 2)
    words.append(np.arange(len(starts)))
    place, length, word = (np.concatenate(x) for x in (places, lengths, words))
    order = np.argsort(word, kind="stable")
    slots = (slice_hashes(padded, place, place + length) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)[order]
    return slots, np.r_[0, np.cumsum(np.bincount(word, minlength=len(starts)))], np.searchsorted(starts, offsets)


def _passages(before: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-but-one word of each passage, and its text: `words` words, starting every half of that."""
    counts = np.diff(before)
    step = max(1, words // 2)
    number = np.maximum(-(-(counts - step) // step), 1) * (counts > 0)
    text = np.repeat(np.arange(len(counts)), number)
    first = before[text] + (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * step
    return first, np.minimum(first + words, before[text + 1]), text


@dataclass
class ToxicityModel:
    """The softmax applied to each subword's vector: averaging a passage's vectors and then applying it
    gives the same as averaging these weights."""

    weights: np.ndarray
    bias: float
    words: int

    def passage_logits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, upto, before = word_grams(data, offsets)
        first, last, text = _passages(before, self.words)
        sums = np.r_[0.0, np.cumsum(self.weights[slots], dtype=np.float64)]
        a, b = upto[first], upto[last]
        return (sums[b] - sums[a]) / np.maximum(b - a, 1) + self.bias, text

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits, text = self.passage_logits(data, offsets)
        worst = np.full(len(offsets) - 1, -30.0)
        np.maximum.at(worst, text, logits)
        return 1 / (1 + np.exp(-np.clip(worst, -30, 30)))


def _all_grams(texts: list[str], at_once: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """word_grams of many texts, some at a time to save memory."""
    slots, upto, before = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for at in range(0, len(texts), at_once):
        found = word_grams(*as_bytes(texts[at : at + at_once]))
        slots.append(found[0].astype(np.int32))
        upto.append(found[1][1:] + upto[-1][-1])
        before.append(found[2][1:] + before[-1][-1])
    return np.concatenate(slots), np.concatenate(upto), np.concatenate(before)


def train(texts: list[str], labels: np.ndarray, words: int = 6, rounds: int = 8, seed: int = 5) -> ToxicityModel:
    """Fit subword vectors and softmax. The first rounds take random passages under their document's
    label; later ones take each toxic document's worst passage, and of clean documents the worst and
    some random ones. Without texts of both labels every score is 0 (no toxic texts) or 1."""
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS), 30.0 if labels.sum() else -30.0, words)
    random = np.random.default_rng(seed)
    slots, upto, before = _all_grams(texts)
    first, last, text = _passages(before, words)
    start, size = upto[first], upto[last] - upto[first]
    vectors = random.normal(0, 0.1, (1 << TABLE_BITS, WIDTH))
    squares = np.full(1 << TABLE_BITS, 1e-6)
    out, bias, out_squares = random.normal(0, 1, WIDTH), 0.0, 1e-6
    for turn in range(rounds):
        order = random.permutation(len(text))
        if turn >= 2:
            sums = np.r_[0.0, np.cumsum((vectors @ out)[slots])]
            logits = (sums[start + size] - sums[start]) / np.maximum(size, 1)
            order = order[np.argsort(-logits[order], kind="stable")]
        rank = np.empty(len(text), np.int64)  # of each passage in its document
        by_text = order[np.argsort(text[order], kind="stable")]
        heads = np.r_[0, np.cumsum(np.bincount(text, minlength=len(texts)))]
        rank[by_text] = np.arange(len(text)) - heads[text[by_text]]
        toxic = labels[text] == 1
        chosen = np.flatnonzero(np.where(toxic, rank < (12 if turn < 2 else 1), (rank < 4) | (random.random(len(text)) < 0.05)))
        share = toxic[chosen].mean()
        for batch in np.array_split(random.permutation(chosen), max(1, len(chosen) // 128)):
            n = np.maximum(size[batch], 1)
            grams = gather(slots, start[batch], size[batch])
            owner = np.repeat(np.arange(len(batch)), size[batch])
            mean = np.stack([np.bincount(owner, vectors[grams, i], len(batch)) for i in range(WIDTH)], axis=1) / n[:, None]
            y = toxic[batch]
            error = (1 / (1 + np.exp(-np.clip(mean @ out + bias, -30, 30))) - y) * np.where(y, 0.5 / share, 0.5 / (1 - share))
            used, place = np.unique(grams, return_inverse=True)
            pull = np.bincount(place, (error / n)[owner], len(used))
            slope, out_slope = pull[:, None] * out, mean.T @ error / len(batch)
            squares[used] += (slope**2).mean(1)
            vectors[used] -= 0.3 * slope / np.sqrt(squares[used])[:, None]
            out_squares += (out_slope**2).mean()
            out -= 0.1 * out_slope / np.sqrt(out_squares)
            bias -= 0.05 * error.mean()
    return ToxicityModel((vectors @ out).astype(np.float32), float(bias), words)


def fit_toxicity(documents: DataFrame, labels: DataFrame, train_rows: Column, limit: int = 3000) -> ToxicityModel:
    """Train on up to `limit` labelled documents whose doc_id meets the condition `train_rows`.

    Without texts of both labels the model warns and gives every text one score (see `train`)."""
    return train(*labelled_sample(documents, labels, "toxic", train_rows, limit, max_bytes=3000, fill=True, both=False))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *columns: str | Column) -> DataFrame:
    """doc_id, the given columns and `score`: the probability (0 to 1) that a text is toxic.

    Null, empty and wordless texts score 0. Repeated rows and null ids keep their rows; an empty
    table gives an empty result."""
    return score_texts(documents, model, *columns).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))
