"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Text is cut into tokens: runs of letters, of digits, of one white space kind or of other signs. Each
token has a sparse random index vector made from its hash. A token's word vector is the sum of the
index vectors of its neighbours in the training texts, so tokens used alike have like vectors. Tokens
share a bounded table of vectors by hash. A document is the average and the length of its word and
index vectors, with the average of its tokens' shapes. A network with one hidden layer, trained with
numpy on a bounded sample, scores it, and a temperature fitted on texts held back from training
calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.llm.classify import as_bytes, labelled_sample, score_texts
from skuforge.llm.textblocks import slice_hashes

WIDTH = 64
TABLE_BITS = 15
NONZERO = 4
#: Kinds of bytes: white space, digit, lower-case letter, upper-case letter, other sign, byte of a non-ASCII character.
_KIND = np.full(256, 4, np.int64)
_KIND[list(b" \t\n\v\f\r")] = 0
_KIND[48:58], _KIND[97:123], _KIND[65:91], _KIND[128:] = 1, 2, 3, 5
_GROUP = np.array([0, 1, 2, 2, 3, 2])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of each token, and the number of tokens before each offset. White space gives no tokens."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros((0, 8), np.float32), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    group = _GROUP[kind]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = group[1:] != group[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    word = group[starts] > 0
    starts, ends = starts[word], ends[word]
    lower = np.where(kind == 3, data + 32, data).astype(np.uint8)
    hashes = slice_hashes(lower, starts, ends)
    upper = np.r_[0, np.cumsum(kind == 3)]
    capitals = (upper[ends] - upper[starts]) / np.maximum(ends - starts, 1)
    group = group[starts]
    same = np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)]
    before2 = np.r_[[False, False], hashes[2:] == hashes[:-2]][: len(hashes)]
    shapes = np.stack([group == 1, group == 2, group == 3, capitals > 0.99, np.minimum(ends - starts, 12) / 12,
                       same, before2, (group == 3) & (ends - starts > 1)], axis=1).astype(np.float32)
    return hashes, shapes, np.searchsorted(starts, offsets)


def _index_vectors(rows: int) -> np.ndarray:
    """The table's sparse random vectors: NONZERO entries of +1 or -1 each."""
    random = np.random.default_rng(7)
    table = np.zeros((rows, WIDTH), np.float32)
    for _ in range(NONZERO):
        table[np.arange(rows), random.integers(0, WIDTH, rows)] += random.choice([-1.0, 1.0], rows)
    return table


def _pool(vectors: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The average vector of each text (zero without tokens)."""
    sums = np.zeros((len(before) - 1, vectors.shape[1]), np.float64)
    some = np.flatnonzero(np.diff(before) > 0)
    if len(some):
        sums[some] = np.add.reduceat(vectors, before[:-1][some], axis=0, dtype=np.float64)
    return sums / np.maximum(np.diff(before), 1)[:, None]


@dataclass
class QualityModel:
    """A trained classifier of a few megabytes, sent with the tasks."""

    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hashes, shapes, before = tokens(data, offsets)
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        pooled = _pool(np.concatenate([self.words[slots], shapes], axis=1), before)
        length = np.log1p(np.diff(before))[:, None] / 10
        spread = np.linalg.norm(pooled[:, :WIDTH], axis=1, keepdims=True)
        return np.concatenate([pooled, spread, length], axis=1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(data, offsets)) / self.temperature, -30, 30)))


def train(texts: list[str], labels: np.ndarray, hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Fit word vectors, network and temperature. Without texts of both labels the score is their share of ones
    (one half without texts)."""
    rows = 1 << TABLE_BITS
    index = _index_vectors(rows)
    words = index.copy()
    for at in range(0, len(texts), 500):  # add the index vectors of both neighbours
        hashes, _, before = tokens(*as_bytes(texts[at : at + 500]))
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        inner = np.ones(len(slots), dtype=bool)
        inner[before[:-1][before[:-1] < len(slots)]] = False
        here = np.flatnonzero(inner)
        for a, b in ((slots[here], slots[here - 1]), (slots[here - 1], slots[here])):
            pairs, counts = np.unique(a * rows + b, return_counts=True)
            order = pairs // rows
            first = np.flatnonzero(np.r_[True, order[1:] != order[:-1]]) if len(order) else order
            if len(first):
                words[order[first]] += np.add.reduceat(index[pairs % rows] * counts[:, None].astype(np.float32), first)
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-6)
    size = WIDTH + 10
    model = QualityModel(words, np.zeros(size), np.ones(size), [np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        model.layers[3] = np.array(np.log(share / (1 - share)))
        return model
    x = np.concatenate([model.features(*as_bytes(texts[at : at + 500])) for at in range(0, len(texts), 500)])
    random = np.random.default_rng(3)
    held = random.random(len(x)) < 0.15
    fit, y = np.flatnonzero(~held), labels.astype(float)
    model.mean, model.scale = x[fit].mean(0), x[fit].std(0) + 1e-3
    x = (x - model.mean) / model.scale
    weight = np.where(y == 1, 0.5 / max(y[fit].mean(), 1e-3), 0.5 / max(1 - y[fit].mean(), 1e-3))
    params = [random.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            step += 1
            inner = np.maximum(x[batch] @ params[0] + params[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -30, 30))) - y[batch]) * weight[batch] / len(batch)
            back = np.outer(error, params[2]) * (inner > 0)
            slopes = [x[batch].T @ back + 1e-4 * params[0], back.sum(0), inner.T @ error + 1e-4 * params[2], error.sum()]
            for i, slope in enumerate(slopes):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                params[i] = params[i] - 3e-3 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.layers = params
    if len(np.unique(y[held])) == 2:
        logits = np.maximum(x[held] @ params[0] + params[1], 0) @ params[2] + params[3]
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in choices])])
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, train_rows: Column, limit: int = 4000) -> QualityModel:
    """Train on up to `limit` labelled documents whose doc_id meets the condition `train_rows`.

    Without texts of both labels the model warns and gives every text one score (see `train`)."""
    return train(*labelled_sample(documents, labels, "quality", train_rows, limit, fill=True, both=False))


def score_quality(documents: DataFrame, model: QualityModel, *columns: str | Column) -> DataFrame:
    """doc_id, the given columns and `score`: the calibrated probability (0 to 1) that a text is good.

    Null, empty and blank texts are scored as documents without tokens. Repeated rows and null ids
    keep their rows; an empty table gives an empty result."""
    return score_texts(documents, model, *columns).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))
