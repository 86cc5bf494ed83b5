"""Groups of spelling variants: each word's links to words that differ from it by one edit.

Words one edit apart are found by composing three automata: the vocabulary, a transducer that makes exactly one
edit, and the vocabulary again. The vocabulary is a minimised acceptor, so states stand for sets of
endings, and two paths that meet in one state need no further steps one by one.

The composition is split by initial state. Two words one edit apart share their first half or their last half,
halves being those of the shorter word. So each word is listed under its halves, once read forwards and once
backwards, and words under the same half form a part of the vocabulary with its own initial state, from
which all its words go on. Parts are gathered into acceptors of bounded size.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.llm.textblocks import bound_batches, task_input
from skuforge.session import shared_folder

PART_WORDS = 1 << 16
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(65, 91)}


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3, slip: int = 97) -> DataFrame:
    """(word, n): how often each word occurs in all texts, for words of at least that length and count.

    Words are runs of Latin letters with A-Z in lower case. Where crc32 of `<doc_id>:<word>` is a multiple of `slip`, the
    word lacks one letter, in a place that the crc32 also gives: these stand for slips of the keyboard. Null ids
    read as empty, null texts have no words, and repeated rows count as often as they occur."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def send() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                prefix = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(_RUN.findall(text.as_py().translate(_LOWER))).items():
                    code = zlib.crc32(word.encode(), prefix)
                    if code % slip == 0:
                        at = code % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= least_length:
                        counts[word] += n
                if len(counts) > 1 << 19:
                    yield send()
        if counts:
            yield send()

    rows = task_input(documents, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@dataclass
class Acceptor:
    """A minimised acceptor of a set of words, each with an initial state of its own.

    Transitions are sorted by state and symbol; `below` counts the words that a state accepts through smaller
    symbols, so the numbers of a path's transitions add up to its word's place among those of its initial state."""

    first: np.ndarray  # where each state's transitions begin, and one end
    symbol: np.ndarray
    target: np.ndarray
    below: np.ndarray
    accepts: np.ndarray
    initial: np.ndarray  # initial state of each part
    key: np.ndarray  # state and symbol of each transition as one sorted number

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The transition from each state by each symbol, or -1."""
        wanted = states << 32 | symbols
        at = np.minimum(np.searchsorted(self.key, wanted), max(len(self.key) - 1, 0))
        return np.where(self.key[at] == wanted, at, -1) if len(self.key) else np.full(len(states), -1)

    def fan(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions from the given states, and which of these each belongs to."""
        number = self.first[states + 1] - self.first[states]
        row = np.repeat(np.arange(len(states)), number)
        return np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + self.first[states][row], row


def minimised(parts: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> Acceptor:
    """The acceptor of distinct words, sorted by part and letters. letters: a row of symbols per word, zero after its end.

    States are found from the longest prefixes back: prefixes with equal endings become one state."""
    n, width = letters.shape
    new = np.r_[True, parts[1:] != parts[:-1]]
    node = [np.cumsum(new) - 1]  # each word's prefix of each length, numbered in order
    for at in range(width):
        new = new | np.r_[True, letters[1:, at] != letters[:-1, at]]
        node.append(np.cumsum(new) - 1)
    state_of = np.zeros(0, np.int64)
    size, accepts = [], []
    transitions: list[tuple[np.ndarray, ...]] = []
    known: dict[bytes, int] = {}
    for depth in range(width, -1, -1):
        live = np.flatnonzero(lengths >= depth)
        if not len(live):
            state_of = np.full(node[depth][-1] + 1, -1)
            continue
        heads = live[np.r_[True, node[depth][live][1:] != node[depth][live][:-1]]]
        prefixes = node[depth][heads]
        final = lengths[heads] == depth  # the word that ends here comes first
        if depth < width:
            deeper = live[lengths[live] > depth]
            edges = deeper[np.r_[True, node[depth + 1][deeper][1:] != node[depth + 1][deeper][:-1]]] if len(deeper) else deeper
            owner = np.searchsorted(prefixes, node[depth][edges])
            symbol, target = letters[edges, depth].astype(np.int64), state_of[node[depth + 1][edges]]
        else:
            owner = symbol = target = np.zeros(0, np.int64)
        cuts = np.searchsorted(owner, np.arange(len(prefixes) + 1))
        packed = (symbol << 32 | target).tobytes()
        found = np.zeros(len(prefixes), np.int64)
        for i, (a, b, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), final.tolist())):
            signature = packed[8 * a : 8 * b] + (b"+" if end else b"-")
            state = known.get(signature)
            if state is None:
                state = known[signature] = len(size)
                reach = np.r_[int(end), int(end) + np.cumsum([size[t] for t in target[a:b].tolist()], dtype=np.int64)]
                size.append(int(reach[-1]))
                accepts.append(end)
                transitions.append((np.full(b - a, state), symbol[a:b], target[a:b], reach[:-1]))
            found[i] = state
        state_of = np.full(node[depth][-1] + 1, -1)
        state_of[prefixes] = found
    source, symbol, target, below = (np.concatenate(x).astype(np.int64) for x in zip(*transitions))
    first = np.searchsorted(source, np.arange(len(size) + 1))
    return Acceptor(first, symbol, target, below, np.array(accepts), state_of, source << 32 | symbol)


def one_edit_pairs(words: Acceptor, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of words of one part with exactly one letter replaced or inserted into the second.

    starts: place of each part's first word. Pairs may be repeated where an inserted letter equals its neighbour."""
    states, places = words.initial, starts
    found: list[tuple[np.ndarray, np.ndarray]] = []
    edited = [np.zeros(0, np.int64)] * 4  # state and place on the left and right side, after the edit
    while len(states) or len(edited[0]):
        a, b, x, y = edited
        done = words.accepts[a] & words.accepts[b]
        found.append((x[done], y[done]))
        # After the edit both sides read the same letters.
        t, row = words.fan(a)
        u = words.step(b[row], words.symbol[t])
        both = u >= 0
        t, u, row = t[both], u[both], row[both]
        following = [(words.target[t], words.target[u], x[row] + words.below[t], y[row] + words.below[u])]
        # Before it there is one path. It goes on, or the edit comes here: the left letter becomes another ...
        t, row = words.fan(states)
        u, other = words.fan(states[row])
        changed = words.symbol[t][other] != words.symbol[u]
        other, u = other[changed], u[changed]
        following.append((words.target[t][other], words.target[u], (places[row] + words.below[t])[other], places[row][other] + words.below[u]))
        # ... or the right side reads a letter alone.
        following.append((states[row], words.target[t], places[row], places[row] + words.below[t]))
        states, places = words.target[t], places[row] + words.below[t]
        edited = [np.concatenate(x) for x in zip(*following)]
    left, right = (np.concatenate(x) for x in zip(*found))
    return left, right


def _listed(words: DataFrame) -> DataFrame:
    """(part, rest, word, n, size, start): each word under the halves that it may share with a word one edit away.

    `size` is the shorter word's length in the pairs looked for, so a word is listed for its own length and the one below.
    `rest` is what follows the shared half. Under last halves it is read backwards; `start` is the first half there."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = words.select("word", "n", sizes.alias("size")).withColumn("half", F.expr("size div 2").cast("int"))
    forwards = rows.selectExpr("concat('>', size, left(word, half)) AS part", "substring(word, half + 1) AS rest", "word", "n", "size",
                               "cast(null AS string) AS start")
    backwards = rows.selectExpr("concat('<', size, right(word, size - half)) AS part", "reverse(left(word, length(word) - size + half)) AS rest",
                                "word", "n", "size", "left(word, half) AS start")
    return forwards.unionByName(backwards)


def _compose(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, form, form_n): for each word of some whole parts, the number of its near words in these and the most
    frequent of them."""
    table = pa.Table.from_batches(rows)
    part = np.unique(np.array(table.column("part").to_pylist()), return_inverse=True)[1]
    rest = np.array(table.column("rest").to_pylist())
    letters = rest.view(np.uint32).reshape(len(rest), -1)
    order = np.lexsort((*letters.T[::-1], part))
    part, letters, lengths = part[order], letters[order], np.char.str_len(rest)[order]
    word, start = (np.array([x or "" for x in table.column(c).to_pylist()])[order] for c in ("word", "start"))
    n, size, whole = table.column("n").to_numpy()[order], table.column("size").to_numpy()[order], np.char.str_len(word)
    forwards = np.array([x is None for x in table.column("start").to_pylist()])[order]
    acceptor = minimised(part, letters, lengths)
    left, right = one_edit_pairs(acceptor, np.flatnonzero(np.r_[True, part[1:] != part[:-1]]))
    # An inserted letter gives the pair once; add it the other way round. Keep pairs whose shorter word has the part's size.
    longer = lengths[right] > lengths[left]
    left, right = np.r_[left, right[longer]], np.r_[right, left[longer]]
    # Pairs under one last half that share the first half, too, are found there.
    keep = (np.minimum(whole[left], whole[right]) == size[left]) & (forwards[left] | (start[left] != start[right]))
    pairs = np.unique(left[keep] * len(word) + right[keep])
    left, right = pairs // len(word), pairs % len(word)
    best = np.lexsort((np.unique(word, return_inverse=True)[1][right], -n[right], left))
    heads = np.flatnonzero(np.r_[True, left[best][1:] != left[best][:-1]][: len(best)])
    one, form = left[best][heads], right[best][heads]
    yield pa.RecordBatch.from_arrays([pa.array(word[one].tolist(), pa.string()), pa.array(np.diff(np.r_[heads, len(left)]), pa.int64()),
                                      pa.array(word[form].tolist(), pa.string()), pa.array(n[form], pa.int64())],
                                     ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each word that has near ones: their number, and the most frequent of them
    (of equally frequent ones the smallest in code-point order). words: (word, n), each word once."""
    bound_batches(words.sparkSession, 8 << 20)
    listed = _listed(words).repartition("part").sortWithinPartitions("part")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: list[pa.RecordBatch] = []  # all rows of some parts
        last: list[pa.RecordBatch] = []  # rows of a part that may go on in the next batch
        for batch in batches:
            part = batch.column("part")
            cut = pc.index(part, part[-1]).as_py()
            if last and (cut or last[-1].column("part")[0] != part[0]):
                whole, last = whole + last, []
            if cut:
                before = batch.slice(0, cut)
                whole.append(before)
            last.append(batch.slice(cut))
            if sum(b.num_rows for b in whole) >= part_words:
                yield from _compose(whole)
                whole = []
        if last:
            yield from _compose(whole + last)

    found = listed.mapInArrow(run, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", "best.form", "best.form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms. links: (word, form), without circles.

    Each round joins every word to its form's form, which doubles the steps taken, so few rounds are needed."""
    shared_folder(links.sparkSession)
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the corpus (see word_counts).

    Words are near if exactly one inserted, deleted or replaced letter turns one into the other. A word's form is its
    most frequent near word if that occurs at least `ratio` (2 or more) times as often, else null with form_n; root is the
    last of its forms' forms, or the word itself. A table without words gives an empty result."""
    shared_folder(documents.sparkSession)
    words = word_counts(documents, least_length, least_count).checkpoint()
    likely = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("form")).alias("form"),
        F.when(likely, F.col("form_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
