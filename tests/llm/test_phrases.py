"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skuforge.llm import phrases


def _plain(rows, threshold, most):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang] += len(words)
            for k in range(1, 5):
                f.update((lang, words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {k: n for k, n in f.items() if len(k[1]) > 1 and n >= threshold}
    hidden = set()
    for (lang, words), n in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and 100 * n >= 80 * f[lang, words[i:j]]:
                    hidden.add((lang, words[i:j]))
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in hidden:
            cut = min((2000000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words)))
            found.setdefault(lang, []).append((-cut[0], -a, " ".join(words).encode(), f[lang, words[: cut[1]]], f[lang, words[cut[1] :]]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, x in found.items() for i, (s, a, p, l, r) in enumerate(sorted(x)[:most])}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    words = ["The", "new", "house", "é", "日本", "of", "cards", "is", "x-y", "A"]
    made = []
    for _ in range(400):
        text = "".join(pick.choices(words, [9, 5, 4, 2, 1, 6, 2, 3, 1, 1])[0] + pick.choices([" ", "\t ", ", ", "\n", "."], [30, 3, 2, 1, 1])[0]
                       for _ in range(pick.randint(0, 40)))
        made.append((pick.choice(["en", "de", None]), text))
    return made + [("en", None), ("fr", ""), ("fr", "only one text"), ("en", made[0][1]), ("en", made[0][1]), ("de", "very long text " * 90_000)]


@pytest.mark.parametrize("most", [2000, 7])
def test_equal_a_plain_count(spark, rows, most):
    docs = spark.createDataFrame([(i, a, b, 3) for i, (a, b) in enumerate(rows)], "doc_id long, lang string, text string, n long").repartition(5)
    found = [tuple(r) for r in phrases.collocations(docs, 12, most).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, 12, most)


def test_phrases_that_share_a_counter_are_all_found(spark):
    pairs = [(15156, 8166), (51642, 1302), (35310, 39431), (15108, 51863), (36045, 676)]  # by their hashes, each two share one of 2**28 counters
    numbers = [n for pair in pairs for n in pair]
    docs = spark.createDataFrame([("en", f"word{n} pair{n}. " * 30) for n in numbers], "lang string, text string")
    assert {r.phrase for r in phrases.collocations(docs).collect()} == {f"word{n} pair{n}" for n in numbers}


def test_several_tries_count_as_one(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    one, many = phrases.phrase_counts(docs, 12), phrases.phrase_counts(docs, 12, trie_phrases=20)
    assert one.count() > 100 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_tables_without_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert phrases.collocations(docs.limit(0)).count() == phrases.collocations(docs.where("lang = 'fr'")).count() == 0


def test_trie_finds_exactly_its_paths():
    random_ = np.random.default_rng(1)
    paths = [np.array(p, np.uint64) for p in {tuple(random_.integers(0, 60, random_.integers(1, 6))) for _ in range(3000)}]
    lengths = np.array([len(p) for p in paths])
    trie, ends = phrases.build_trie(np.array([np.resize(p, 5) for p in paths]), lengths)
    known = {tuple(p.tolist()): e for p, e in zip(paths, ends)}
    assert len(set(known.values())) == len(paths)
    for path, end in known.items():
        state = np.zeros(1, np.int64)
        for symbol in path:
            state = trie.step(state, trie.read(np.array([symbol], np.uint64)))
        assert state[0] == end
    for _ in range(2000):
        path, state = random_.integers(0, 70, 3), np.zeros(1, np.int64)
        for symbol in path:
            state = trie.step(state, trie.read(np.array([symbol], np.uint64))) if state[0] >= 0 else state
        assert state[0] < 0 or tuple(path) in known or any(k[:3] == tuple(path) for k in known)
