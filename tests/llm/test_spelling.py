"""Spelling variants against comparisons of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from skuforge.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(counts, ratio=2):
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if _near(word, x))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = (form, n, len(near), counts.get(form))
    rows = set()
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, n, n_near, form_n))
    return rows


@pytest.mark.parametrize("part_words", [1, 1000])
def test_near_words_equal_a_comparison_of_all(spark, part_words):
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(700)} | {"aaaaaa", "aaaaa", "aaaa"}
    counts = {w: pick.randint(1, 20) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.n_near, r.form, r.form_n) for r in spelling.near_words(rows, part_words).collect()}
    for word in words:
        near = sorted((-counts[x], x) for x in words if _near(word, x))
        assert found.get(word) == ((len(near), near[0][1], -near[0][0]) if near else None)


def test_variants_of_a_corpus(spark):
    pick = random.Random(3)
    # Made-up words, some of them with slips.
    bases = ["".join(pick.choices("abcdeïstr", k=pick.randint(4, 9))) for _ in range(60)]
    made = []
    for i in range(400):
        words = pick.choices(bases, weights=[1 / (k + 1) for k in range(60)], k=pick.randint(0, 60))
        made.append((i, "; ".join(w[:2] + pick.choice("ab") + w[3:] if pick.random() < 0.2 else w.upper() if w.isascii() else w for w in words)))
    made += [(3, made[3][1]), (None, made[5][1]), (None, None), (500, ""), (501, "Straße 12 naïve_naïve " * 5), (502, "x" * 100_000),
             (503, "ggggga " * 3 + "ggggaa " * 8 + "gggaaa " * 20)]
    counts = Counter()
    for doc_id, text in made:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in made], "doc_id long, text string, word int").repartition(5)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert any(r[1] != r[2] and r[1] for r in found)


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 ab")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.limit(0)).count() == 0


def test_an_acceptor_shares_endings(spark):
    import numpy as np

    words = np.array(sorted(a + b for a in ("walk", "talk", "jump") for b in ("", "ed", "ing")))
    letters = words.view(np.uint32).reshape(len(words), -1)
    acceptor = spelling.minimised(np.zeros(len(words), int), letters, np.char.str_len(words))
    assert len(acceptor.accepts) == 12  # one initial state, the endings' states, and three shared ones
