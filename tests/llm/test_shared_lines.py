"""Removal of shared lines against a plain computation."""

import random
from collections import defaultdict

import pytest

from skuforge.llm import linededup

SPACES = " \t\n\v\f\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def _plain(rows, least, holders_least):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= least:
                holders[_key(line)].add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(holders[_key(x)]) < holders_least or max(holders[_key(x)]) == (-1 if doc_id is None else doc_id)]
        found.append((doc_id, "\n".join(keep), len(lines), len(lines) - len(keep)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    shared = [f"Line {i} " + "é日x "[i % 4] * 12 for i in range(30)]  # made-up lines, some just too short to count
    made = []
    for i in range(300):
        lines = [pick.choice(shared) if pick.random() < 0.4 else f"own {i} {pick.random()}" for _ in range(pick.randint(0, 8))]
        made.append((i, "\n".join(pick.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and pick.random() < 0.3 else x) for x in lines)))
    everywhere = "this line stands in every other document"
    made = [(i, t + "\n" + everywhere if i % 2 else t) for i, t in made]
    return made + [(5, made[5][1]), (5, everywhere), (None, everywhere), (None, made[7][1]), (900, None), (901, ""), (902, "\n"),
                   (903, "long " * 300_000 + "\n" + everywhere + "\r\n" + everywhere)]


def test_equals_a_plain_computation_and_keeps_other_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_lines int, `a.line` string").repartition(6)
    found = linededup.drop_shared_lines(docs, least=12, documents_least=5)
    assert found.columns == ["doc_id", "text", "a.line", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=str) == _plain(rows, 12, 5)


def test_full_filters_change_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    usual = linededup.shared_lines(docs, 12, 5).selectExpr("doc_id", "sort_array(lines) AS lines")
    tight = linededup.shared_lines(docs, 12, 5, filter_bytes=64).selectExpr("doc_id", "sort_array(lines) AS lines")
    assert usual.count() and usual.exceptAll(tight).count() == tight.exceptAll(usual).count() == 0


def test_empty_table(spark):
    assert linededup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
