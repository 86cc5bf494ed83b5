"""The pipeline's stages on small documents with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skuforge.llm import quality

SCHEMA = "doc_id long, text string, key string, spans string, n_chars long"


@pytest.fixture(scope="module")
def story():
    words = np.random.default_rng(8).choice(["river", "stone", "lamp", "green", "walk", "seven", "cloud", "paper"], (5, 300))
    return [" ".join(x) for x in words]


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "k", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def _rows(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_document_of_each_group_stays(spark, story):
    docs = _table(spark, [(5, story[0]), (3, story[0]), (3, story[0]), (None, story[0]), (None, story[1]), (None, story[1]),
                          (7, story[2]), (7, story[3]), (8, None), (9, " "), (1, story[4] + " end"), (2, story[4])])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert _rows(found) == sorted([(3, story[0]), (None, story[1]), (7, story[2]), (7, story[3]), (8, None), (1, story[4] + " end")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_personal_data_is_replaced(spark):
    # A made-up address.
    docs = _table(spark, [(1, "write to ann@mail.example now"), (2, None), (None, ""), (4, "nothing here")])
    found = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert found.columns == docs.columns
    assert _rows(found) == sorted([(1, "write to <email> now"), (2, None), (None, ""), (4, "nothing here")], key=str)
    assert {r.doc_id: r.n_chars for r in found.collect()}[1] == 20


def test_a_repeated_id_gives_one_labelled_text(spark):
    docs = _table(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e" * 50)])
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (3, 1), (4, None)], "doc_id long, quality int")
    texts, found = quality.labelled_sample(docs, labels, "quality", F.lit(True), 10, max_bytes=20)
    assert (texts, found.tolist()) == (["a", "c"], [1, 0])


def test_all_stages_run_on_odd_tables(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "ids", "sequence_id"} <= set(pieces.columns) and pieces.count() > 0
