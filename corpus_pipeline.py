"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each is a function (spark, documents, folder) that works on all that
the step before kept and returns a DataFrame, with the columns of the documents except for the last.
`run` writes each result as Parquet to the cluster's shared folder and reads it back for the next step,
so a lost executor costs part of one step and every intermediate result can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm import packing, pii, quality, simhash, toxicity
from skuforge.llm.classify import keep_scored
from skuforge.llm.slicetokens import vocabulary
from skuforge.plans.catalog import read_table
from skuforge.session import new_run_location


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null texts are judged as empty ones."""
    model = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.lit(True))
    return keep_scored(docs, model, lambda score: score >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier finds toxic. Null and empty texts stay."""
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.lit(True))
    return keep_scored(docs, model, lambda score: score < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    A document without an id stays if none of its group has one. Of rows that repeat both id and text one
    stays. Null and blank texts are near-duplicates of each other."""
    key = F.xxhash64("doc_id", "text").alias("key")  # tells apart rows without an id or with the same one
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("component"), (F.count(F.lit(1)) > 1).alias("repeated"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = docs.select("doc_id", key).distinct().join(groups, "key").groupBy("component").agg(
        F.min_by(F.struct("key", "repeated"), first).alias("kept")).select("kept.*").checkpoint()
    rows = docs.select(key, F.struct("*").alias("row"))
    once = rows.join(kept.where("NOT repeated"), "key", "left_semi")
    again = rows.join(kept.where("repeated"), "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return once.unionByName(again).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Null texts stay null; n_chars, if there, follows the new text."""
    spans = pii.candidate_spans(F.col("text"))
    classifier = pii.fit_classifier(docs.select(spans.alias("spans")))
    found = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    text = pii.redact(F.col("row.text"), classifier.keep(F.col("spans")))
    clean = found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages; returns the packed pieces."""
    place = new_run_location(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
