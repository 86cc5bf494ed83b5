"""The corpus operators applied to a folder of Parquet tables, each job a function (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm import byte_bpe, fingerprint, linededup, lmscore, neighbours, packing, phrases, pii, quality, simhash, spelling, tokenfiles, toxicity
from skuforge.llm.slicetokens import vocabulary
from skuforge.llm.textblocks import fold_of
from skuforge.plans.catalog import read_table
from skuforge.session import new_run_location, shared_folder


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over 4-word shingles, and its group of documents linked at 4 bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of byte-level BPE tokens, with digests of its ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids in doc_id order to compressed files, and list what the files hold."""
    path = new_run_location(spark, "token-ids")
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", tokenizers), path)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences of up to 1024 tokens, one row for each piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, from a classifier trained on two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = quality.fit_quality(documents, read_table(spark, folder, "labels"), ~held_out)
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, from a classifier trained on four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in each document: counts and a digest of the strict ones, and all spans."""
    shared_folder(spark)
    found = read_table(spark, folder, "documents").select("doc_id", pii.candidate_spans(F.col("text")).alias("spans")).checkpoint()
    spans = pii.fit_classifier(found).keep(F.col("spans"))
    strict = F.filter("spans", lambda s: s["strict"])
    # A filter's function gets an element's position as its second argument, so it must have only one.
    number = lambda i: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == i))).cast("long")
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.describe(strict), 256).alias("base_sha256"), pii.describe(spans).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability under a model of the corpus, learnt from six sevenths of it."""
    return lmscore.score_documents(read_table(spark, folder, "documents"), fold_of("doc_id", 7) == 2)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited copy's and to another document's."""
    found = fingerprint.compare_with_successors(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.lower(F.hex("fingerprint")).alias("fingerprint"),
                        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines, how many of them other documents repeat, and a digest of the text without these."""
    kept = linededup.drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's words with their most frequent near spelling and the last one in the chain of these."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words most belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))
