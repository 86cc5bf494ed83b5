"""What the trained document classifiers share: labelled samples, text tokens and row-wise scoring."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.llm.textblocks import bound_batches, task_input, text_blocks, utf8


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, train: Column, limit: int,
                    max_bytes: int = 20_000, fill: bool = False, both: bool = True) -> tuple[list[str], np.ndarray]:
    """Up to `limit` labelled texts of up to max_bytes, and their 0/1 labels.

    With `fill`, longer texts take the places that these leave. The sample stays within limit * max_bytes, and no
    longer text takes more than a quarter of that. Texts come in a fixed pseudo-random order of their ids, but a tenth of the
    places is kept for each label. Rows with a null label or id are left out. An id that occurs repeatedly gives its
    shortest text. `train` is a condition on doc_id. If there are no texts of one label, raises ValueError, or with
    both=False warns and returns what there is."""
    room = limit * max_bytes
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & train).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    sizes = documents.where(train).groupBy("doc_id").agg(F.min(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    usable = sizes.where(F.col("size") <= (max(room // 4, max_bytes) if fill else max_bytes)).join(marked, "doc_id").select(
        "doc_id", "label", "size", (F.col("size") > max_bytes).alias("long"), F.xxhash64("doc_id").alias("turn"))
    order = ["long", "turn", "doc_id"]
    clean, other = (usable.where(F.col("label") == value).orderBy(*order).limit(limit) for value in (0, 1))
    rows = clean.unionByName(other).toPandas().sort_values(order)
    if rows["label"].nunique() < 2:
        problem = f"training needs texts with {label} 0 and with {label} 1"
        if both:
            raise ValueError(problem)
        warnings.warn(f"{problem}; all texts get one and the same score", stacklevel=3)
    place = rows.groupby("label").cumcount()
    rows = rows.assign(place=place.where(place < limit // 10, limit)).sort_values(["place", *order]).head(limit)
    rows = rows[rows["size"].cumsum() <= room]
    chosen = documents.sparkSession.createDataFrame(
        list(zip(rows["doc_id"].tolist(), rows["label"].tolist())), usable.select("doc_id", "label").schema)
    texts = task_input(documents, "doc_id").join(F.broadcast(chosen), "doc_id")
    once = texts.groupBy("doc_id", "label").agg(F.min_by("text", F.struct(F.octet_length("text"), "text")).alias("text"))
    found = once.toPandas().sort_values("doc_id")
    return found["text"].tolist(), found["label"].to_numpy(dtype=np.int64)


def score_texts(documents: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], *columns: str | Column) -> DataFrame:
    """doc_id and the given columns with `score`, which a function derives from blocks of UTF-8 bytes and offsets."""
    bound_batches(documents.sparkSession)
    rows = task_input(documents, "doc_id", *columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1 << 19):
            kept = [i for i, name in enumerate(block.schema.names) if name != "text"]
            scores = pa.array(score(*utf8(block.column("text"))).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*(block.column(i) for i in kept), scores],
                                             [*(block.schema.names[i] for i in kept), "score"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(run, f"{fields}, score double")


def as_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return utf8(pa.array(texts, pa.string()))


def keep_scored(documents: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
                wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The documents whose score a condition accepts, with all their columns. Null texts count as empty."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1 << 19):
            text = block.column("text")
            yield block.filter(pa.array(wanted(score(*utf8(text.fill_null("") if text.null_count else text)))))

    return documents.mapInArrow(run, documents.schema)
