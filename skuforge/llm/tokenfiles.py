"""Token-id files: a corpus tokenised in doc_id order and stored as compressed, independent blocks.

The files are Parquet, written and committed by Spark, so they work in any store and survive lost
tasks. Each row holds one block: `part` and `block` order the blocks, `doc_ids` and `lengths` list the
documents in it, and `content` holds their ids as coded by `rangecoder`, with a checksum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.rangecoder import decode_block, encode_block
from skuforge.llm.slicetokens import word_tokens
from skuforge.llm.textblocks import bound_batches, task_input, text_blocks, utf8

BLOCK_IDS = 1 << 20


def write_token_files(documents: DataFrame, definition: bytes, path: str, end_id: int = 1,
                      block_ids: int = BLOCK_IDS) -> None:
    """Tokenise every text with a vocabulary of the tokenizers library, append end_id, and write the ids.

    Documents are in ascending doc_id order, null ids first and equal ones by a hash of their texts, so
    that many rows of one id are dealt over several tasks. A document is never cut, so a block
    holds block_ids ids and at most one document more. Null and empty texts have only the end id.
    Repeated rows are written as often as they occur. An empty table gives files without rows."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, number = word_tokens(definition), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            names, sizes = pa.concat_arrays(doc_ids), np.concatenate(lengths)
            ends = pa.array([0, len(sizes)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([held]), pa.ListArray.from_arrays(ends, names),
                 pa.ListArray.from_arrays(ends, pa.array(sizes)), pa.array([encode_block(np.concatenate(ids))], pa.binary())],
                ["part", "block", "n_ids", "doc_ids", "lengths", "content"])

        for rows in text_blocks(batches):
            found, sizes = tokens(*utf8(rows.column("text")))
            doc_ids.append(rows.column("doc_id"))
            lengths.append(sizes + 1)
            ids.append(np.insert(found, np.cumsum(sizes), end_id))
            held += len(ids[-1])
            if held >= block_ids:
                yield block()
                doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
        if held:
            yield block()

    order = ["doc_id", "text_hash"]
    rows = task_input(documents, F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("text_hash").mapInArrow(run, "part long, block long, n_ids long, doc_ids array<long>, lengths array<long>, content binary"
                       ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document: how many ids stand before it in all the files,
    and its own as little-endian unsigned 32-bit integers. Raises an error on a damaged block."""
    blocks = spark.read.parquet(path)

    def before(*order: str):
        return Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # One row for each partition of the writing job gets a running sum; blocks are summed within theirs.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start"))
    within = F.sum("n_ids").over(before("block").partitionBy("part"))
    starts = blocks.select("part", "block", F.coalesce(within, F.lit(0)).alias("block_start")).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    placed = blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "content")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                ids = decode_block(row.column("content")[0].as_buffer().to_pybytes())
                sizes = row.column("lengths").flatten().to_numpy()
                ends = np.cumsum(sizes)
                texts = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.r_[0, ends * 4].astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([row.column("doc_ids").flatten(),
                                                  pa.array(row.column("start")[0].as_py() + ends - sizes), texts],
                                                 ["doc_id", "start", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
