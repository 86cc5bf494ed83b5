"""Approximate nearest neighbours by cross-polytope hashing.

A vector is brought to unit length and turned by a fast pseudo-rotation: three rounds of random signs
and a Hadamard transform. Its hash is the signed axis nearest to it. Each table has a rotation of
its own. Vectors are stored under their hash in every table; a query looks up its few nearest axes
in each, and all vectors found there are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuforge.session import shared_folder

CELL_ROWS = 20_000


def _rotate(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of unit vectors, padded with zeros to a power of two."""
    rows, size = len(unit), 1 << max(1, (unit.shape[1] - 1).bit_length())
    x = np.zeros((rows, size), np.float32)
    x[:, : unit.shape[1]] = unit
    random = np.random.default_rng(1000 + table)
    for _ in range(3):
        x = x * random.choice(np.array([-1, 1], np.float32), size)
        half = 1
        while half < size:
            pairs = x.reshape(rows, size // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
        x /= np.float32(size**0.5)
    return x


def nearest_axes(unit: np.ndarray, table: int, count: int) -> np.ndarray:
    """The `count` nearest signed axes of each vector, nearest first: 2 * i for +i, 2 * i + 1 for -i."""
    turned = _rotate(unit, table)
    signed = np.stack([turned, -turned], axis=2).reshape(len(unit), -1)
    if count == 1:
        return signed.argmax(axis=1)[:, None]
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _search(rows: DataFrame, tables: int, probes: int, neighbours: int) -> DataFrame:
    """(query_id, vec_id, score) of the nearest vectors in each cell that a query looks up, found more than once or not."""
    def entries(batches: Iterable[pa.RecordBatch], asked: bool, splits: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and cell: its own cell, or the ones it looks up. A full cell is a grid: stored
        vectors are dealt into its rows and queries into its columns, and each goes to every part of its line."""
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                vectors = some.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                deal = (some.column("vec_id").to_numpy() + vectors.view(np.int64).sum(axis=1)) & ((1 << 62) - 1)
                for table in range(tables):
                    axes = nearest_axes(unit, table, probes if asked else 1)
                    cells = (axes + (int(size) << 32) + (table << 20)).ravel().astype(np.int64)
                    row = np.repeat(np.arange(len(unit)), axes.shape[1])
                    grid = np.array([splits.get(c, (1, 1)) for c in cells.tolist()], np.int64)
                    own, across = grid[:, int(asked)], grid[:, int(not asked)]
                    copy = np.repeat(np.arange(len(row)), across)
                    line, place = (deal[row] % own)[copy], np.arange(len(copy)) - np.repeat(np.cumsum(across) - across, across)
                    parts = (place * own[copy] + line) if asked else (line * across[copy] + place)
                    row, cells = row[copy], cells[copy]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells), pa.array(parts), some.column("vec_id").take(pa.array(row)),
                         some.column("vector").take(pa.array(row))], ["cell", "part", "vec_id", "vector"])

    def rank(stored: pa.Table, asked: pa.Table) -> pa.Table:
        """Exact distances of a cell's vectors from each query, and the nearest of them, one for each id."""
        found: tuple[list, list, list] = ([], [], [])
        if stored.num_rows and asked.num_rows:
            stored = stored.sort_by("vec_id")
            ids, heads = np.unique(stored.column("vec_id").to_numpy(), return_index=True)
            vectors, wanted = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(np.float64)
                               for t in (stored, asked))
            for query, vector in zip(asked.column("vec_id").to_pylist(), wanted):
                apart = vectors - vector
                distance = np.minimum.reduceat(np.sqrt(np.einsum("ij,ij->i", apart, apart)), heads)
                distance[ids == query] = np.inf
                limit = np.partition(distance, min(neighbours, len(ids)) - 1)[min(neighbours, len(ids)) - 1]
                near = np.flatnonzero((distance <= limit) & (ids != query))
                near = near[np.lexsort([ids[near], distance[near]])][:neighbours]
                for to, values in zip(found, (np.full(len(near), query), ids[near], distance[near])):
                    to.append(values)
        query, vec, score = (np.concatenate(x) if x else np.zeros(0) for x in found)
        return pa.table({"query_id": pa.array(query.astype(np.int64)), "vec_id": pa.array(vec.astype(np.int64)),
                         "score": pa.array(score.astype(np.float64))})

    kind = f"cell long, part long, vec_id long, vector {rows.schema['vector'].dataType.simpleString()}"
    vectors = rows.select("vec_id", "vector")
    queries = rows.where("asked").select("vec_id", "vector")

    def full_cells(of: DataFrame, asked: bool) -> dict[int, int]:
        """Cells with more than CELL_ROWS entries and how many lines they need. There is one for each table and axis at most."""
        sizes = of.mapInArrow(lambda b: entries(b, asked, {}), kind).groupBy("cell").count().where(F.col("count") > CELL_ROWS)
        return {r["cell"]: -(-r["count"] // CELL_ROWS) for r in sizes.collect()}

    lines = full_cells(vectors, False), full_cells(queries, True)
    splits = {cell: (lines[0].get(cell, 1), lines[1].get(cell, 1)) for cell in lines[0].keys() | lines[1].keys()}
    stored = vectors.mapInArrow(lambda b: entries(b, False, splits), kind)
    asked = queries.mapInArrow(lambda b: entries(b, True, splits), kind)
    return stored.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part")).applyInArrow(
        rank, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: Column, neighbours: int = 10, tables: int = 8, probes: int = 14,
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other vectors of each row that meets the condition `queries`.

    score is the Euclidean distance in double precision; equal ones are ranked by vec_id. A query for
    which the tables hold too few vectors is compared with all. Null and zero vectors and those with
    null or non-finite components take no part, nor do rows without a vec_id; vectors of another length
    are no neighbours. Of repeated ids with different vectors, the nearest counts. Cells with many
    vectors or queries are split, so a task holds about CELL_ROWS of each."""
    spark = vectors.sparkSession
    shared_folder(spark)
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"), queries.alias("asked")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0)).groupBy(
        "vec_id", "vector").agg(F.max("asked").alias("asked")).checkpoint()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)

    found = ranked(_search(rows, tables, probes, neighbours)).checkpoint()
    enough = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = rows.where("asked").select("vec_id").distinct().join(enough, "vec_id", "left_anti").checkpoint()
    if not short.isEmpty():
        again = rows.join(short.withColumn("_short", F.lit(True)), "vec_id", "left").withColumn("asked", F.col("asked") & F.col("_short").isNotNull())
        axes = rows.agg(F.max(F.size("vector"))).first()[0]
        rest = ranked(_search(again.drop("_short"), 1, 4 * int(axes), neighbours))
        found = found.join(short, F.col("query_id") == short["vec_id"], "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
