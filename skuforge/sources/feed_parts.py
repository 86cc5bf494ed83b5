"""split_feed: cut each readable upload into CSV parts of at most `rows` data rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.functions import ship_by_value
from skuforge.session import qualified
from skuforge.sources import parts

MANIFEST_SCHEMA = "source_path string, part_name string, part_no int, n_rows long, first_row_no long"


def retired_files(manifest: DataFrame) -> DataFrame:
    """Uploads that were split, one row each with their part count: these leave the queue, as
    their parts take their place."""
    return manifest.groupBy("source_path").agg(F.count(F.lit(1)).alias("n_parts"))


def split_feed(decoded: DataFrame, out: str, rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Write the parts of every ok upload to `out`, in a folder for each upload (parts.part_folder), and
    return (manifest, not_split).

    Part n of a file holds its data rows n·rows - rows .. n·rows - 1 (row_no div rows + 1), each
    part a CSV with the file's own header. CSVs whose name already has '_Split_' and at most
    `rows` rows are skipped; files without data rows give no part. Each part is one group of at
    most `rows` rows, written by one task. not_split lists the other files with their status,
    so one bad file never stops the rest; split files are retired by the caller."""
    ship_by_value(parts)
    out = qualified(decoded.sparkSession, out)
    status = decoded.filter(F.col("row_no").isNull()).select("source_file", "kind", "status", "n_rows", "header")
    name = F.element_at(F.split("source_file", "/"), -1)
    skip = (F.col("kind") == "csv") & name.contains("_Split_") & (F.col("n_rows") <= rows)
    chosen = status.filter((F.col("status") == "ok") & ~skip).select("source_file", "header")
    data = decoded.filter(F.col("row_no").isNotNull()).select("source_file", "row_no", "cells").join(chosen, "source_file")
    data = data.withColumn("part_no", (F.floor(F.col("row_no") / rows) + 1).cast("int"))
    manifest = data.groupBy("source_file", "part_no").applyInPandas(lambda g: parts.write_part(g, out), MANIFEST_SCHEMA)
    not_split = status.filter((F.col("status") != "ok") | skip).select(
        F.col("source_file").alias("source_path"), F.when(skip, F.lit("already_split")).otherwise(F.col("status")).alias("reason"))
    return manifest, not_split
