"""DataFrame helpers: size-checked broadcast, exact global positions, and fresh ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuforge.session import shared_folder

# Largest row count we broadcast after checking it; larger sides stay shuffle joins.
BROADCAST_ROW_LIMIT = 200_000

# Most words of 64 marked ids that every task gets (16 MB for one set of marks).
MARK_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a dimension table whose row count is checked first (reading at most
    max_rows + 1 rows). Beyond the bound the table is returned as is, so the join shuffles."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def mark_word(column: str) -> Column:
    """The word that holds an id's mark: sets of ids are kept as bits, 64 to a long."""
    return F.expr(f"shiftright({column}, 6)")


def marks_of(column: str, when: str = "true") -> Column:
    """Aggregate over a word's rows: a bit for each id for which `when` holds."""
    return F.expr(f"bit_or(CASE WHEN {when} THEN shiftleft(1L, CAST({column} & 63 AS INT)) ELSE 0L END)")


def is_marked(marks: str, column: str) -> Column:
    """Whether an id has its bit in the marks of its word; false where the word has none."""
    return F.expr(f"coalesce(getbit({marks}, CAST({column} & 63 AS INT)) = 1, false)")


def global_positions(df: DataFrame, key: str, out: str = "position", bucket_bits: int = 16) -> DataFrame:
    """1-based position of each row in ascending order of a unique, non-null long key.

    Distributed and exact: rows are grouped into key buckets of 2**bucket_bits ids (so a bucket
    holds at most that many rows), bucket sizes are summed into offsets over the small table of
    non-empty buckets, and each bucket numbers its own rows."""
    bucket = F.shiftright(F.col(key), bucket_bits)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (
        keyed.withColumn("_local", local)
        .join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def fresh_ids(df: DataFrame, order_cols: list[str], start: int, out: str) -> DataFrame:
    """Dense new ids start, start + 1, ... in ascending order of order_cols (a unique key), so the
    same input always receives the same ids whatever its partitioning; numbered without a
    single-task sort (ordered_positions)."""
    return ordered_positions(df, order_cols, "_fresh").withColumn(
        out, (F.lit(int(start)) - 1 + F.col("_fresh")).cast("long")).drop("_fresh")


def keep_ids(df: DataFrame, known: DataFrame, key: str, id_column: str, first: int) -> DataFrame:
    """Give rows with a fresh id (`first` or more) the id that `known` (key, id) has for their key, if any."""
    ids = known.select(key, F.col(id_column).alias("_known"))
    old = F.when(F.col(id_column) >= first, F.coalesce("_known", id_column)).otherwise(F.col(id_column))
    return df.join(ids, key, "left").withColumn(id_column, old).select(*df.columns)


def next_id(df: DataFrame, col: str) -> int:
    """One more than the largest id in a column (1 for an empty table): a single scalar."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0) + 1


def ordered_positions(df: DataFrame, order_cols: list[str], out: str = "position") -> DataFrame:
    """1-based position of each row in ascending order of order_cols (a unique key), computed
    without a single-task sort: rows are range-partitioned on the key, each partition's size
    is summed into an offset over the small table of partition counts, and each partition
    numbers its own rows. Range partitions hold contiguous key ranges in partition order, so
    offset plus local number is the global position."""
    shared_folder(df.sparkSession)
    # Sizes and rows must come from one and the same partitioning, so it is computed once and kept.
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return (ranged.withColumn("_local", local).join(offsets, "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))
