"""Feed rows: de-duplication, text and price cleaning, failed-batch isolation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.functions.columns import clean_text_col, is_blank, parse_price_col, price_malformed_col
from skuforge.functions.frames import checked_broadcast
from skuforge.schema import FEED_FIELDS, PRICE_FIELDS, TEXT_FIELDS
from skuforge.session import shared_folder

BATCH_SIZE = 1000
FEED_KEY = ["source_file", "row_no"]
ORDER_COLS = ["received_at", "source_file", "row_no"]


def feed_order() -> F.Column:
    """Feed order of a row: arrival of its file, then file name, then row number."""
    return F.struct(*[F.col(c) for c in ORDER_COLS])


def dedupe_rows(feed: DataFrame) -> DataFrame:
    """One row per (source_file, row_no); rows sharing that key are identical copies."""
    return feed.dropDuplicates(FEED_KEY)


def with_missing_fields(feed: DataFrame) -> DataFrame:
    """Add absent feed fields as null text columns, so null always means 'column absent'."""
    missing = [f for f in FEED_FIELDS if f not in feed.columns]
    return feed.withColumns({f: F.lit(None).cast("string") for f in missing}) if missing else feed


def clean_text(feed: DataFrame, fields: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonicalise integer-looking text in the given text fields (all by default); fields in
    `keep` are left as written."""
    fields = [f for f in (fields or TEXT_FIELDS) if f in feed.columns and f not in keep]
    return feed.withColumns({f: clean_text_col(f) for f in fields})


def clean_numbers(feed: DataFrame) -> DataFrame:
    """Parse the six price cells to decimal(18,4) and add `malformed` (any price cell malformed)."""
    return feed.withColumn("malformed", malformed_col()).withColumns({f: parse_price_col(f) for f in PRICE_FIELDS})


def malformed_col() -> F.Column:
    """True when any of the six price cells of a row is malformed."""
    bad = F.lit(False)
    for f in PRICE_FIELDS:
        bad = bad | F.coalesce(price_malformed_col(f), F.lit(False))
    return bad


def prepare_feed(feed: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Feed rows ready for the import: `raw_code` (the cell as written), `product_code` cleaned
    (the match key), `malformed` and `batch_no` (row_no div batch_size). The other cells stay as
    written; they are cleaned after the feed is reduced to one row per code (type_cells), which
    gives the same values since cleaning keeps null as null. A narrow step: no shuffle."""
    feed = with_missing_fields(feed)
    if "raw_code" not in feed.columns:
        feed = feed.withColumn("raw_code", F.col("product_code"))
    cols = {"product_code": clean_text_col("product_code"),
            "batch_no": F.floor(F.col("row_no") / F.lit(batch_size)).cast("long")}
    if "malformed" not in feed.columns:
        cols["malformed"] = malformed_col()
    return feed.withColumns(cols)


def type_cells(rows: DataFrame) -> DataFrame:
    """Clean the text fields and parse the price fields still held as text (cells already typed,
    as from the upload reader, are left as they are; text cleaning is idempotent)."""
    types = dict(rows.dtypes)
    out = {f: clean_text_col(f) for f in TEXT_FIELDS if f != "product_code" and types.get(f) == "string"}
    out.update({f: parse_price_col(f) for f in PRICE_FIELDS if types.get(f) == "string"})
    return rows.withColumns(out) if out else rows


def first_bad_batches(prepared: DataFrame) -> DataFrame:
    """Per file with a malformed row: its first bad batch. One row per failed file; the
    aggregation combines map-side, so a file holding most rows is no hot spot."""
    return prepared.filter("malformed").groupBy("source_file").agg(F.min("batch_no").alias("first_bad"))


def file_table(prepared: DataFrame) -> DataFrame:
    """One row per file: its first bad batch (null when none) and `_file_rank`, its place in
    feed order (arrival time, then name). Built from a map-side-combined aggregate, so it holds
    one small row per file of the run; ranking it is a window over that table alone."""
    from pyspark.sql import Window

    files = prepared.groupBy("source_file").agg(
        F.min(F.when(F.col("malformed"), F.col("batch_no"))).alias("first_bad"),
        F.min("received_at").alias("_file_received"))
    rank = F.row_number().over(Window.orderBy("_file_received", "source_file"))
    return files.withColumn("_file_rank", rank.cast("long")).drop("_file_received")


def isolate_failures(prepared: DataFrame, batch_size: int = BATCH_SIZE) -> tuple[DataFrame, DataFrame]:
    """Split prepared feed rows into the accepted rows and a failure report.

    The first batch of a file holding a malformed price, and every later batch of that file, are
    dropped; earlier batches and other files stay. Accepted rows carry `_pos`, a long that orders
    them as the feed does (file rank times 2**32 plus row_no). The report has one row per failed
    file: source_file, batch_no, first_sheet_row, last_sheet_row (sheet rows are 1-based and
    the header is row 1), kept_rows."""
    shared_folder(prepared.sparkSession)
    # Known before the join, the small table of files is broadcast, so the feed isn't shuffled by file.
    files = file_table(prepared).checkpoint()
    joined = prepared.join(checked_broadcast(files), "source_file", "left")
    kept = (joined.filter(F.col("first_bad").isNull() | (F.col("batch_no") < F.col("first_bad")))
            .withColumn("_pos", F.col("_file_rank") * F.lit(1 << 32) + F.col("row_no"))
            .drop("first_bad", "_file_rank"))
    kept_counts = (
        joined.filter(F.col("first_bad").isNotNull() & (F.col("batch_no") < F.col("first_bad")))
        .groupBy("source_file").agg(F.count_distinct("row_no").alias("kept_rows"))
    )
    bad = files.filter(F.col("first_bad").isNotNull())
    report = (
        bad.join(kept_counts, "source_file", "left")
        .select(
            "source_file",
            F.col("first_bad").alias("batch_no"),
            (F.col("first_bad") * batch_size + 2).alias("first_sheet_row"),
            ((F.col("first_bad") + 1) * batch_size + 2).alias("last_sheet_row"),
            F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        )
    )
    return kept, report


def before_failures(feed: DataFrame, failures: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Feed rows that precede the failed batches already known of their files (source_file, batch_no)."""
    failed = failures.groupBy("source_file").agg(F.min("batch_no").alias("_failed"))
    joined = feed.join(checked_broadcast(failed), "source_file", "left")
    early = F.col("_failed").isNull() | (F.col("row_no") < F.col("_failed") * batch_size)
    return joined.filter(early).select(*feed.columns)


def split_blank_codes(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a code (kept) and rows whose raw code is null or white space (quarantined)."""
    blank = is_blank(F.col("raw_code"))
    return kept.filter(~blank), kept.filter(blank)


def quarantine_rows(blank_rows: DataFrame, coded_rows: DataFrame, nameless_new_codes: DataFrame) -> DataFrame:
    """The quarantine list: rows with a blank code, and every row of a new code whose latest
    name is blank. One row per (source_file, row_no) with its raw code and the reason."""
    nameless = coded_rows.join(nameless_new_codes.select("product_code"), "product_code", "left_semi")
    out = blank_rows.select("source_file", "row_no", F.col("raw_code").alias("product_code"),
                            F.lit("blank_code").alias("reason")).unionByName(
        nameless.select("source_file", "row_no", F.col("raw_code").alias("product_code"),
                        F.lit("new_without_name").alias("reason")))
    return dedupe_rows(out)


def slice_feed(feed: DataFrame, start: int, end: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rows [start, end) of every file, in file order, with their batch number."""
    rows = feed.filter((F.col("row_no") >= start) & (F.col("row_no") < end))
    return dedupe_rows(rows).withColumn("batch_no", F.floor(F.col("row_no") / F.lit(batch_size)).cast("long"))
