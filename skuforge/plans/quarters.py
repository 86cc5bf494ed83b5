"""The quarterly import schedule and the reports a data team reviews after each run.

Files join the queue in the UTC calendar quarter in which they landed. Each quarter with new files
makes one import of all queued files, starting from the tables that the run before wrote. A run
without a failed file empties the queue; after a failure all its files are read again next quarter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.operators import history
from skuforge.plans.catalog import Catalog
from skuforge.plans.importer import ImportResult, run_import
from skuforge.session import shared_folder


@dataclass(frozen=True)
class QuarterRun:
    quarter: dt.date       # first day
    feed: DataFrame        # all rows of the files queued for the run
    before: Catalog        # what the run started from
    result: ImportResult


def quarter_of(time: Column) -> Column:
    """First day of a timestamp's UTC calendar quarter, whatever the session's time zone."""
    return F.to_date(F.date_trunc("quarter", F.to_utc_timestamp(time, F.current_timezone())))


def run_quarters(spark: SparkSession, feed_rows: DataFrame, catalog: Catalog, company_id: int = 1) -> list[QuarterRun]:
    """Run the schedule over all landed rows. Each run's folder also gets `queue`: the files it leaves
    queued. Only the list of quarters reaches the driver."""
    shared_folder(spark)
    landed = feed_rows.groupBy("source_file").agg(quarter_of(F.min("received_at")).alias("quarter")).checkpoint()
    runs: list[QuarterRun] = []
    waiting = landed.select("source_file").limit(0)
    for (quarter,) in landed.select("quarter").distinct().orderBy("quarter").collect():
        queued = waiting.unionByName(landed.filter(F.col("quarter") == F.lit(quarter)).select("source_file"))
        rows = feed_rows.join(queued, "source_file", "left_semi")
        result = run_import(spark, rows, catalog, company_id)
        runs.append(QuarterRun(quarter, rows, catalog, result))
        queue = f"{result.location}/queue.parquet"
        result.files.filter(~F.col("complete")).select("source_file").write.parquet(queue)
        waiting = spark.read.parquet(queue)
        catalog = Catalog.load(spark, result.location)
    return runs


def variants_with_costs(catalog: Catalog, company_id: int = 1) -> DataFrame:
    """Every variant with its product's catalog number and the company's purchase cost, null when never set."""
    codes = catalog.products.select("product_id", "product_code")
    out = catalog.variants.join(codes, "product_id", "left")
    if catalog.costs is None:
        out = out.withColumn("cost", F.lit(None).cast("decimal(18,4)"))
    else:
        out = out.join(catalog.costs.filter(F.col("company_id") == company_id).select("sku", "cost"), "sku", "left")
    return out.select("sku", "product_code", "size", "unit", "unitqty", "base_list_price", "lst_price", "cost", "active", "to_remove")


def log_report(run: QuarterRun) -> DataFrame:
    """One row per file queued for a run: its rows, failed batch, quarantined rows, and the products it created and updated."""
    r = run.result
    sizes = run.feed.groupBy("source_file").agg(F.count_distinct("row_no").alias("n_rows"))
    failed = r.failures.withColumnRenamed("batch_no", "failed_batch")
    quarantined = r.quarantine.groupBy("source_file").agg(
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in ("blank_code", "new_without_name")])
    counts = r.import_log.groupBy("source_file").agg(F.sum("created").alias("created"), F.sum("updated").alias("updated"))
    joined = r.files.select("source_file", "failed", "complete")
    for part in (sizes, failed, quarantined, counts):
        joined = joined.join(part, "source_file", "left")
    return joined.select(
        "source_file", "n_rows", "failed", "failed_batch", "first_sheet_row", "last_sheet_row",
        F.coalesce("kept_rows", "n_rows").alias("kept_rows"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blank_code", "new_without_name", "created", "updated")], "complete")


def catalog_changes(run: QuarterRun) -> DataFrame:
    """What a run added to or changed in the catalog it started from (see history.catalog_diff)."""
    return history.catalog_diff((run.before.products, run.before.variants), (run.result.products, run.result.variants))


def offer_price_changes(run: QuarterRun) -> DataFrame:
    """Offers whose price a run changed, by vendor (see history.vendor_price_changes)."""
    return history.vendor_price_changes((run.before.offers, run.before.vendors), (run.result.offers, run.result.vendors))


def per_quarter(spark: SparkSession, runs: list[QuarterRun], report: Callable[[QuarterRun], DataFrame], columns: str) -> DataFrame:
    """A report of every run, with the run's quarter in front. columns: the report's schema, for a schedule without runs."""
    parts = [report(run).select(F.lit(run.quarter).alias("quarter"), "*") for run in runs]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"quarter date, {columns}")
