"""Plan shape: no cartesian products between data tables, no row-at-a-time Python, and filters
and column pruning reaching the Parquet scans."""

import os

from pyspark.sql import functions as F

from skuforge.operators import cleaning, merge
from skuforge.plans import jobs
from skuforge.plans.catalog import Catalog, read_table
from skuforge.plans.importer import merge_stage
from skuforge.schema import FEED_FIELDS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_counts_use_no_cartesian_product(spark, small):
    plan = _plan(jobs.shop_search_counts(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_search_counts_shuffle_no_product_sets_for_searches(spark, small):
    assert "bits#" not in _plan(jobs.shop_search_counts(spark, small))


def test_an_import_shuffles_the_feeds_latest_rows_no_more_to_match_them(spark, small):
    stage = merge_stage(spark, read_table(spark, small, "feed_rows"), Catalog.load(spark, small), 1)
    assert "Exchange" not in _plan(stage.latest)


def test_no_task_sorts_the_texts_of_the_feed_file_it_reads(spark, small):
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(read_table(spark, small, "feed_rows")))
    plan = _plan(merge.latest_per_code(merge.lasting_rows(kept)))
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange hashpartitioning(product_code"):]


def test_new_products_are_numbered_without_their_texts(spark):
    code = F.format_string("A%03d", 9 - F.col("id"))
    new = spark.range(9).select(*[(code if f == "product_code" else F.lit("text")).alias(f) for f in FEED_FIELDS], F.lit("a.csv").alias("source_file"))
    found = merge.insert_products(new, new.select("product_code", F.lit(1).alias("list_price")), 5, 1)
    kept = [line for line in _plan(found).splitlines() if "ExistingRDD" in line]
    assert kept and not any("description" in line for line in kept)
    assert [r.product_code for r in found.orderBy("product_id").collect()] == [f"A{i:03d}" for i in range(1, 10)]


def test_merge_plans_are_equi_joins(spark, small):
    for job in (jobs.detect_changes, jobs.update_products, jobs.rebuild_offers, jobs.priced_selection):
        plan = _plan(job(spark, small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
        assert "BatchEvalPython" not in plan, job.__name__


def test_scan_prunes_columns(spark, small):
    plan = _plan(jobs.removal_candidates(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan.split("ReadSchema:")[1]
    assert "PushedFilters: [IsNotNull(to_remove), EqualTo(to_remove,true)]" in scan
    assert os.path.exists(small)
