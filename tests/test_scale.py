"""Behaviour that shows only on larger, deeper or longer inputs than the shared tables hold."""

import pytest
from pyspark.sql import functions as F

from skuforge.functions.frames import ordered_positions
from skuforge.functions.textmatch import read_patterns
from skuforge.operators import cleaning, merge
from skuforge.operators.storefront import category_descendants
from skuforge.session import read_if_present
from skuforge.sources import parts
from tests.catalog_builder import catalog, feed, product


def test_positions_keep_every_row_of_a_wide_table(spark):
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("payload"), "id").repartition(16)
    got = ordered_positions(rows, ["key"]).agg(
        F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")).first()
    assert tuple(got) == (n, n, 1, n, n)


def test_category_closure_follows_long_chains_and_cycles(spark):
    chain = [(i, i - 1 if i else None) for i in range(150)] + [(900, 901), (901, 902), (902, 900), (903, 5000)]
    got = {(r[0], r[1]): r[2] for r in category_descendants(spark, spark.createDataFrame(chain, "category_id long, parent_id long")).collect()}
    expected = {(a, b): b - a for a in range(150) for b in range(a, 150)}
    expected |= {(900 + a, 900 + b): (a - b) % 3 for a in range(3) for b in range(3)} | {(903, 903): 0}
    assert got == expected


def test_parts_of_uploads_with_one_name_stay_apart():
    assert parts.part_folder("file:///out", "co1/feed.csv") != parts.part_folder("file:///out", "co2/feed.csv")


def test_a_missing_pattern_folder_is_an_error_but_a_missing_table_is_none(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_patterns(f"file://{tmp_path}/none")
    assert read_if_present(spark, f"{tmp_path}/none") is None
    (tmp_path / "damaged.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/damaged.parquet")


def test_a_repeated_catalog_number_leaves_only_the_rows_and_descriptions_that_last(spark, small):
    # Made-up rows: the last file has no description column, the one before has no name column.
    rows = [{"source_file": "a.csv", "row_no": n, "product_code": "A", "name": f"n{n}", "description": f"d{n}"} for n in range(150)]
    rows += [{"source_file": "b.csv", "row_no": 70, "product_code": "A", "description": "last"},
             {"source_file": "c.csv", "row_no": 3, "product_code": "A", "upc_code": "5"},
             {"source_file": "c.csv", "row_no": 4, "product_code": "B", "name": "other", "description": "text"}]
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(feed(spark, small, rows)))
    found = merge.lasting_rows(kept)
    assert sorted((r.source_file, r.row_no, r.description) for r in found.collect()) == [
        ("a.csv", 149, None), ("b.csv", 70, "last"), ("c.csv", 3, None), ("c.csv", 4, "text")]
    columns = merge.latest_per_code(kept).columns
    assert sorted(map(str, merge.latest_per_code(found).select(*columns).collect())) == sorted(map(str, merge.latest_per_code(kept).collect()))


def test_descriptions_that_the_feed_replaces_are_compared_without_their_text(spark, small):
    products = catalog(spark, small, [product(64 * n, f"P{n}", description=f"text {n}") for n in range(1, 5)]).products
    values = feed(spark, small, [{"source_file": "a.csv", "row_no": n, "product_code": f"P{n}", "description": text}
                                 for n, text in ((1, "text 1"), (2, "new"), (3, None))])
    latest = cleaning.type_cells(values).join(merge.code_owners(products), "product_code")
    found, others = merge.split_by_match(products, latest.select("product_id", F.col("description").isNotNull().alias("described")))
    assert {r.product_code: r.description for r in found.collect()} == {"P1": None, "P2": None, "P3": "text 3"}
    assert [(r.product_code, r.description) for r in others.collect()] == [("P4", "text 4")]
    after = merge.apply_feed_values(found, latest)
    assert {r.product_code: (r.description, r.matched, r.changed) for r in after.collect()} == {
        "P1": ("text 1", True, False), "P2": ("new", True, True), "P3": ("text 3", True, False)}
    assert sorted(after.columns) == sorted(merge.apply_feed_values(products, latest).columns)
