"""The import run end to end on small made-up catalogs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skuforge.plans.importer import PRODUCT_OUTPUT, run_import
from tests.catalog_builder import catalog, cells, feed, product, variant


def _by_code(df):
    return {r.product_code: r for r in df.collect()}


def _base(spark, small, policy="archive"):
    products = [
        product(1, "A", unit_1="EA", unitqty_1="1", size_1="Each", list_1=None, list_price=5),
        product(2, "B", name="Item B", size_1="Box", unit_1="BX", unitqty_1="10"),
        product(3, "HAND", size_1=None),  # hand-made product that no feed lists
    ]
    variants = [variant(10, 1, "AEA1", "Each", "EA", "1", 5), variant(11, 2, "BBX10", "Box", "BX", "10", 0),
                variant(12, 3, "HANDX", None, None, None, 1)]
    return catalog(spark, small, products, variants, policy=policy)


def _feed_rows(spark, small, extra=()):
    rows = [
        {"source_file": "f1.csv", "row_no": 0, **cells("A", "Item A", size_1="Each", unit_1="EA", unitqty_1="1",
                                                      cost_1="3", list_1="4.5", vendor_name="Vendor One")},
        {"source_file": "f1.csv", "row_no": 1, **cells("007", "Seven", size_1="Case", unit_1="CS", unitqty_1="12",
                                                      cost_1="80", list_1="99")},
        {"source_file": "f1.csv", "row_no": 2, **cells("", "no code")},
        {"source_file": "f1.csv", "row_no": 3, **cells("NONAME", "")},
    ]
    return feed(spark, small, rows + list(extra))


@pytest.mark.parametrize("policy,active_after,flag_after", [("archive", False, True), ("flag", True, True),
                                                            ("none", True, False)])
def test_sweep_policies(spark, small, policy, active_after, flag_after):
    result = run_import(spark, _feed_rows(spark, small), _base(spark, small, policy))
    assert result.swept
    got = _by_code(result.products)
    assert set(got) == {"A", "B", "HAND", "7"}  # NONAME is quarantined, the blank code too
    assert (got["B"].active, got["B"].to_remove) == (active_after, flag_after)
    assert (got["HAND"].active, got["HAND"].to_remove) == (active_after, flag_after)
    assert (got["A"].active, got["A"].to_remove) == (True, False)
    assert got["7"].image_updated and got["7"].routes == ["drop_ship"] and float(got["7"].list_price) == 99.0
    assert float(got["A"].list_price) == 4.5
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["blank_code", "new_without_name"]


def test_failed_batch_blocks_the_sweep(spark, small):
    bad = [{"source_file": "f2.csv", "row_no": 0, **cells("B", "Item B", cost_1="$1,200.00")}]
    result = run_import(spark, _feed_rows(spark, small, bad), _base(spark, small))
    assert not result.swept
    got = _by_code(result.products)
    assert (got["HAND"].active, got["HAND"].to_remove) == (True, False)
    assert [(r.source_file, r.batch_no) for r in result.failures.collect()] == [("f2.csv", 0)]
    assert {r.source_file: r.complete for r in result.files.collect()} == {"f1.csv": False, "f2.csv": False}


def test_second_run_with_the_same_feed_changes_nothing(spark, small):
    from skuforge.plans.catalog import Catalog
    base = _base(spark, small)
    first = run_import(spark, _feed_rows(spark, small), base)
    again = Catalog(products=first.products, variants=first.variants, vendors=first.vendors,
                    offers=first.offers.drop("offer_id").withColumn("offer_id", F.monotonically_increasing_id()),
                    companies=base.companies)
    second = run_import(spark, _feed_rows(spark, small), again)
    a = sorted(tuple(r) for r in first.products.select(*PRODUCT_OUTPUT).collect())
    b = sorted(tuple(r) for r in second.products.select(*PRODUCT_OUTPUT).collect())
    assert a == b
    assert second.import_log.agg(F.sum("created"), F.sum("updated")).first() == (0, 0)


def test_shared_sku_goes_to_the_lowest_code(spark, small):
    rows = [{"source_file": "f.csv", "row_no": 0, **cells("A1", "x", unit_1="BX", unitqty_1="10", list_1="1")},
            {"source_file": "f.csv", "row_no": 1, **cells("A", "y", unit_1="1BX", unitqty_1="10", list_1="2")}]
    result = run_import(spark, feed(spark, small, rows), catalog(spark, small, [product(1, "Z")]))
    owners = {r.sku: r.product_id for r in result.variants.collect()}
    ids = {r.product_code: r.product_id for r in result.products.collect()}
    assert owners == {"A1BX10": ids["A"]}


def test_dropped_size_stays_flagged_under_flag_policy(spark, small):
    from skuforge.plans.catalog import Catalog
    products = [product(1, "A", size_1="Each", unit_1="EA", unitqty_1="1", size_2="Box", unit_2="BX", unitqty_2="10")]
    variants = [variant(10, 1, "AEA1", "Each", "EA", "1", 1), variant(11, 1, "ABX10", "Box", "BX", "10", 9)]
    base = catalog(spark, small, products, variants, policy="flag")
    rows = [{"source_file": "f.csv", "row_no": 0, **cells("A", "Item A", size_1="Each", unit_1="EA", unitqty_1="1")}]
    first = run_import(spark, feed(spark, small, rows), base)
    flags = {r.sku: (r.active, r.to_remove) for r in first.variants.collect()}
    assert flags == {"AEA1": (True, False), "ABX10": (True, True)}
    again = Catalog(first.products, first.variants, first.vendors, first.offers, base.companies)
    second = run_import(spark, feed(spark, small, rows), again)
    flags = {r.sku: (r.active, r.to_remove) for r in second.variants.collect()}
    assert flags == {"AEA1": (True, False), "ABX10": (True, True)}


def test_last_row_wins_per_column(spark, small):
    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    rows = [{"source_file": "late.csv", "received_at": t2, "row_no": 0, "product_code": "A", "name": "late",
             "mfr_num": None, "upc_code": ""},
            {"source_file": "early.csv", "received_at": t1, "row_no": 5, "product_code": "A", "name": "early",
             "mfr_num": "M-1", "upc_code": "123"}]
    base = catalog(spark, small, [product(1, "A", mfr_num="OLD", upc_code="999")])
    got = _by_code(run_import(spark, feed(spark, small, rows), base).products)["A"]
    assert (got.name, got.mfr_num, got.upc_code) == ("late", "M-1", "")


def test_product_diff_lists_changes_and_creations(spark, small, tmp_path):
    from skuforge.plans import jobs
    folder = tmp_path / "tables"
    folder.mkdir()
    base = _base(spark, small)
    base.products.write.parquet(str(folder / "catalog_products.parquet"))
    base.variants.write.parquet(str(folder / "catalog_variants.parquet"))
    base.vendors.write.parquet(str(folder / "vendor_partners.parquet"))
    base.offers.write.parquet(str(folder / "supplier_offers.parquet"))
    base.companies.write.parquet(str(folder / "companies.parquet"))
    _feed_rows(spark, small).write.parquet(str(folder / "feed_rows.parquet"))
    diff = {r.product_code: r for r in jobs.import_product_diff(spark, str(folder)).collect()}
    assert diff["7"].created and diff["7"].list_price_before is None
    assert (diff["B"].active_before, diff["B"].active_after, diff["B"].to_remove_after) == (True, False, True)
    assert float(diff["A"].list_price_before) == 5.0 and float(diff["A"].list_price_after) == 4.5
    assert not diff["A"].created


def test_import_leaves_no_duplicate_keys(spark, small):
    from skuforge.operators.merge import check_unique
    result = run_import(spark, _feed_rows(spark, small), _base(spark, small))
    dup = check_unique(result.products, result.variants, result.attribute_lines)
    assert dup.filter(F.col("kind") != "product_code").count() == 0


def test_write_catalog_round_trip(spark, odd, tmp_path):
    from skuforge.plans.catalog import Catalog
    from skuforge.sources.catalog_store import read_catalog, tables_equal, write_catalog
    base = Catalog.load(spark, odd)
    write_catalog(base, str(tmp_path / "one"))
    write_catalog(base, str(tmp_path / "two"))
    one, two = read_catalog(spark, str(tmp_path / "one")), read_catalog(spark, str(tmp_path / "two"))
    for name in ("products", "variants", "vendors", "offers"):
        assert tables_equal(getattr(base, name), getattr(one, name)), name
        assert tables_equal(getattr(one, name), getattr(two, name)), name


def test_single_variant_offer_uses_its_slot_and_highest_vendor(spark, small):
    # Made-up vendors: two contacts share one name.
    vendors = [{"partner_id": 4, "name": "Acme", "active": True}, {"partner_id": 9, "name": "Acme", "active": True}]
    base = catalog(spark, small, [product(1, "Z")], vendors=vendors)
    rows = [{"source_file": "f.csv", "row_no": 0, **cells("Q", "Only slot two", vendor_name="Acme", size_2="Box",
                                                         unit_2="BX", unitqty_2="10", cost_2="7.5", list_2="9")}]
    result = run_import(spark, feed(spark, small, rows), base)
    offers = [(r.partner_id, r.variant_id, float(r.price)) for r in result.offers.collect()]
    assert offers == [(9, None, 7.5)]


def test_second_import_of_the_given_feed_changes_nothing(spark, odd):
    from collections import Counter

    from skuforge.plans.catalog import Catalog, read_table
    base = Catalog.load(spark, odd)
    feed_rows = read_table(spark, odd, "feed_rows")
    first = run_import(spark, feed_rows, base)
    second = run_import(spark, feed_rows, Catalog(first.products, first.variants, first.vendors, first.offers,
                                                  base.companies))
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(first.products.select(*PRODUCT_OUTPUT)) == rows(second.products.select(*PRODUCT_OUTPUT))
    assert rows(first.variants) == rows(second.variants)
    assert second.import_log.agg(F.sum("created"), F.sum("updated")).first() == (0, 0)


def test_the_next_run_reads_the_last_runs_folder_and_keeps_costs_and_lines(spark, small):
    from skuforge.sources.catalog_store import read_catalog

    rows = _feed_rows(spark, small)
    first = run_import(spark, rows, _base(spark, small), company_id=1)
    start = read_catalog(spark, first.location)
    other = start.costs.limit(1).select(F.lit(4).cast("long").alias("company_id"), "sku", "cost")
    start.costs = start.costs.unionByName(other)
    second = run_import(spark, rows, start, company_id=1)
    assert sorted(map(tuple, second.costs.collect())) == sorted(map(tuple, start.costs.collect()))
    assert sorted(map(tuple, second.attribute_lines.collect())) == sorted(map(tuple, first.attribute_lines.collect()))
