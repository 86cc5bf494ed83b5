"""Cost periods, quarterly runs and their reports, shop pages and reused images. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skuforge.operators import cleaning, history, storefront
from skuforge.plans import jobs, quarters
from tests.catalog_builder import catalog, cells, feed, product, variant

Q1, Q2, Q3 = dt.datetime(2026, 2, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 8, 1)


def _row(file, at, row_no, code, name="x", **kw):
    return {"source_file": file, "received_at": at, "row_no": row_no, **cells(code, name, **kw)}


def test_cost_periods(spark, small):
    box = {"unit_1": "BX", "unitqty_1": "10"}
    rows = [_row("a", Q1, 0, "A", cost_1="1", **box), _row("a", Q1, 1, "A", cost_1="2", **box),
            _row("b", Q2, 0, "A", cost_1="2.00", **box), _row("c", Q2, 0, "OTHER", cost_1="5", **box),
            _row("d", Q3, 0, "A", cost_1="", **box), _row("e", Q3, 0, "A", cost_1="2", **box)]
    rows.append(rows[0])
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(feed(spark, small, rows)))
    got = history.cost_history(kept).filter("sku = 'ABX10'").orderBy("period_no").collect()
    assert [(r.period_no, float(r.cost), r.n_files) for r in got] == [(1, 2.0, 2), (2, 0.0, 1), (3, 2.0, 1)]
    assert [r.valid_from for r in got] == [Q1, Q3, Q3] and [r.valid_to for r in got] == [Q3, Q3, None]


def test_quarters_keep_untouched_rows_and_requeue_failed_files(spark, small):
    slot = {"unit_1": "EA", "unitqty_1": "1", "size_1": "Each"}
    rows = [_row("q1", Q1, 0, "A", cost_1="3", list_1="5", **slot),
            _row("q2", Q2, 0, "B", cost_1="N/A", **slot),
            _row("q3", Q3, 0, "C", cost_1="4", list_1="6", **slot)]
    vendors = [{"partner_id": 1, "name": "Acme", "active": True}]
    runs = quarters.run_quarters(spark, feed(spark, small, rows), catalog(spark, small, [product(1, "Z")], vendors=vendors))
    assert [r.quarter for r in runs] == [dt.date(2026, 1, 1), dt.date(2026, 4, 1), dt.date(2026, 7, 1)]
    report = {(r.quarter.month, r.source_file): r for r in quarters.per_quarter(spark, runs, quarters.log_report, "").collect()}
    assert sorted(report) == [(1, "q1"), (4, "q2"), (7, "q2"), (7, "q3")]  # q2 failed and stays queued
    assert (report[1, "q1"].complete, report[1, "q1"].created, report[1, "q1"].kept_rows) == (True, 1, 1)
    assert (report[4, "q2"].failed, report[4, "q2"].failed_batch, report[4, "q2"].kept_rows) == (True, 0, 0)
    assert (report[7, "q3"].complete, report[7, "q3"].created) == (False, 1)
    after = jobs.Catalog.load(spark, runs[-1].result.location)
    costs = {r.sku: r.cost for r in quarters.variants_with_costs(after).collect()}
    assert costs == {"AEA1": Decimal("3.0000"), "CEA1": Decimal("4.0000")}
    changes = {(r.code, r.change) for r in quarters.catalog_changes(runs[0]).collect()}
    assert changes == {("Z", "changed"), ("A", "added"), ("AEA1", "added")}


def test_diff_is_empty_for_equal_catalogs_and_turns_around(spark, small):
    a = catalog(spark, small, [product(1, "A", list_price=1), product(2, "B")], [variant(5, 1, None, None, None, None, 1)])
    b = catalog(spark, small, [product(1, "A", list_price=2)], [variant(5, 1, None, None, None, None, 1)])
    one, two = (a.products, a.variants), (b.products, b.variants)
    assert history.catalog_diff(one, one).isEmpty()
    there = {(r.code, r.change, r.list_price_before, r.list_price_after) for r in history.catalog_diff(one, two).collect()}
    back = {(r.code, r.change, r.list_price_after, r.list_price_before) for r in history.catalog_diff(two, one).collect()}
    assert there == {("A", "changed", Decimal(1), Decimal(2)), ("B", "removed", Decimal(0), None)}
    assert back == {("A", "changed", Decimal(1), Decimal(2)), ("B", "added", Decimal(0), None)}


def test_vendor_prices_compare_the_lowest_of_equal_offers(spark):
    contacts = spark.createDataFrame([(1, "Acme"), (2, "Acme"), (3, None), (4, "Bolt")], "partner_id long, name string")
    kind = "partner_id long, product_id long, variant_id long, currency string, price decimal(18,4)"
    offers = lambda rows: (spark.createDataFrame([(p, i, v, "USD", Decimal(x)) for p, i, v, x in rows], kind), contacts)
    before = offers([(1, 7, None, 5), (2, 7, None, 3), (1, 8, 80, 4), (3, 9, None, 1), (4, 7, None, 2)])
    after = offers([(2, 7, None, 4), (1, 8, 80, 1), (3, 9, None, 2), (4, 7, None, 2), (4, 8, None, 2)])
    got = [tuple(r) for r in history.vendor_price_changes(before, after).collect()]
    assert got == [("Acme", 2, 1, 1, Decimal(7), Decimal(5))]


def test_shop_pages(spark, small):
    products = [product(1, "A", list_price=9, mfr_name="", vendor_name=" "), product(2, "B"), product(3, "C", is_published=False)]
    variants = [variant(12, 1, "s2", "Box", "BX", "1", 0), variant(11, 1, None, None, "EA", "1", 4, to_remove=True),
                variant(13, 1, "s3", "Box", "BX", "2", 4, active=False), variant(14, 3, "s4", "Box", "BX", "2", 4)]
    cat = catalog(spark, small, products, variants)
    got = {r.product_id: r for r in storefront.shop_pages(cat.products, cat.variants).collect()}
    assert sorted(got) == [1, 2] and got[2].variants == []
    assert [tuple(v) for v in got[1].variants] == [(11, None, None, Decimal(4)), (12, "s2", "Box", Decimal(9))]
    assert (got[1].mfr_name, got[1].vendor_name) == (None, " ")


def test_refreshed_images_are_reused(spark, small):
    got = jobs.refresh_images(spark, small)
    assert got.filter("reused AND NOT ok").isEmpty() and not got.isEmpty()
    expected = ~F.coalesce(F.trim("image_url") == "", F.lit(True)) & ~F.col("image_url").endswith("7")
    assert got.filter((F.col("ok") != expected) | (F.col("image_failed") == F.col("ok")) | (F.col("image_updated") == F.col("ok"))).isEmpty()
