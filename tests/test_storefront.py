"""Storefront filters and the per-search counts, against brute force on made-up data."""

import random

import pandas as pd
from pyspark.sql import functions as F

from skuforge.functions.columns import contains_like, like_literal
from skuforge.functions.productsets import count_batches
from skuforge.functions.textmatch import PatternSet
from skuforge.operators import storefront as shop
from tests.catalog_builder import catalog, product, variant


def test_like_pattern_set_matches_spark_like(spark):
    rng = random.Random(7)
    alphabet = "ab%_\\ "
    texts = ["".join(rng.choice("ab\\ %_") for _ in range(rng.randint(0, 8))) for _ in range(60)]
    patterns = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(40)})
    ps = PatternSet([(p, p) for p in patterns])
    expected = {(t, p) for t in texts for p in patterns if p in ps.matches(t)}
    df = spark.createDataFrame([(t,) for t in texts], "t string").crossJoin(
        spark.createDataFrame([(p,) for p in patterns], "p string"))
    hit = contains_like(F.col("t"), like_literal(F.col("p")))
    got = {(r.t, r.p) for r in df.filter(hit).collect()}
    assert got == expected


def test_facet_runs_follow_adjacency(spark, small):
    products = [product(1, "P1"), product(2, "P2"), product(3, "P3")]
    # Sizes of made-up variants: product 1 has A1 and B1, product 2 has A2 and B1, product 3 A1 only.
    variants = [variant(1, 1, "s1", "A1", "u", "1", 1), variant(2, 1, "s2", "B1", "u", "1", 1),
                variant(3, 2, "s3", "A2", "u", "1", 1), variant(4, 2, "s4", "B1", "u", "1", 1),
                variant(5, 3, "s5", "A1", "u", "1", 1)]
    cat = catalog(spark, small, products, variants)
    values = spark.createDataFrame([(1, "A", "A1"), (1, "B", "B1"), (2, "A", "A2"), (2, "B", "B1"), (3, "A", "A1")],
                                   "product_id long, attribute string, value string")
    grouped = shop.filter_facets(spark, cat.products, values, [("A", "A1"), ("A", "A2"), ("B", "B1")])
    assert sorted(r.product_id for r in grouped.collect()) == [1, 2]
    split = shop.filter_facets(spark, cat.products, values, [("A", "A1"), ("B", "B1"), ("A", "A2")])
    assert sorted(r.product_id for r in split.collect()) == []


def test_search_text_wildcards_and_backslash(spark, small):
    products = [product(1, "R", name="Red Ring"), product(2, "Q", name="ring red"), product(3, "S", name="a\\b")]
    cat = catalog(spark, small, products)
    assert [r.product_id for r in shop.search_text(cat.products, "d_r", False).collect()] == [1]
    assert [r.product_id for r in shop.search_text(cat.products, "ring red", False).collect()] == [2]
    assert [r.product_id for r in shop.search_text(cat.products, "a\\b", False).collect()] == [3]


def test_cart_rule(spark):
    visitors = spark.createDataFrame([(1, 1, None), (2, 1, ["portal"]), (3, 2, []), (4, 3, ["public"]), (5, 9, None)],
                                     "visitor_id long, company_id long, groups array<string>")
    companies = spark.createDataFrame([(1, True), (2, None), (3, False)], "company_id long, hide_cart boolean")
    got = {r.visitor_id: r.can_buy for r in shop.cart_eligibility(visitors, companies).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True}


def test_search_counts_equal_brute_force(spark, small):
    rng = random.Random(3)
    words = ["pipette", "tip", "glove", "50%", "a_b", "x\\y", "Tube"]
    products, variants = [], []
    for i in range(1, 41):
        name = " ".join(rng.choice(words) for _ in range(3))
        products.append(product(i, f"C{i}", name=name, description=rng.choice(["", "sterile tip", None]),
                                category_ids=rng.choice([[1], [2], [3], [], None]), active=rng.random() > 0.1))
        variants.append(variant(i, i, f"S{i}", rng.choice(["Box", "Case", "Each"]), "u", "1", 1))
    cat = catalog(spark, small, products, variants)
    cats = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "category_id long, parent_id long")
    closure = shop.category_descendants(spark, cats)
    searches = []
    for sid in range(1, 31):
        text = rng.choice([None, "", "tip", "TIP", "50%", "a_b", "x\\y", "p_pette", "zzz"])
        facets = rng.choice([None, [], [("Size", "Box")], [("Size", "Box"), ("Size", "Case")], [(None, "Box")]])
        searches.append((sid, text, rng.choice([None, 1, 2, 3]), facets, rng.random() > 0.5))
    sdf = spark.createDataFrame(searches, "search_id long, search_text string, category_id long, "
                                          "facets array<struct<attribute:string,value:string>>, in_description boolean")
    got = {r.search_id: r.n_products for r in shop.shop_search_counts(spark, sdf, cat.products, cat.variants, closure).collect()}
    # Brute force: every search against every product, one at a time.
    expected = {}
    for sid, text, cat_id, facets, in_desc in searches:
        n = shop.shop_search(spark, cat.products, cat.variants, closure, text or None, cat_id, facets or None, bool(in_desc))
        expected[sid] = n.count()
    assert got == expected


def test_sets_are_counted_over_all_ranges_and_rows(spark, tmp_path):
    bits = lambda *places: bytes(sum(1 << p % 8 for p in places if p // 8 == i) for i in range(4096))
    # Made-up sets: a range's sets follow each other, and the first one comes in two rows.
    rows = [("a", 1, bits(0, 9)), ("b", 1, bits(9, 500)), ("a", 1, bits(500)), ("a", 2, bits(3)), ("c", 2, bits(3, 4))]
    spark.createDataFrame(rows, "key string, bucket long, bits binary").coalesce(1).write.parquet(f"{tmp_path}/sets")
    searches = {"one": [["a"]], "both": [["a"], ["b"]], "either": [["b", "c"]], "mixed": [["a"], ["b", "c"]], "unknown": [["a"], ["x"]]}
    found = count_batches(iter([pd.DataFrame({"spec": [*searches], "parts": [*searches.values()]})]), f"file://{tmp_path}/sets")
    assert {r.spec: r.n for frame in found for r in frame.itertuples()} == {"one": 4, "both": 2, "either": 4, "mixed": 3, "unknown": 0}
