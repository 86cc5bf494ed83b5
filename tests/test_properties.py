"""Properties: results ignore the partition count and the order rows arrive in."""

from collections import Counter

from pyspark.sql import functions as F

from skuforge.plans import jobs
from skuforge.plans.catalog import read_table
from skuforge.operators import cleaning, merge


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_summary_ignores_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(jobs.feed_variant_summary(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(jobs.feed_variant_summary(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_latest_values_ignore_row_order_and_grouping(spark, odd):
    feed = read_table(spark, odd, "feed_rows")
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(feed))
    coded, _ = cleaning.split_blank_codes(kept)
    whole = merge.latest_per_code(coded)
    shuffled = coded.orderBy(F.rand(5)).repartition(7)
    files = [r[0] for r in coded.select("source_file").distinct().collect()]
    parts = [merge.code_state(coded.filter(F.col("source_file") == f)) for f in files]
    merged = merge.latest_from_state(merge.merge_code_states(*parts))
    cols = whole.columns
    assert _rows(whole) == _rows(merge.latest_per_code(shuffled).select(*cols)) == _rows(merged.select(*cols))


def test_positions_equal_a_plain_sort(spark):
    import random

    from skuforge.functions.frames import global_positions, ordered_positions
    rng = random.Random(11)
    keys = sorted({rng.randrange(0, 10 ** 7) for _ in range(3000)})
    names = sorted({"".join(rng.choice("abcXYZé ") for _ in range(rng.randint(1, 6))) for _ in range(800)})
    ids = spark.createDataFrame([(k,) for k in rng.sample(keys, len(keys))], "id long").repartition(6)
    got = {r.id: r.position for r in global_positions(ids, "id", bucket_bits=10).collect()}
    assert got == {k: i + 1 for i, k in enumerate(keys)}
    strs = spark.createDataFrame([(n,) for n in rng.sample(names, len(names))], "name string").repartition(5)
    got = {r.name: r.position for r in ordered_positions(strs, ["name"]).collect()}
    expected = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == {n: i + 1 for i, n in enumerate(expected)}


def test_import_ignores_partition_count_new_ids_included(spark, odd):
    from skuforge.plans.catalog import Catalog
    from skuforge.plans.importer import PRODUCT_OUTPUT, run_import
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            result = run_import(spark, read_table(spark, odd, "feed_rows"), Catalog.load(spark, odd))
            results.append((_rows(result.products.select(*PRODUCT_OUTPUT)), _rows(result.variants), _rows(result.offers)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
