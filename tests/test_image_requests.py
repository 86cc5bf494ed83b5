"""Image requests as a stream: retries, restarts and the size of the stream's state."""

import datetime as dt
import time

from skuforge.streaming.image_requests import serve_image_requests
from tests import catalog_builder as build

SCHEMA = "request_id long, requested_at timestamp, received_at timestamp, kind string, product_id long, variant_id long, visitor_id long"


def test_late_retries_count_once_and_old_requests_leave_the_state(spark, small, tmp_path):
    day = dt.datetime(2026, 3, 1)
    catalog = build.catalog(spark, small, [build.product(1, "A", image_url="u/1", image_updated=True), build.product(2, "B", image_url="u/7", image_updated=True),
                                           build.product(3, "C", image_url="u/3")], [build.variant(5, 2, "B1", "M", "EA", "1", 1)])
    request = lambda i, kind, product=None, variant=None, hours=0: (i, day + dt.timedelta(hours=hours), day, kind, product, variant, None)
    first, other = request(1, "product", 1, hours=5), request(2, "variant", None, 5)
    sittings = [[first, first, other, request(3, "product", 3)], [request(i, "product", 9) for i in range(10, 30)],
                [first, request(4, "product", 1, hours=2), request(5, "product", None)]]
    for rows in sittings:
        df = spark.createDataFrame(rows, SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        found = serve_image_requests(spark, f"{tmp_path}/landing", df.schema, catalog.products, catalog.variants, catalog.companies,
                                     f"{tmp_path}/out", f"{tmp_path}/progress", retry_window="1 second")
        time.sleep(1)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 2, day + dt.timedelta(hours=2), True, False, False), (2, 1, day, False, True, True)]
    assert spark.read.parquet(f"{tmp_path}/out/requests").where("request_id = 1").count() == 1
    held = spark.read.format("statestore").load(f"{tmp_path}/progress").selectExpr("key.request_id").collect()
    assert len(held) < 20


def test_a_batch_writes_few_files_for_each_day(spark, small, tmp_path):
    # Made-up requests: one for each of twenty products on each of thirty days.
    catalog = build.catalog(spark, small, [build.product(i, f"A{i}", image_url="u/1", image_updated=True) for i in range(20)])
    start = dt.datetime(2026, 3, 1)
    rows = [(i, start + dt.timedelta(days=i % 30), start, "product", i // 30, None, None) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        found = serve_image_requests(spark, f"{tmp_path}/landing", df.schema, catalog.products, catalog.variants, catalog.companies,
                                     f"{tmp_path}/out", f"{tmp_path}/progress")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r.product_id, r.n_requests) for r in found.collect()) == [(i, 30) for i in range(20)]
    assert 30 <= len(list((tmp_path / "out/requests").rglob("*.parquet"))) < 60
