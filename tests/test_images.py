"""The image job: one fetch per distinct URL, flags after the job, and a second run."""

from pyspark.sql import functions as F

from skuforge.operators import images
from skuforge.plans.catalog import read_table


def _queue(products):
    return products.filter(F.col("image_updated") & ~F.col("image_failed")).select(
        "product_id", "image_url", "company_id", "image_updated", "image_failed")


def test_a_later_run_takes_stored_images_from_the_store(spark, tmp_path):
    urls = lambda *x: spark.createDataFrame([(u,) for u in x], "url string")
    never = lambda url: (_ for _ in ()).throw(AssertionError("fetched again"))
    first = images.fetch_into_store(spark, urls("a", "b", "a", None, "x7"), f"{tmp_path}/store")
    assert {(r.url, r.ok) for r in first.collect()} == {("a", True), ("b", True), ("x7", False)}
    again = images.fetch_into_store(spark, urls("b", "a", "b"), f"{tmp_path}/store", never)
    assert sorted((r.url, bytes(r.content)) for r in again.collect()) == [("a", b"a"), ("b", b"b")]
    more = images.fetch_into_store(spark, urls("b", "c", "x7"), f"{tmp_path}/store")
    assert {(r.url, r.ok) for r in more.collect()} == {("b", True), ("c", True), ("x7", False)}
    assert spark.read.parquet(f"{tmp_path}/store").where("ok").groupBy("url").count().where("count > 1").isEmpty()


def test_second_run_fetches_nothing_for_successes(spark, small, tmp_path):
    products = read_table(spark, small, "catalog_products")
    companies = read_table(spark, small, "companies")
    first = images.download(spark, _queue(products), companies, str(tmp_path / "one"))
    fetched = spark.read.parquet(str(tmp_path / "one" / "images"))
    urls = [r.url for r in fetched.collect()]
    assert len(urls) == len(set(urls))
    flags = first.select("product_id", F.col("image_updated").alias("u"), F.col("image_failed").alias("f"))
    after = (products.join(flags, "product_id", "left")
             .withColumn("image_updated", F.coalesce("u", "image_updated"))
             .withColumn("image_failed", F.coalesce("f", "image_failed")).drop("u", "f"))
    ok_ids = {r.product_id for r in first.filter("ok").collect()}
    second_queue = {r.product_id for r in _queue(after).collect()}
    assert ok_ids and not (ok_ids & second_queue)
    failed = first.filter(~F.col("ok")).collect()
    assert all(r.image_failed and r.image_updated for r in failed)
    stored = spark.read.parquet(str(tmp_path / "one" / "product_images"))
    logos = stored.join(first.filter(~F.col("ok")).select("product_id"), "product_id").select("image").collect()
    assert all(bytes(r.image).startswith(b"logo:") for r in logos)
