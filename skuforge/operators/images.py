"""Image enrichment: the download queue, fetching each distinct URL once, and applying the
results (image or company logo, and the two flags)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.functions import ship_by_value
from skuforge.functions.frames import global_positions
from skuforge.session import read_if_present
from skuforge.sources import fetchers

IMAGE_BATCH = 80
# About how many URLs a fetch task handles; how many tasks run at once is the session's choice.
URLS_PER_TASK = 1000
IMAGES_SCHEMA = "url string, ok boolean, content binary, error string"


def pending_images(products: DataFrame, batch_size: int = IMAGE_BATCH) -> DataFrame:
    """The download queue: image_updated and not image_failed (archived products included), in
    product_id order, cut into batches of `batch_size` (batch_no from 0). Positions are exact
    and computed without a single-task sort."""
    queue = products.filter(F.col("image_updated") & ~F.col("image_failed")).select("product_id", "image_url")
    ranked = global_positions(queue, "product_id")
    return ranked.select("product_id", "image_url", F.floor((F.col("position") - 1) / batch_size).cast("long").alias("batch_no"))


def queued(products: DataFrame) -> DataFrame:
    """The products whose image is due, with what the image job needs of them."""
    return products.filter(F.col("image_updated") & ~F.col("image_failed")).select(
        "product_id", "image_url", "company_id", "image_updated", "image_failed")


def with_flags(products: DataFrame, after: DataFrame) -> DataFrame:
    """The products with the image flags that a job left them (`after`: one row per product it handled)."""
    flags = ("image_updated", "image_failed")
    new = after.select("product_id", *[F.col(f).alias(f"_{f}") for f in flags])
    return products.join(new, "product_id", "left").withColumns(
        {f: F.coalesce(f"_{f}", f) for f in flags}).select(*products.columns)


def fetch_images(spark: SparkSession, urls: DataFrame, out: str, fetcher: fetchers.Fetcher = fetchers.url_echo_fetcher,
                 stored: DataFrame | None = None) -> DataFrame:
    """Fetch each distinct non-null URL once (URLs already in `stored` are skipped) and write the
    results, keyed by URL, to `out` before anything uses them; returns them read back. Spark may
    re-run a task, but a URL's result is written once, so the image applied is the stored one."""
    ship_by_value(fetchers)
    todo = urls.filter(F.col("url").isNotNull()).select("url").distinct()
    if stored is not None:
        todo = todo.join(stored.select("url"), "url", "left_anti")
    tasks = max(spark.sparkContext.defaultParallelism, -(-todo.count() // URLS_PER_TASK))
    fetched = todo.repartition(tasks, "url").mapInPandas(
        lambda it: fetchers.fetch_batches(it, fetcher), IMAGES_SCHEMA)
    fetched.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def fetch_into_store(spark: SparkSession, urls: DataFrame, store: str, fetcher: fetchers.Fetcher = fetchers.url_echo_fetcher) -> DataFrame:
    """One row (url, ok, content, error) for each distinct non-null URL, from a store of images that outlives a run.

    Images that any run stored before are taken from `store` and not fetched again; failures are tried again. What this run
    fetches is added to the store first, in a folder of its own."""
    wanted = urls.filter(F.col("url").isNotNull()).select("url").distinct()
    before = read_if_present(spark, store)
    kept = None if before is None else before.where("ok").select("url", "ok", "content", "error")
    fetched = fetch_images(spark, wanted, f"{store.rstrip('/')}/run={uuid.uuid4().hex}", fetcher, kept)
    if kept is None:
        return fetched
    return fetched.unionByName(kept.join(wanted, "url", "left_semi").dropDuplicates(["url"]))


def default_logos(companies: DataFrame) -> DataFrame:
    """(company_id, logo): a placeholder logo per company, the company name as bytes."""
    return companies.select("company_id", F.encode(F.concat(F.lit("logo:"), F.col("name")), "utf-8").alias("logo"))


def apply_images(selected: DataFrame, images: DataFrame, logos: DataFrame) -> DataFrame:
    """Per selected product (product_id, image_url, company_id, image_updated, image_failed):
    ok, the stored image (the fetched bytes, else the company logo) and the flags after the
    job. Success clears both flags; failure sets image_failed and keeps image_updated."""
    res = images.select(F.col("url").alias("image_url"), F.col("ok").alias("_ok"), F.col("content").alias("_bytes"))
    j = selected.join(res, "image_url", "left").join(logos, "company_id", "left")
    ok = F.coalesce("_ok", F.lit(False))
    return j.select(
        "product_id", "image_url", ok.alias("ok"),
        F.when(ok, F.lit(False)).otherwise(F.col("image_updated")).alias("image_updated"),
        F.when(ok, F.lit(False)).otherwise(F.lit(True)).alias("image_failed"),
        F.when(ok, F.col("_bytes")).otherwise(F.col("logo")).alias("image"))


def download(spark: SparkSession, selected: DataFrame, companies: DataFrame, out: str,
             fetcher: fetchers.Fetcher = fetchers.url_echo_fetcher, stored: DataFrame | None = None,
             logos: DataFrame | None = None) -> DataFrame:
    """Fetch the selected products' images (each distinct URL once), store each product's image
    and return (product_id, image_url, ok, image_updated, image_failed) after the job. The
    product images are written to `<out>/product_images`."""
    images = fetch_images(spark, selected.select(F.col("image_url").alias("url")), f"{out}/images", fetcher, stored)
    if stored is not None:
        images = images.unionByName(stored.select("url", "ok", "content", "error"))
    applied = apply_images(selected, images, logos if logos is not None else default_logos(companies))
    applied.write.mode("errorifexists").parquet(f"{out}/product_images")
    return spark.read.parquet(f"{out}/product_images").drop("image")


def due_on_request(requests: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Requests resolved to products: a 'variant' request to its variant's product; ids matching
    nothing are dropped. Returns (request_id, requested_at, product_id)."""
    by_variant = requests.filter(F.col("kind") == "variant").join(
        variants.select("variant_id", F.col("product_id").alias("_vp")), "variant_id").select(
        "request_id", "requested_at", F.col("_vp").alias("product_id"))
    by_product = requests.filter(F.col("kind") == "product").select("request_id", "requested_at", "product_id")
    return by_variant.unionByName(by_product).join(products.select("product_id"), "product_id", "left_semi")

