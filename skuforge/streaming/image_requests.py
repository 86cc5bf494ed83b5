"""Serve image requests as a stream: refetch, once each, the images of requested products that
are still flagged for download.

Most retried requests (identical rows) come soon after the first. The stream's own de-duplication drops them;
it remembers a request for `retry_window` after it came, so its state doesn't grow with the stream's age. Later
retries are found in the table of answered requests, where only the days that a micro-batch asks for are read.

Each micro-batch resolves variant requests to products, keeps the due ones, records them under
`<out>/requests/batch=<id>/day=<day>`, and fetches the due products that no earlier batch fetched, writing results
under `<out>/fetched/batch=<id>`. Both writes replace their batch folder, so a replayed batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuforge.operators import images
from skuforge.session import read_if_present
from skuforge.sources import fetchers


REQUESTS = "request_id long, requested_at timestamp, product_id long, batch long, day date"


def serve_image_requests(spark: SparkSession, source: str, schema: T.StructType, products: DataFrame,
                         variants: DataFrame, companies: DataFrame, out: str, checkpoint: str,
                         fetcher: fetchers.Fetcher = fetchers.url_echo_fetcher, files_per_trigger: int = 1,
                         retry_window: str = "1 hour") -> DataFrame:
    """Process every request file landed under `source` that this checkpoint has not seen, then
    return one row per due, requested product: product_id, n_requests (distinct requests),
    first_requested_at, ok and the image flags after the fetch."""
    due_products = products.filter("image_updated").select("product_id", "image_url", "company_id", "image_updated",
                                                            "image_failed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = images.due_on_request(batch, products, variants).join(
            due_products.select("product_id"), "product_id", "left_semi")
        resolved = resolved.withColumn("day", F.to_date("requested_at"))
        # Stored first, so that the stream's de-duplication runs once for a batch.
        run = f"{out}/runs/batch={batch_id}-{_stamp()}"
        resolved.write.parquet(f"{run}/resolved")
        resolved = spark.read.schema(resolved.schema).parquet(f"{run}/resolved")
        answered = _requests(spark, out)
        if answered is not None:
            days = [r.day for r in resolved.select("day").distinct().collect()]
            before = answered.where((F.col("batch") < batch_id) & (F.col("day").isin(days) | F.col("day").isNull()))
            resolved = resolved.join(before.select("request_id"), "request_id", "left_anti")
        # Without the rebalance every task would write a file for each day.
        resolved.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{out}/requests/batch={batch_id}")
        wanted = _requests(spark, out).where(F.col("batch") == batch_id).select("product_id").distinct()
        earlier = read_if_present(spark, f"{out}/fetched")
        if earlier is not None:
            wanted = wanted.join(earlier.filter(F.col("batch") < batch_id).select("product_id"), "product_id", "left_anti")
        chosen = due_products.join(wanted, "product_id", "left_semi")
        result = images.download(spark, chosen, companies, run, fetcher)
        result.write.mode("overwrite").parquet(f"{out}/fetched/batch={batch_id}")

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
              .withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", retry_window)
              .dropDuplicatesWithinWatermark(["request_id"]))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

    requests = _requests(spark, out)
    fetched = read_if_present(spark, f"{out}/fetched")
    if requests is None or fetched is None:
        return spark.createDataFrame([], "product_id long, n_requests long, first_requested_at timestamp, ok boolean, "
                                         "image_updated boolean, image_failed boolean")
    per_product = requests.groupBy("product_id").agg(F.count_distinct("request_id").alias("n_requests"),
                                                     F.min("requested_at").alias("first_requested_at"))
    return per_product.join(fetched.drop("batch", "image_url"), "product_id").select(
        "product_id", "n_requests", "first_requested_at", "ok", "image_updated", "image_failed")


def _requests(spark: SparkSession, out: str) -> DataFrame | None:
    """All answered requests with their batch and day, or None before the first batch."""
    if not _exists(spark, f"{out}/requests"):
        return None
    return spark.read.schema(REQUESTS).parquet(f"{out}/requests")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _stamp() -> str:
    import uuid
    return uuid.uuid4().hex[:8]
