"""The import run: apply landed feed rows to the catalog, in one set-based pass.

Order of work: isolate failed batches, quarantine unusable rows, reduce the feed to the latest
values per catalog number, match, update and insert products, detect changes, flag images,
upsert variants for new and changed products, sync and roll up prices, rebuild vendor offers,
and, only when no file failed, stamp what the run saw and sweep the rest.

Shuffles: the feed's lasting values and the products they match once on the catalog number for the merge,
touched products on their id for repricing, lines and variants on the SKU, and variants on the product for
the price rollup.
Intermediate tables are written to the shared folder, so a lost executor never replays
the whole run and each stage reads a short plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.functions.columns import is_blank
from skuforge.functions.frames import fresh_ids, keep_ids, next_id
from skuforge.operators import cleaning, merge, pricing, variants as var
from skuforge.plans.catalog import Catalog, company_settings
from skuforge.schema import MONEY
from skuforge.session import new_run_location, shared_folder

PRODUCT_OUTPUT = ["product_id", "product_code", "name", "list_price", "active", "is_published", "to_remove",
                  "image_updated", "image_failed", "source_file"]


@dataclass
class ImportResult:
    products: DataFrame
    variants: DataFrame
    offers: DataFrame
    vendors: DataFrame
    costs: DataFrame
    attribute_lines: DataFrame
    line_values: DataFrame
    options: DataFrame
    variant_options: DataFrame
    import_log: DataFrame
    failures: DataFrame
    quarantine: DataFrame
    files: DataFrame
    swept: bool
    location: str | None = None
    extra: dict = field(default_factory=dict)


def _stable(df: DataFrame) -> DataFrame:
    """Cut lineage: write the rows to the shared folder (they survive executor loss) and read them back. Parquet
    compresses them, and later steps read only the columns they need."""
    path = new_run_location(df.sparkSession, "import-step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def import_stats(latest: DataFrame, kept_rows: DataFrame, changes: DataFrame, batch_size: int = cleaning.BATCH_SIZE) -> DataFrame:
    """Created and changed products per file and batch of 1,000 rows. Each code is credited to
    the batch of its last kept row; batches holding kept rows but no credited code show zeros.

    latest: one row per kept code with source_file, row_no and `matched`."""
    credited = latest.join(changes.select("product_code", "changed"), "product_code", "left").select(
        "source_file", F.floor(F.col("row_no") / batch_size).cast("long").alias("batch_no"),
        (~F.col("matched")).alias("created"), (F.col("matched") & F.coalesce("changed", F.lit(False))).alias("updated"))
    counts = credited.groupBy("source_file", "batch_no").agg(
        F.count_if("created").alias("created"), F.count_if("updated").alias("updated"))
    batches = kept_rows.select("source_file", "batch_no").distinct()
    return batches.join(counts, ["source_file", "batch_no"], "left").select(
        "source_file", "batch_no", F.coalesce("created", F.lit(0)).cast("long").alias("created"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"))


def finish_import(files: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Per run file: failed, and complete = swept = no file of the run failed. The gate is one
    scalar over the whole run (whether any file failed)."""
    failed = failed_files.select("source_file").distinct().withColumn("failed", F.lit(True))
    ok = failed.isEmpty()
    return files.select("source_file").distinct().join(failed, "source_file", "left").select(
        "source_file", F.coalesce("failed", F.lit(False)).alias("failed"),
        F.lit(ok).alias("complete"), F.lit(ok).alias("swept"))


@dataclass
class MergeStage:
    """The product merge of a run, before variants: every input needed by later stages."""
    prepared: DataFrame
    kept: DataFrame
    failures: DataFrame
    coded: DataFrame
    blank: DataFrame
    latest: DataFrame          # one row per kept, non-quarantined code: its last row, vendor_name, matched, product_id
    nameless: DataFrame
    products: DataFrame        # all products after update/insert, with matched / created
    changes: DataFrame         # matched codes: product_code, changed


def merge_stage(spark: SparkSession, feed_rows: DataFrame, catalog: Catalog, company_id: int,
                run_time: Column | None = None, checkpoint: bool = True, state: DataFrame | None = None,
                first_ids: dict[str, int] | None = None, known_ids: dict[str, DataFrame] | None = None) -> MergeStage:
    """Clean the feed, reduce it per code, and merge it into the products table. With `state`
    (a code state accumulated over earlier feed rows), the merge uses it instead of the feed's
    own reduction; the feed rows then only feed the run's reports."""
    prepared = cleaning.prepare_feed(feed_rows)
    kept, failures = cleaning.isolate_failures(prepared)
    coded, blank = cleaning.split_blank_codes(kept)
    values = merge.latest_per_code(merge.lasting_rows(coded)) if state is None else merge.latest_from_state(state)
    # What places a catalog number is settled first, without the texts. These are shuffled once, to be written.
    placed = values.select("product_code", "source_file", "row_no", "vendor_name", is_blank(F.col("name")).alias("unnamed")).join(
        merge.code_owners(catalog.products), "product_code", "left").withColumn("matched", F.col("product_id").isNotNull())
    if checkpoint:
        placed = _stable(placed)
    unnamed = ~F.col("matched") & F.col("unnamed")
    nameless = placed.filter(unnamed).select("product_code")
    latest = placed.filter(~unnamed).drop("unnamed")

    first_pid = (first_ids or {}).get("product_id") or next_id(catalog.products, "product_id")
    new = fresh_ids(latest.filter(~F.col("matched")).select("product_code"), ["product_code"], first_pid, "product_id")
    if known_ids:
        new = keep_ids(new, known_ids["product_id"], "product_code", "product_id", first_pid)
    if checkpoint:
        new = _stable(new)
    owners = latest.filter("matched").select("product_code", "product_id").unionByName(new.select("product_code", "product_id"))

    run_time = run_time if run_time is not None else F.current_timestamp()
    described = (coded if state is None else state).filter(F.col("description").isNotNull()).select("product_code").distinct()
    matches = latest.filter("matched").select("product_code", "product_id").join(
        described.withColumn("described", F.lit(True)), "product_code", "left").fillna(False, subset=["described"])
    found, others = merge.split_by_match(catalog.products, matches)
    before = found.withColumn("created", F.lit(False)).unionByName(
        merge.empty_products(new, catalog.products, company_id, run_time).withColumn("created", F.lit(True)), allowMissingColumns=True)
    after = merge.apply_feed_values(before, values.join(owners, "product_code"))
    matched = F.col("matched") & ~F.col("created")
    new_image = matched & merge.image_changed(F.col("old_image_url"), F.col("image_url"))
    products = after.withColumns({
        "image_updated": F.when(new_image, F.lit(True)).otherwise(F.col("image_updated")),
        "image_failed": F.when(new_image, F.lit(False)).otherwise(F.col("image_failed")),
        "updated_at": F.when(F.col("changed"), run_time).otherwise(F.col("updated_at")),
        "matched": matched,
        "touched": F.col("created") | F.col("changed"),
    }).select(*catalog.products.columns, "matched", "created", "touched").unionByName(
        others.withColumns({k: F.lit(False) for k in ("matched", "created", "touched")}))
    if checkpoint:
        products = _stable(products)
    changes = products.filter("matched").select("product_code", F.col("touched").alias("changed"))
    return MergeStage(prepared, kept, failures, coded, blank, latest, nameless, products, changes)


def run_import(spark: SparkSession, feed_rows: DataFrame, catalog: Catalog, company_id: int = 1,
               policy: str | None = None, sweep: bool = True, scope: Column | None = None,
               extra_failed_files: DataFrame | None = None, out: str | None = None,
               run_time: Column | None = None, state: DataFrame | None = None,
               first_ids: dict[str, int] | None = None, known_ids: dict[str, DataFrame] | None = None) -> ImportResult:
    """Apply feed rows (source_file, received_at, row_no and text cells) to the catalog and
    write every resulting table to a fresh run folder (`out`, default: a new folder under the
    shared folder). The sweep runs only when `sweep` is set and no file failed, under the
    company's stale policy unless `policy` overrides it; `scope` limits what it may retire.
    `extra_failed_files` (source_file) lists files that failed before reaching the rows, such
    as unreadable uploads; they block the sweep like a failed batch. `state` replaces the
    feed's per-code reduction (see merge_stage). If `catalog` is only part of a catalog, `first_ids` has the first free
    product_id, variant_id and offer_id of the whole, and `known_ids` the ids that an earlier run of the same
    part gave to new products (by product_code) and variants (by sku)."""
    shared_folder(spark)
    settings = company_settings(catalog.companies, company_id)
    policy = policy or settings["stale_policy"]
    currency = settings["currency"]
    out = out or new_run_location(spark, "import")

    st = merge_stage(spark, feed_rows, catalog, company_id, run_time, state=state, first_ids=first_ids, known_ids=known_ids)
    products = st.products
    touched = products.filter("touched").select("product_id")

    lines = var.build_variant_lines(products.filter("touched"))
    lines = _stable(lines)
    owner_lines = lines.filter("owner")
    first_vid = (first_ids or {}).get("variant_id") or next_id(catalog.variants, "variant_id")
    variants = var.upsert_variants(catalog.variants, owner_lines, first_vid)
    if known_ids:
        variants = keep_ids(variants, known_ids["variant_id"], "sku", "variant_id", first_vid)
    variants = pricing.sync_variant_prices(variants, touched)
    variants = _stable(variants)

    # New products start at the least list price of their lines (0 when none); the rollup then
    # reprices every touched product that has an active variant. The others pass by unchanged, with their texts.
    new_price = (lines.join(products.filter("created").select("product_id"), "product_id", "left_semi")
                 .groupBy("product_id").agg(F.min(F.coalesce("list", F.lit(0))).cast(MONEY).alias("_np")))
    repriced = (products.filter("touched").join(new_price, "product_id", "left")
                .withColumn("list_price", F.when(F.col("created"), F.coalesce("_np", F.lit(0).cast(MONEY))).otherwise(F.col("list_price")))
                .drop("_np"))
    repriced = pricing.rollup_list_price(repriced, variants).unionByName(products.filter(~F.col("touched")))

    attribute_lines = var.upsert_attribute_lines(lines, catalog.attribute_lines)
    existing_pairs = var.existing_size_pairs(catalog.variants)
    line_values = var.link_line_values(lines, attribute_lines, catalog.line_values or existing_pairs)
    options = var.extend_options(lines, attribute_lines, catalog.options or existing_pairs)
    links = var.link_variant_options(variants.filter(F.col("sku").isNotNull()))
    variant_options = links.join(var.combination_indices(links), "sku")
    costs = var.upsert_costs(owner_lines, company_id, catalog.costs)

    discovered = pricing.discover_vendors(catalog.vendors, st.latest.select("vendor_name"))
    vendors = catalog.vendors.unionByName(
        discovered.withColumns({"display_name": F.col("name"), "created_at": F.current_timestamp()}),
        allowMissingColumns=True)
    offers = pricing.rebuild_offers(catalog.offers, products, variants, lines, vendors, touched, company_id, currency)
    fresh = fresh_ids(offers.filter(F.col("offer_id").isNull()).drop("offer_id"), ["product_id", "variant_id"],
                      (first_ids or {}).get("offer_id") or next_id(catalog.offers, "offer_id"), "offer_id")
    offers = offers.filter(F.col("offer_id").isNotNull()).unionByName(fresh)

    failed_files = st.failures.select("source_file")
    if extra_failed_files is not None:
        failed_files = failed_files.unionByName(extra_failed_files.select("source_file"))
    files = st.prepared.select("source_file")
    if extra_failed_files is not None:
        files = files.unionByName(extra_failed_files.select("source_file"))
    finish = finish_import(files, failed_files)
    no_failure = bool(finish.select("complete").first()[0]) if not files.isEmpty() else True
    swept = bool(sweep and no_failure and not files.isEmpty())

    if swept:
        unchanged = (products.filter(F.col("matched") & ~F.col("touched")).select("product_id", "source_file"))
        current = var.variant_lines(var.unpivot_sizes(products.join(unchanged.select("product_id"), "product_id", "left_semi")))
        restamped = merge.stamp_seen(variants, unchanged, current).select(
            "variant_id", F.col("source_file").alias("_restamp"))
        variants = (variants.join(restamped, "variant_id", "left")
                    .withColumn("stamped", F.col("stamped") | F.col("_restamp").isNotNull())
                    .withColumn("source_file", F.coalesce("_restamp", "source_file")).drop("_restamp"))
        repriced = merge.sweep(repriced, F.col("matched") | F.col("created"), policy, scope)
        variants = merge.sweep(variants, F.col("stamped"), policy, scope)

    log = import_stats(st.latest, st.coded.join(st.nameless, "product_code", "left_anti"), st.changes)
    quarantine = cleaning.quarantine_rows(st.blank, st.coded, st.nameless)

    tables = {
        "catalog_products": repriced.drop("matched", "created", "touched"),
        "catalog_variants": variants.drop("stamped"),
        "supplier_offers": offers,
        "vendor_partners": vendors,
        "companies": catalog.companies,
        "variant_costs": costs,
        "attribute_lines": attribute_lines,
        "line_values": line_values,
        "options": options,
        "variant_options": variant_options,
        "import_log": log,
        "failures": st.failures,
        "quarantine": quarantine,
        "files": finish,
    }
    written = write_tables(spark, tables, out)
    return ImportResult(
        products=written["catalog_products"], variants=written["catalog_variants"], offers=written["supplier_offers"],
        vendors=written["vendor_partners"], costs=written["variant_costs"], attribute_lines=written["attribute_lines"],
        line_values=written["line_values"], options=written["options"], variant_options=written["variant_options"],
        import_log=written["import_log"], failures=written["failures"], quarantine=written["quarantine"],
        files=written["files"], swept=swept, location=out)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Write each table to `<out>/<name>.parquet` (a new location) and read it back. The tables
    are independent, so up to `parallel` writes run as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{out}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, tables.items()))
    return {name: spark.read.parquet(f"{out}/{name}.parquet") for name in tables}


def products_output(result: ImportResult) -> DataFrame:
    return result.products.select(*PRODUCT_OUTPUT)
