"""Named jobs over a folder of tables. Each takes (spark, folder) and returns a DataFrame.

The folder holds the landed feed (feed_rows), the uploads queue (feed_files), the catalog
(catalog_products, catalog_variants, vendor_partners, supplier_offers), the settings
(companies), and the shop's tables (shop_categories, shop_visitors, wishlist_rows,
image_requests, shop_searches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.operators import cleaning, merge, pricing, variants as var
from skuforge.plans.catalog import Catalog, read_table
from skuforge.schema import MONEY, PRICE_FIELDS
from skuforge.session import shared_folder


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_rows")


def _written(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write a job's tables to a new run folder and read them back."""
    from skuforge.plans.importer import write_tables
    from skuforge.session import new_run_location
    return write_tables(spark, tables, new_run_location(spark, job))


def _coded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows in the batches that failure isolation keeps, with a non-blank code."""
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(_feed(spark, folder)))
    coded, _ = cleaning.split_blank_codes(kept)
    return coded


def _kept_latest(spark: SparkSession, folder: str) -> DataFrame:
    """latest_per_code over the kept rows, quarantined codes removed, with matched/product_id."""
    products = read_table(spark, folder, "catalog_products")
    shared_folder(spark)
    latest = merge.latest_per_code(_coded_rows(spark, folder)).checkpoint(eager=True)
    latest = latest.join(merge.nameless_new_codes(latest, products), "product_code", "left_anti")
    return latest.join(merge.code_owners(products), "product_code", "left").withColumn(
        "matched", F.col("product_id").isNotNull())


# ---- feed cleaning -------------------------------------------------------------------------

def feed_variant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog number in the feed: SKUs it owns and its lowest list price."""
    latest = merge.latest_per_code(_coded_rows(spark, folder)).withColumn("product_id", F.lit(None).cast("long"))
    owners = var.build_variant_lines(latest).filter("owner")
    return owners.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.min(F.coalesce("list", F.lit(0))).cast(MONEY).alias("list_price"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Integer-looking text canonicalised in the key and code columns of every feed row ('007' -> '7')."""
    rows = cleaning.dedupe_rows(_feed(spark, folder))
    cols = ["product_code", "upc_code", "upn_code", "mfr_num", "unspsc", "unitqty_1", "unitqty_2", "unitqty_3"]
    return cleaning.clean_text(rows.select("source_file", "row_no", *cols), cols)


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row's six price cells as exact decimals, with a flag for malformed cells."""
    rows = cleaning.dedupe_rows(_feed(spark, folder)).select("source_file", "row_no", *PRICE_FIELDS)
    return cleaning.clean_numbers(rows).select("source_file", "row_no", *PRICE_FIELDS, "malformed")


def isolate_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file with a malformed price: its first bad 1,000-row batch (dropped with all later ones) and the sheet rows to report."""
    _, report = cleaning.isolate_failures(cleaning.prepare_feed(_feed(spark, folder)))
    return report


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows kept out of the catalog, with the reason: blank catalog number, or a new code without a name.
    The list is also written to the run's folder."""
    products = read_table(spark, folder, "catalog_products")
    kept, _ = cleaning.isolate_failures(cleaning.prepare_feed(_feed(spark, folder)))
    coded, blank = cleaning.split_blank_codes(kept)
    nameless = merge.nameless_new_codes(merge.latest_per_code(coded), products)
    return _written(spark, "quarantine-feed-rows", quarantine=cleaning.quarantine_rows(blank, coded, nameless))["quarantine"]


def slice_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows [1000, 2000) of every feed file with their batch number: the second import batch."""
    return cleaning.slice_feed(_feed(spark, folder), 1000, 2000).select("source_file", "row_no", "batch_no", "product_code")


# ---- merge ---------------------------------------------------------------------------------

def latest_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept catalog number: for each field, the last value a file carrying that column gave."""
    return _kept_latest(spark, folder).drop("received_at", "matched", "product_id")


def split_new_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept catalog number, whether it matches an existing product (archived ones too), and which."""
    return _kept_latest(spark, folder).select("product_code", "matched", "product_id")


def _updated(spark: SparkSession, folder: str) -> DataFrame:
    products = read_table(spark, folder, "catalog_products")
    return merge.apply_feed_values(products, _kept_latest(spark, folder).filter("matched"))


def update_products(spark: SparkSession, folder: str) -> DataFrame:
    """Matched products after the feed overwrites the columns its files carry, re-activated and stamped."""
    from skuforge.schema import FEED_FIELDS
    return _updated(spark, folder).filter("matched").select("product_id", *FEED_FIELDS, "active", "is_published", "source_file")


def insert_products(spark: SparkSession, folder: str) -> DataFrame:
    """The products a run creates for new catalog numbers with a name: feed values, defaults, drop-ship route, image flag."""
    from skuforge.functions.frames import next_id
    from skuforge.schema import FEED_FIELDS
    products = read_table(spark, folder, "catalog_products")
    new = _kept_latest(spark, folder).filter(~F.col("matched")).drop("product_id", "matched")
    lines = var.variant_lines(var.unpivot_sizes(new.withColumn("product_id", F.lit(None).cast("long"))))
    prices = lines.groupBy("product_code").agg(F.min(F.coalesce("list", F.lit(0))).cast(MONEY).alias("list_price"))
    rows = merge.insert_products(new, prices, next_id(products, "product_id"), 1)
    return rows.select("product_id", *FEED_FIELDS, "active", "is_published", "sale_ok", "purchase_ok", "to_remove",
                       "image_updated", "image_failed", "routes", "type", "list_price", "source_file")


def apply_create_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed values each new catalog number's product is created with."""
    new = _kept_latest(spark, folder).filter(~F.col("matched"))
    return merge.create_defaults(new)


def apply_update_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Matched products re-activated, re-published and stamped with the file that listed them last."""
    latest = _kept_latest(spark, folder)
    return merge.update_stamps(latest.select("product_code", "matched", "product_id"), latest)


def enable_dropshipping(spark: SparkSession, folder: str) -> DataFrame:
    """The route set of each new product: the drop-ship route added."""
    new = _kept_latest(spark, folder).filter(~F.col("matched"))
    return new.select("product_code", merge.enable_dropshipping(F.lit(None)).alias("routes"))


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched product and whether the import changes it (only changed ones get new variants and offers)."""
    return merge.detect_changes(_updated(spark, folder)).select("product_id", "product_code", "changed")


def detect_image_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Matched products whose image URL the feed changes to a non-blank value, so the image is fetched again."""
    return merge.image_changes(merge.detect_changes(_updated(spark, folder)))


def flag_images(spark: SparkSession, folder: str) -> DataFrame:
    """Products the run flags for image download: every new product and matched ones with a changed URL."""
    products = read_table(spark, folder, "catalog_products")
    latest = _kept_latest(spark, folder)
    new = latest.filter(~F.col("matched")).select("product_code", F.lit(None).cast("long").alias("product_id"))
    updates = merge.detect_changes(merge.apply_feed_values(products, latest.filter("matched")))
    changed = updates.filter(merge.image_changed(F.col("old_url"), F.col("new_url"))).select("product_code", "product_id")
    return new.unionByName(changed).select("product_code", "product_id", F.lit(True).alias("image_updated"),
                                           F.lit(False).alias("image_failed"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys held more than once: SKUs and catalog numbers (a data-quality report)."""
    return merge.check_unique(read_table(spark, folder, "catalog_products"), read_table(spark, folder, "catalog_variants"))


def removal_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Products flagged for removal, archived or not, for review."""
    return merge.removal_candidates(read_table(spark, folder, "catalog_products"))


# ---- variants ------------------------------------------------------------------------------

def _products(spark, folder):
    return read_table(spark, folder, "catalog_products")


def _variants(spark, folder):
    return read_table(spark, folder, "catalog_variants")


def unpivot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's counted size slots as rows, identical slots collapsed."""
    return var.unpivot_sizes(_products(spark, folder)).drop("product_code")


def extend_size_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes the products use that the 'Size' attribute does not know yet."""
    known = _variants(spark, folder).filter(F.col("size").isNotNull()).select(F.col("size").alias("value")).distinct()
    return var.extend_size_dictionary(var.unpivot_sizes(_products(spark, folder)), known)


def _lines(spark, folder):
    return var.build_variant_lines(_products(spark, folder))


def build_variant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each size slot's SKU and size value, and which product owns a SKU several slots make."""
    return _lines(spark, folder).select("product_id", "product_code", "slot", "sku", "attribute", "value", "list", "cost", "owner")


def upsert_attribute_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One active 'Size' line per product offering a non-empty size."""
    return var.upsert_attribute_lines(_lines(spark, folder))


def link_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """The size values on each product's 'Size' line, existing ones kept."""
    lines = _lines(spark, folder)
    return var.link_line_values(lines, var.upsert_attribute_lines(lines), var.existing_size_pairs(_variants(spark, folder)))


def extend_options(spark: SparkSession, folder: str) -> DataFrame:
    """Product options: existing sizes kept, new sizes added active with no surcharge."""
    lines = _lines(spark, folder)
    return var.extend_options(lines, var.upsert_attribute_lines(lines), var.existing_size_pairs(_variants(spark, folder)))


def _upserted(spark, folder):
    from skuforge.functions.frames import next_id
    variants = _variants(spark, folder)
    return var.upsert_variants(variants, _lines(spark, folder).filter("owner"), next_id(variants, "variant_id"))


def upsert_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The variants table after upserting one variant per owned SKU."""
    return _upserted(spark, folder).filter(F.col("sku").isNotNull()).select(
        "sku", "variant_id", "product_id", "size", "unit", "unitqty", "base_list_price", "active", "to_remove", "source_file")


def link_variant_options(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's link to the option of its current size."""
    return var.link_variant_options(_upserted(spark, folder))


def upsert_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Company 1's purchase cost per owned SKU."""
    return var.upsert_costs(_lines(spark, folder).filter("owner"), 1)


def combination_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked variant's sorted, comma-joined option ids."""
    return var.combination_indices(var.link_variant_options(_upserted(spark, folder)))


# ---- prices and offers ---------------------------------------------------------------------

def _touched(spark, folder):
    """Catalog products the kept feed codes match."""
    return _kept_latest(spark, folder).filter("matched").select("product_id")


def sync_variant_prices(spark: SparkSession, folder: str) -> DataFrame:
    """List price set to the base price for every variant of a product the feed touches."""
    variants = _variants(spark, folder)
    t = _touched(spark, folder)
    return variants.join(t, "product_id", "left_semi").select("variant_id", F.col("base_list_price").alias("lst_price"))


def rollup_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's list price: the least base price of its active variants, else unchanged."""
    return pricing.rollup_list_price(_products(spark, folder), _variants(spark, folder)).select("product_id", "list_price")


def effective_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's sale price: its base price, or its product's list price when the base is 0."""
    return pricing.effective_price(_variants(spark, folder), _products(spark, folder))


def convert_price_uom(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's price restated per dozen and per kilogram where the units allow it."""
    prices = pricing.effective_price(_variants(spark, folder), _products(spark, folder))
    return pricing.convert_price_uom(prices, "Units", {"price_per_dozen": "Dozens", "price_per_kg": "kg"})


def discover_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """New vendor contacts for feed vendor names no contact carries yet."""
    return pricing.discover_vendors(read_table(spark, folder, "vendor_partners"), _kept_latest(spark, folder))


def variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with a known vendor: its variant count and the contact that sells it."""
    return pricing.variant_counts(_products(spark, folder), _variants(spark, folder), read_table(spark, folder, "vendor_partners"))


def purge_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor offers kept after removing those of products the feed touches."""
    kept = pricing.purge_offers(read_table(spark, folder, "supplier_offers"), _variants(spark, folder), _touched(spark, folder))
    return kept.select("offer_id", "partner_id", "product_id", "variant_id", "price")


def _company(spark, folder, company_id):
    from skuforge.plans.catalog import company_settings
    return company_settings(read_table(spark, folder, "companies"), company_id)


def _offer_inputs(spark, folder):
    products, variants = _products(spark, folder), _variants(spark, folder)
    counts = pricing.variant_counts(products, variants, read_table(spark, folder, "vendor_partners"))
    lines = var.variant_lines(var.unpivot_sizes(products))
    return counts, products, variants, lines, _company(spark, folder, 1)["currency"]


def single_variant_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Product-level vendor offers for single-variant products, priced at that variant's slot cost."""
    counts, products, variants, lines, currency = _offer_inputs(spark, folder)
    return pricing.single_variant_offers(counts, products, variants, lines, 1, currency)


def multi_variant_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-variant vendor offers for multi-variant products, priced at each variant's slot cost."""
    counts, products, variants, lines, currency = _offer_inputs(spark, folder)
    return pricing.multi_variant_offers(counts, products, variants, lines, 1, currency)


def rebuild_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor offers after rebuilding them for the products the feed touches. The contacts, with those
    discovered, and the offers are written to the run's folder."""
    products, variants = _products(spark, folder), _variants(spark, folder)
    vendors = read_table(spark, folder, "vendor_partners")
    latest = _kept_latest(spark, folder)
    known = _written(spark, "rebuild-contacts", vendor_partners=vendors.unionByName(
        pricing.discover_vendors(vendors, latest), allowMissingColumns=True))["vendor_partners"]
    lines = var.variant_lines(var.unpivot_sizes(products))
    offers = pricing.rebuild_offers(read_table(spark, folder, "supplier_offers"), products, variants, lines, known,
                                    latest.filter("matched").select("product_id"), 1, _company(spark, folder, 1)["currency"])
    offers = _written(spark, "rebuild-offers", supplier_offers=offers)["supplier_offers"]
    return offers.select("partner_id", "product_id", "variant_id", "price", "currency", "company_id", "min_qty", "delay")


def offer_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor offers with their product's catalog number and their variant's removal flag."""
    return pricing.offer_listing(read_table(spark, folder, "supplier_offers"), _products(spark, folder), _variants(spark, folder))


# ---- stamping and the sweep ----------------------------------------------------------------

def _merged(spark, folder):
    from skuforge.plans.importer import merge_stage
    catalog = Catalog.load(spark, folder)
    shared_folder(spark)
    return catalog, merge_stage(spark, _feed(spark, folder), catalog, 1)


def stamp_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Variants of unchanged matched products that the run restamps so the sweep keeps them."""
    catalog, st = _merged(spark, folder)
    unchanged = st.products.filter(F.col("matched") & ~F.col("touched")).select("product_id", "source_file")
    current = var.variant_lines(var.unpivot_sizes(st.products.join(unchanged.select("product_id"), "product_id", "left_semi")))
    return merge.stamp_seen(catalog.variants, unchanged, current)


def sweep_stale(spark: SparkSession, folder: str) -> DataFrame:
    """Every product and variant after the stale sweep under company 1's policy."""
    from skuforge.functions.frames import next_id
    catalog, st = _merged(spark, folder)
    policy = _company(spark, folder, 1)["stale_policy"]
    products = st.products
    lines = var.build_variant_lines(products.filter("touched"))
    variants = var.upsert_variants(catalog.variants, lines.filter("owner"), next_id(catalog.variants, "variant_id"))
    unchanged = products.filter(F.col("matched") & ~F.col("touched")).select("product_id", "source_file")
    current = var.variant_lines(var.unpivot_sizes(products.join(unchanged.select("product_id"), "product_id", "left_semi")))
    restamped = merge.stamp_seen(variants, unchanged, current).select("variant_id", F.lit(True).alias("_re"))
    variants = variants.join(restamped, "variant_id", "left").withColumn(
        "seen", F.col("stamped") | F.coalesce("_re", F.lit(False)))
    p = merge.sweep(products.filter(~F.col("created")), F.col("matched"), policy)
    v = merge.sweep(variants.join(catalog.variants.select("variant_id"), "variant_id", "left_semi"), F.col("seen"), policy)
    return p.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "active", "to_remove").unionByName(
        v.select(F.lit("variant").alias("kind"), F.col("variant_id").alias("id"), "active", "to_remove"))


# ---- storefront ----------------------------------------------------------------------------

def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """Products matching the shop text search 'pipette tip' in name or descriptions."""
    from skuforge.operators import storefront as shop
    return shop.search_text(_products(spark, folder), "pipette tip", True).select("product_id")


def category_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """The shop category tree closed: every category with each category below it and the distance."""
    from skuforge.operators import storefront as shop
    return shop.category_descendants(spark, read_table(spark, folder, "shop_categories"))


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products in shop category 3 or any category below it."""
    from skuforge.operators import storefront as shop
    closure = shop.category_descendants(spark, read_table(spark, folder, "shop_categories"))
    return shop.filter_category(_products(spark, folder), closure, 3).select("product_id")


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Products offering size Box or Case (one facet run)."""
    from skuforge.operators import storefront as shop
    values = shop.product_values(_variants(spark, folder))
    return shop.filter_facets(spark, _products(spark, folder), values, [("Size", "Box"), ("Size", "Case")]).select("product_id")


def visible_options(spark: SparkSession, folder: str) -> DataFrame:
    """Options a product page shows, with the sign and size of any surcharge."""
    from skuforge.operators import storefront as shop
    lines = _lines(spark, folder)
    variants = _variants(spark, folder)
    options = var.extend_options(lines, var.upsert_attribute_lines(lines), var.existing_size_pairs(variants))
    return shop.visible_options(options, variants)


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Product page details, each shown only when non-empty."""
    from skuforge.operators import storefront as shop
    return shop.product_details(_products(spark, folder))


def cart_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each shop visitor may add to cart and buy."""
    from skuforge.operators import storefront as shop
    return shop.cart_eligibility(read_table(spark, folder, "shop_visitors"), read_table(spark, folder, "companies"))


def priced_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Wishlist and comparison rows with name, sale description, price and the visitor's cart rule."""
    from skuforge.operators import storefront as shop
    products, variants = _products(spark, folder), _variants(spark, folder)
    return shop.priced_selection(read_table(spark, folder, "wishlist_rows"), variants, products,
                                 read_table(spark, folder, "shop_visitors"), read_table(spark, folder, "companies"),
                                 pricing.effective_price(variants, products))


def shop_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged storefront search, how many products the shop lists for it."""
    from skuforge.operators import storefront as shop
    shared_folder(spark)
    closure = shop.category_descendants(spark, read_table(spark, folder, "shop_categories"))
    return shop.shop_search_counts(spark, read_table(spark, folder, "shop_searches"), _products(spark, folder),
                                   _variants(spark, folder), closure)


# ---- images --------------------------------------------------------------------------------

def pending_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image download queue in id order, in batches of 80."""
    from skuforge.operators import images
    return images.pending_images(_products(spark, folder))


def fetch_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct URL of the image queue with its bytes or failure. Images are kept below the shared folder, so
    later runs fetch only what is new."""
    from skuforge.operators import images
    queue = images.queued(_products(spark, folder))
    return images.fetch_into_store(spark, queue.select(F.col("image_url").alias("url")), f"{shared_folder(spark)}/image-store")


def download_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image job: queued products' images fetched (once per URL) and their flags after it."""
    from skuforge.operators import images
    from skuforge.session import new_run_location
    return images.download(spark, images.queued(_products(spark, folder)), read_table(spark, folder, "companies"), new_run_location(spark, "download-images"))


def download_selected_images(spark: SparkSession, folder: str) -> DataFrame:
    """Manual image refresh of every product of company 2, whatever its flags."""
    from skuforge.operators import images
    from skuforge.session import new_run_location
    products = _products(spark, folder)
    chosen = products.filter(F.col("company_id") == 2).select(
        "product_id", "image_url", "company_id", "image_updated", "image_failed")
    return images.download(spark, chosen, read_table(spark, folder, "companies"), new_run_location(spark, "download-selected"))


# ---- uploads -------------------------------------------------------------------------------

def _decoded(spark, folder):
    from skuforge.sources import uploads
    shared_folder(spark)
    return uploads.decode_uploads(read_table(spark, folder, "feed_files"))


def read_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every readable CSV upload, by row and header position."""
    from skuforge.sources import uploads
    return uploads.feed_cells(_decoded(spark, folder), "csv")


def read_xlsx_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every readable XLSX upload's first sheet, by row and header position."""
    from skuforge.sources import uploads
    return uploads.feed_cells(_decoded(spark, folder), "xlsx")


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every queued upload with its type, status, row count and header width. The records of all readable ones
    are written as one table beside this report."""
    from skuforge.sources import uploads
    decoded = _decoded(spark, folder)
    return _written(spark, "feed-folder", files=uploads.read_feed_folder(decoded), records=uploads.feed_records(decoded))["files"]


def map_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each header of every readable upload resolved to a catalog field, or to none."""
    from skuforge.sources import uploads
    return uploads.map_headers(spark, _decoded(spark, folder))


def load_feed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable upload's rows typed like landed feed rows, columns matched by header. Each file's
    status and the field that each of its headers maps to are written to the run's folder."""
    from skuforge.schema import FEED_FIELDS
    from skuforge.sources import uploads
    decoded = _decoded(spark, folder)
    _written(spark, "load-feed-uploads", upload_status=uploads.read_feed_folder(decoded), header_fields=uploads.map_headers(spark, decoded))
    rows = uploads.load_feed_uploads(spark, decoded, read_table(spark, folder, "feed_files"))
    return rows.select("source_file", "row_no", *FEED_FIELDS, "malformed")


def split_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Readable uploads cut into CSV parts of at most 250 rows each, with the real header; the part list."""
    from skuforge.session import new_run_location
    from skuforge.sources.feed_parts import retired_files, split_feed as split
    out = new_run_location(spark, "split-feed")
    manifest, not_split = split(_decoded(spark, folder), f"{out}/parts", rows=250)
    manifest.write.parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    retired_files(manifest).write.parquet(f"{out}/retired")
    not_split.write.parquet(f"{out}/not_split")
    return manifest


def write_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog written to a new location and read back, as the next run would read it."""
    from skuforge.session import new_run_location
    from skuforge.sources.catalog_store import read_catalog, write_catalog as write
    out = new_run_location(spark, "catalog")
    write(Catalog.load(spark, folder), out)
    return read_catalog(spark, out).products


# ---- import runs ---------------------------------------------------------------------------

def _run(spark, folder, feed, company_id=1, policy=None, sweep=True, extra_failed=None):
    from skuforge.plans.importer import run_import
    return run_import(spark, feed, Catalog.load(spark, folder), company_id=company_id, policy=policy,
                      sweep=sweep, extra_failed_files=extra_failed)


def import_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly import: every landed feed file applied to the catalog; the products afterwards."""
    from skuforge.plans.importer import products_output
    return products_output(_run(spark, folder, _feed(spark, folder)))


def import_selected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manual import of company 2's files under its 'flag' policy; the products afterwards."""
    from skuforge.plans.importer import products_output
    feed = _feed(spark, folder).filter(F.col("source_file").startswith("landing/co2/"))
    return products_output(_run(spark, folder, feed, company_id=2))


def import_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The import started from the upload folder; the products afterwards."""
    from skuforge.plans.importer import products_output
    from skuforge.sources import uploads
    decoded = _decoded(spark, folder)
    rows = uploads.load_feed_uploads(spark, decoded, read_table(spark, folder, "feed_files"))
    return products_output(_run(spark, folder, rows, extra_failed=uploads.rejected_files(decoded)))


def import_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Import log counts: products created and changed per feed file and batch."""
    from skuforge.plans.importer import import_stats as stats, merge_stage
    shared_folder(spark)
    st = merge_stage(spark, _feed(spark, folder), Catalog.load(spark, folder), 1)
    return stats(st.latest, st.coded.join(st.nameless, "product_code", "left_anti"), st.changes)


def finish_import(spark: SparkSession, folder: str) -> DataFrame:
    """Per run file: whether it failed, and whether the run completes and sweeps. Completed files leave the run's queue."""
    from skuforge.plans.importer import finish_import as finish
    from skuforge.session import new_run_location
    from skuforge.sources.file_queue import FileQueue
    prepared = cleaning.prepare_feed(_feed(spark, folder))
    queue = FileQueue(spark, new_run_location(spark, "queue"))
    queue.add(prepared)
    finished = finish(queue.waiting(), cleaning.first_bad_batches(prepared).select("source_file")).checkpoint()
    queue.close(finished)
    return finished


def import_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads still queued plus images still pending: the work that keeps the jobs re-arming."""
    files = read_table(spark, folder, "feed_files").agg(F.count(F.lit(1)).alias("queued_files"))
    pending = _products(spark, folder).filter(F.col("image_updated") & ~F.col("image_failed")).agg(
        F.count(F.lit(1)).alias("pending_images"))
    both = files.crossJoin(pending)  # two one-row aggregates
    return both.select("queued_files", "pending_images", ((F.col("queued_files") + F.col("pending_images")) > 0).alias("backlog"))


def import_product_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the quarterly import: every existing product whose list price, active,
    is_published or to_remove flag the run changes, with the values before and after, and every
    product the run creates (before values null)."""
    from skuforge.plans.importer import run_import
    catalog = Catalog.load(spark, folder)
    after = run_import(spark, _feed(spark, folder), catalog).products
    cols = ["list_price", "active", "is_published", "to_remove"]
    b = catalog.products.select("product_id", F.lit(True).alias("_existed"), *[F.col(c).alias(f"{c}_before") for c in cols])
    a = after.select("product_id", "product_code", *[F.col(c).alias(f"{c}_after") for c in cols])
    joined = a.join(b, "product_id", "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return joined.filter(differs).select(
        "product_id", "product_code", F.col("_existed").isNull().alias("created"),
        *[x for c in cols for x in (f"{c}_before", f"{c}_after")])


# ---- quarterly schedule and reports --------------------------------------------------------

def _quarters(spark, folder):
    from skuforge.plans.quarters import run_quarters
    return run_quarters(spark, _feed(spark, folder), Catalog.load(spark, folder))


def import_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """One import per quarter of landed files, each from the tables of the run before; the variants and costs afterwards."""
    from skuforge.plans.quarters import variants_with_costs
    runs = _quarters(spark, folder)
    return variants_with_costs(Catalog.load(spark, runs[-1].result.location if runs else folder))


def import_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarterly run and file: failed batch, quarantined rows, and products created and updated."""
    from skuforge.plans.quarters import log_report, per_quarter
    return per_quarter(spark, _quarters(spark, folder), log_report, (
        "source_file string, n_rows long, failed boolean, failed_batch long, first_sheet_row long, last_sheet_row long, "
        "kept_rows long, blank_code long, new_without_name long, created long, updated long, complete boolean"))


def catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarterly run: products and variants it adds, or whose list price, active or removal flag it changes."""
    from skuforge.plans.quarters import catalog_changes, per_quarter
    return per_quarter(spark, _quarters(spark, folder), catalog_changes, (
        "kind string, id long, code string, change string, list_price_before decimal(18,4), list_price_after decimal(18,4), "
        "active_before boolean, active_after boolean, to_remove_before boolean, to_remove_after boolean"))


def vendor_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarterly run and vendor: how many purchase offers changed price, which way, and their totals."""
    from skuforge.plans.quarters import offer_price_changes, per_quarter
    return per_quarter(spark, _quarters(spark, folder), offer_price_changes, (
        "vendor_name string, n_changed long, n_raised long, n_lowered long, total_before decimal(28,4), total_after decimal(28,4)"))


def cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each SKU of the feed, every period in which its purchase cost stayed the same."""
    from skuforge.operators import history
    return history.cost_history(_coded_rows(spark, folder))


def shop_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every product page the shop shows, with its details, sizes and prices, as one record per product."""
    from skuforge.operators import storefront as shop
    return shop.shop_pages(_products(spark, folder), _variants(spark, folder))


def refresh_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image job, an import, and the image job again, which reuses the images that the first one stored."""
    from dataclasses import replace

    from skuforge.operators import images
    from skuforge.plans.importer import run_import
    from skuforge.session import new_run_location
    catalog = Catalog.load(spark, folder)
    first = new_run_location(spark, "refresh-images")
    flags = images.download(spark, images.queued(catalog.products), catalog.companies, first)
    start = replace(catalog, products=images.with_flags(catalog.products, flags))
    products = run_import(spark, _feed(spark, folder), start).products
    stored = spark.read.parquet(f"{first}/images").filter("ok")
    after = images.download(spark, images.queued(products), catalog.companies, new_run_location(spark, "refresh-images"), stored=stored)
    known = stored.select(F.col("url").alias("image_url"), F.lit(True).alias("_stored"))
    return after.join(products.select("product_id", "product_code"), "product_id").join(known, "image_url", "left").select(
        "product_code", "product_id", "image_url", F.coalesce("_stored", F.lit(False)).alias("reused"), "ok",
        "image_updated", "image_failed")
