"""Prices and vendor offers: list-price sync and rollup, effective price, unit conversion,
vendor discovery and the offer rebuild."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.functions.frames import next_id, ordered_positions
from skuforge.schema import MONEY


def sync_variant_prices(variants: DataFrame, touched: DataFrame) -> DataFrame:
    """Variants of touched products (archived ones included) with lst_price = base_list_price.
    touched: (product_id). Returns the whole variants table."""
    t = touched.select("product_id").distinct().withColumn("_t", F.lit(True))
    return (variants.join(t, "product_id", "left")
            .withColumn("lst_price", F.when(F.col("_t"), F.col("base_list_price")).otherwise(F.col("lst_price")))
            .drop("_t"))


def lowest_active_prices(variants: DataFrame) -> DataFrame:
    """(product_id, list_price): the least base price over each product's active variants."""
    return variants.filter("active").groupBy("product_id").agg(F.min("base_list_price").alias("_min"))


def rollup_list_price(products: DataFrame, variants: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Product list price = least base price of its active variants (0 wins); a product with no
    active variant keeps its price. With `touched`, only those products are repriced."""
    mins = lowest_active_prices(variants)
    if touched is not None:
        mins = mins.join(touched.select("product_id").distinct(), "product_id", "left_semi")
    return (products.join(mins, "product_id", "left")
            .withColumn("list_price", F.coalesce(F.col("_min").cast(MONEY), F.col("list_price"))).drop("_min"))


def effective_price(variants: DataFrame, products: DataFrame) -> DataFrame:
    """(variant_id, price): the base price unless it is 0, else the product's list price. The same
    answer serves any price type, currency or company."""
    return variants.join(products.select("product_id", F.col("list_price").alias("_plist")), "product_id", "left").select(
        "variant_id", F.when(F.col("base_list_price") != 0, F.col("base_list_price")).otherwise(F.col("_plist"))
        .cast(MONEY).alias("price"))


# Units of measure: name -> (category, factor), the factor being units of the unit per reference
# unit of its category, as an exact fraction.
UOMS: dict[str, tuple[str, Fraction]] = {
    "Units": ("Unit", Fraction(1)),
    "Dozens": ("Unit", Fraction(1, 12)),
    "kg": ("Weight", Fraction(1)),
}


def convert_price_uom(prices: DataFrame, from_uom: str, to_uoms: dict[str, str],
                      uoms: dict[str, tuple[str, Fraction]] | None = None) -> DataFrame:
    """Restate `price` (given per from_uom) in other units: price × from.factor / to.factor when
    both units share a category, else unchanged. to_uoms maps output column -> unit name.
    Factors are exact fractions, so the arithmetic stays exact in decimals."""
    uoms = uoms or UOMS
    src_cat, src_factor = uoms[from_uom]
    out = prices
    for col, target in to_uoms.items():
        cat, factor = uoms[target]
        if cat != src_cat:
            value = F.col("price")
        else:
            ratio = src_factor / factor
            value = F.col("price") * F.lit(ratio.numerator).cast("decimal(20,0)") / F.lit(ratio.denominator).cast("decimal(20,0)")
        out = out.withColumn(col, value.cast(MONEY))
    return out


def discover_vendors(vendors: DataFrame, names: DataFrame) -> DataFrame:
    """A new contact for each distinct non-empty vendor name no contact carries (exact match,
    inactive contacts included): partner_id = largest existing id + rank of the name in
    code-point order (Spark orders strings by their UTF-8 bytes, which is code-point order).
    Ranks come from ordered_positions, so no single task sorts the names."""
    new = (names.select(F.col("vendor_name").alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))
           .distinct().join(vendors.select("name").filter(F.col("name").isNotNull()), "name", "left_anti"))
    top = next_id(vendors, "partner_id") - 1
    return ordered_positions(new, ["name"], "_rank").select(
        "name", (F.lit(top) + F.col("_rank")).cast("long").alias("partner_id"), F.lit(True).alias("active"),
        F.lit("contact").alias("partner_type"))


def vendor_ids(vendors: DataFrame) -> DataFrame:
    """(name, vendor_id): the highest contact id carrying each non-null name."""
    return vendors.filter(F.col("name").isNotNull()).groupBy("name").agg(F.max("partner_id").alias("vendor_id"))


def variant_counts(products: DataFrame, variants: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per product whose vendor name some contact carries exactly, with at least one variant:
    n_variants (archived included) and vendor_id (highest contact id of that name)."""
    counts = variants.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_variants"))
    named = products.select("product_id", F.col("vendor_name").alias("name")).join(vendor_ids(vendors), "name")
    return named.join(counts, "product_id").select("product_id", "n_variants", "vendor_id")


def purge_offers(offers: DataFrame, variants: DataFrame, touched: DataFrame) -> DataFrame:
    """Offers kept after dropping every offer of a touched product or of one of its variants,
    whatever the vendor. Two anti joins rather than one OR condition."""
    t = touched.select("product_id").distinct()
    touched_variants = variants.join(t, "product_id", "left_semi").select("variant_id")
    kept = offers.join(t, "product_id", "left_anti")
    with_variant = kept.filter(F.col("variant_id").isNotNull()).join(touched_variants, "variant_id", "left_anti")
    return kept.filter(F.col("variant_id").isNull()).unionByName(with_variant)


def slot_matches(variants: DataFrame, lines: DataFrame) -> DataFrame:
    """Each variant matched to the lowest slot of its own product whose SKU equals the variant's:
    (variant_id, product_id, cost)."""
    best = lines.groupBy("product_id", "sku").agg(F.min_by("cost", "slot").alias("cost"))
    return variants.select("variant_id", "product_id", "sku").join(best, ["product_id", "sku"])


def _offer_cols(company_id: int, currency: str) -> list:
    return [F.col("default_code").alias("vendor_product_code"), "mfr_name", "mfr_num",
            F.lit(currency).alias("currency"), F.lit(company_id).cast("long").alias("company_id"),
            F.lit(1).alias("sequence"), F.lit(0).alias("min_qty"), F.lit(1).alias("delay")]


def single_variant_offers(counts: DataFrame, products: DataFrame, variants: DataFrame, lines: DataFrame,
                          company_id: int, currency: str) -> DataFrame:
    """Product-level offers (variant_id null) for single-variant products, priced at the cost of
    the slot that makes the variant's SKU; no such slot, no offer."""
    single = counts.filter("n_variants = 1")
    matched = slot_matches(variants, lines).join(single, "product_id")
    return matched.join(products.select("product_id", "default_code", "mfr_name", "mfr_num"), "product_id").select(
        F.col("vendor_id").alias("partner_id"), "product_id", F.lit(None).cast("long").alias("variant_id"),
        *_offer_cols(company_id, currency), F.coalesce("cost", F.lit(0)).cast(MONEY).alias("price"))


def multi_variant_offers(counts: DataFrame, products: DataFrame, variants: DataFrame, lines: DataFrame,
                         company_id: int, currency: str) -> DataFrame:
    """One offer per variant of multi-variant products whose SKU a current slot makes, priced
    at that slot's cost."""
    multi = counts.filter("n_variants > 1")
    matched = slot_matches(variants, lines).join(multi, "product_id")
    return matched.join(products.select("product_id", "default_code", "mfr_name", "mfr_num"), "product_id").select(
        F.col("vendor_id").alias("partner_id"), "product_id", "variant_id",
        *_offer_cols(company_id, currency), F.coalesce("cost", F.lit(0)).cast(MONEY).alias("price"))


OFFER_COLS = ["partner_id", "product_id", "variant_id", "vendor_product_code", "mfr_name", "mfr_num", "currency",
              "company_id", "sequence", "min_qty", "delay", "price"]


def rebuild_offers(offers: DataFrame, products: DataFrame, variants: DataFrame, lines: DataFrame,
                   vendors: DataFrame, touched: DataFrame, company_id: int, currency: str) -> DataFrame:
    """Offers after the rebuild: the purge's survivors plus fresh single- and multi-variant offers
    for touched products, using the given contacts (known plus discovered). New offers carry a
    null offer_id; the writer assigns ids."""
    t = touched.select("product_id").distinct()
    tp = products.join(t, "product_id", "left_semi")
    tv = variants.join(t, "product_id", "left_semi")
    tl = lines.join(t, "product_id", "left_semi")
    counts = variant_counts(tp, tv, vendors)
    fresh = single_variant_offers(counts, tp, tv, tl, company_id, currency).unionByName(
        multi_variant_offers(counts, tp, tv, tl, company_id, currency))
    kept = purge_offers(offers, variants, t)
    fresh = fresh.select(F.lit(None).cast("long").alias("offer_id"), *OFFER_COLS)
    return kept.unionByName(fresh, allowMissingColumns=True)


def offer_listing(offers: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Offers with their product's catalog number and their variant's removal flag."""
    return (offers.join(products.select("product_id", "product_code"), "product_id", "left")
            .join(variants.select("variant_id", "to_remove"), "variant_id", "left")
            .select("offer_id", "partner_id", "product_code", "variant_id", "price", "to_remove"))
