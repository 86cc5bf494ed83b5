"""Comparisons over time: cost periods in the feed, and what differs between two catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuforge.functions.columns import is_blank, sku_col
from skuforge.operators.cleaning import type_cells
from skuforge.operators.variants import SLOT_PARTS, unpivot_sizes
from skuforge.schema import SLOTS

COMPARED = ("list_price", "active", "to_remove")


def cost_history(coded_rows: DataFrame) -> DataFrame:
    """Per SKU, each period in which its purchase cost stayed the same, in the order its files arrived.

    A file gives a SKU the cost of its last row naming it, and of that row's lowest slot. Files are
    reduced to one row per SKU before the windows, so a SKU's window holds as many rows as files name
    it. Files without the SKU end nothing; a cost that returns later starts a new period."""
    slots = [f"{part}_{n}" for n in SLOTS for part in SLOT_PARTS]
    rows = type_cells(coded_rows.select("source_file", "received_at", "row_no", "product_code", *slots))
    keys = ("product_code", "source_file", "received_at", "row_no")
    lines = unpivot_sizes(rows.withColumn("product_id", F.lit(None).cast("long")), carry=keys)
    named = lines.filter(F.col("cost").isNotNull()).withColumn(
        "sku", sku_col(F.col("product_code"), F.col("unit"), F.col("unitqty")))
    by_file = named.groupBy("sku", "source_file").agg(
        F.min("received_at").alias("received_at"), F.max_by("cost", F.struct("row_no", -F.col("slot"))).alias("cost"))
    in_order = Window.partitionBy("sku").orderBy("received_at", "source_file")
    starts = ~F.col("cost").eqNullSafe(F.lag("cost").over(in_order))
    periods = (by_file.withColumn("_starts", starts.cast("long"))
               .withColumn("period_no", F.sum("_starts").over(in_order))
               .groupBy("sku", "period_no").agg(F.min("cost").alias("cost"), F.min("received_at").alias("valid_from"),
                                                F.count(F.lit(1)).alias("n_files")))
    following = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("period_no"))
    return periods.select("sku", "period_no", "cost", "valid_from", following.alias("valid_to"), "n_files")


def _priced_rows(products: DataFrame, variants: DataFrame) -> DataFrame:
    return products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("product_code").alias("code"),
                           *COMPARED).unionByName(
        variants.select(F.lit("variant").alias("kind"), F.col("variant_id").alias("id"), F.col("sku").alias("code"),
                        F.col("lst_price").alias("list_price"), "active", "to_remove"))


def catalog_diff(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Products and variants that only one of two catalogs holds, or whose list price, active or removal
    flag differ. Each catalog is given as (products, variants); rows match by id. Equal catalogs give no
    rows, and exchanging the two exchanges before with after and 'added' with 'removed'."""
    b = _priced_rows(*before).select("kind", "id", F.struct("code", *COMPARED).alias("b"))
    a = _priced_rows(*after).select("kind", "id", F.struct("code", *COMPARED).alias("a"))
    both = b.join(a, ["kind", "id"], "full")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").when(differs, "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "kind", "id", F.coalesce("a.code", "b.code").alias("code"), "change",
        *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in COMPARED for side, name in (("b", "before"), ("a", "after"))])


def vendor_price_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Per vendor name: offers whose price differs between two sets of (offers, contacts).

    Offers are the same when vendor name, product, variant and currency agree; several on one side count
    as one at the lowest price. Offers on one side only, and those of unknown or unnamed contacts, are
    left out. Both sides are grouped together, so the offers are shuffled once by their identity."""
    def named(side: tuple[DataFrame, DataFrame], new: bool) -> DataFrame:
        offers, contacts = side
        names = contacts.filter(~is_blank(F.col("name"))).select("partner_id", F.col("name").alias("vendor_name"))
        return offers.select("partner_id", "product_id", "variant_id", "currency", "price").join(names, "partner_id").withColumn(
            "_new", F.lit(new))

    prices = named(before, False).unionByName(named(after, True)).groupBy(
        "vendor_name", "product_id", "variant_id", "currency").agg(
        F.min(F.when(~F.col("_new"), F.col("price"))).alias("old"), F.min(F.when(F.col("_new"), F.col("price"))).alias("new"))
    return prices.filter("old <> new").groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("n_changed"), F.count_if(F.col("new") > F.col("old")).alias("n_raised"),
        F.count_if(F.col("new") < F.col("old")).alias("n_lowered"),
        F.sum("old").cast("decimal(28,4)").alias("total_before"), F.sum("new").cast("decimal(28,4)").alias("total_after"))
