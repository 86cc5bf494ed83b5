"""Variant generation: size slots to SKUs, the 'Size' attribute, options, variants and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.functions.columns import option_id_col, sku_col
from skuforge.schema import MONEY, SIZE_ATTRIBUTE, SLOTS

SLOT_PARTS = ("size", "unit", "unitqty", "cost", "list")


def _slot(n: int) -> F.Column:
    return F.struct(*[F.col(f"{p}_{n}").alias(p) for p in SLOT_PARTS])


def _counted(n: int) -> F.Column:
    q = F.col(f"unitqty_{n}")
    return q.isNotNull() & (q != "")


def unpivot_sizes(products: DataFrame, carry: tuple[str, ...] = ("product_code",)) -> DataFrame:
    """One row per product and distinct counted slot: product_id, slot, size, unit, unitqty,
    cost, list (plus the `carry` columns). A slot counts when its unitqty is neither null nor '';
    identical counted slots of a product (null-safe) collapse onto the lowest slot number.
    All three slots sit in one row, so the collapse needs no shuffle."""
    entries = []
    for n in SLOTS:
        dup_of_earlier = F.lit(False)
        for m in SLOTS:
            if m < n:
                dup_of_earlier = dup_of_earlier | (_counted(m) & _slot(m).eqNullSafe(_slot(n)))
        keep = _counted(n) & ~dup_of_earlier
        entries.append(F.when(keep, F.struct(F.lit(n).alias("slot"), *[F.col(f"{p}_{n}").alias(p) for p in SLOT_PARTS])))
    carried = [c for c in carry if c in products.columns]
    return (
        products.select("product_id", *carried, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_s"))
        .select("product_id", *carried, "_s.slot", "_s.size", "_s.unit", "_s.unitqty", "_s.cost", "_s.list")
    )


def variant_lines(slots: DataFrame) -> DataFrame:
    """Each unpivoted slot with its SKU and 'Size' value, before ownership is decided."""
    return slots.select(
        "product_id", "product_code", "slot",
        sku_col(F.col("product_code"), F.col("unit"), F.col("unitqty")).alias("sku"),
        F.lit(SIZE_ATTRIBUTE).alias("attribute"), F.col("size").alias("value"),
        "unit", "unitqty", "list", "cost",
        *[c for c in ("source_file",) if c in slots.columns])


def decide_owners(lines: DataFrame) -> DataFrame:
    """Add `owner`: among lines sharing a SKU, the one with the lowest (product_code as text,
    product_id, slot) owns it. A window over the SKU: one exchange, and the lines' own plan is
    evaluated once. Lines sharing a SKU are the few slots that spell it, so no window is large."""
    from pyspark.sql import Window

    rank = F.struct(F.col("product_code"), F.col("product_id"), F.col("slot"))
    return lines.withColumn("owner", rank == F.min(rank).over(Window.partitionBy("sku")))


def build_variant_lines(products: DataFrame) -> DataFrame:
    """Variant lines of the products' current slots, with SKU ownership decided."""
    carry = ("product_code", "source_file")
    return decide_owners(variant_lines(unpivot_sizes(products, carry=carry)))


def extend_size_dictionary(slots: DataFrame, known_values: DataFrame) -> DataFrame:
    """Sizes used by the slots that the 'Size' attribute lacks ('' is a value; exact compare)."""
    used = slots.filter(F.col("size").isNotNull()).select(F.col("size").alias("value")).distinct()
    return used.join(known_values.select("value"), "value", "left_anti").select(
        F.lit(SIZE_ATTRIBUTE).alias("attribute"), "value")


def upsert_attribute_lines(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One active 'Size' line per product having a line with a non-empty size; an existing line
    is re-activated, never duplicated."""
    wanted = lines.filter(F.col("value").isNotNull() & (F.col("value") != "")).select("product_id").distinct()
    out = wanted.select("product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), F.lit(True).alias("active"))
    if existing is None:
        return out
    kept = existing.join(out.select("product_id", "attribute"), ["product_id", "attribute"], "left_anti")
    return out.unionByName(kept.select("product_id", "attribute", "active"))


def link_line_values(lines: DataFrame, attribute_lines: DataFrame, existing_pairs: DataFrame) -> DataFrame:
    """Values on each product's 'Size' line: the existing pairs plus the distinct non-null values
    of the lines of products with a 'Size' line ('' included). Nothing is removed."""
    added = (
        lines.filter(F.col("value").isNotNull())
        .join(attribute_lines.filter(F.col("attribute") == SIZE_ATTRIBUTE).select("product_id"), "product_id", "left_semi")
        .select("product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), "value")
    )
    return added.unionByName(existing_pairs.select("product_id", "attribute", "value")).distinct()


def existing_size_pairs(variants: DataFrame) -> DataFrame:
    """(product_id, 'Size', size) for every variant size already in the catalog."""
    return variants.filter(F.col("size").isNotNull()).select(
        "product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), F.col("size").alias("value")).distinct()


def extend_options(lines: DataFrame, attribute_lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Product options: existing ones kept as they are, plus an active, surcharge-free option for
    each value the lines of 'Size'-line products now offer."""
    existing = existing.select("product_id", "attribute", "value",
                               *[c for c in ("price_extra", "active") if c in existing.columns])
    if "price_extra" not in existing.columns:
        existing = existing.withColumn("price_extra", F.lit(0).cast(MONEY))
    if "active" not in existing.columns:
        existing = existing.withColumn("active", F.lit(True))
    wanted = (
        lines.filter(F.col("value").isNotNull())
        .join(attribute_lines.filter(F.col("attribute") == SIZE_ATTRIBUTE).select("product_id"), "product_id", "left_semi")
        .select("product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), "value").distinct()
    )
    added = wanted.join(existing, ["product_id", "attribute", "value"], "left_anti").select(
        "product_id", "attribute", "value", F.lit(0).cast(MONEY).alias("price_extra"), F.lit(True).alias("active"))
    return existing.select("product_id", "attribute", "value", "price_extra", "active").unionByName(added)


def upsert_variants(variants: DataFrame, owner_lines: DataFrame, first_id: int) -> DataFrame:
    """One variant per SKU. A SKU already present keeps its variant_id, product_id, unit and
    unitqty and takes the line's size, base price (null as 0), source_file and active; its
    to_remove stays. A new SKU becomes a variant of the line's product with a fresh id. Variants
    no owner line makes are kept unchanged; variants with a null SKU are kept too (the caller
    decides whether to show them). `stamped` marks variants the lines touched."""
    from skuforge.functions.frames import fresh_ids

    lines = owner_lines.select(
        "sku", F.col("product_id").alias("_l_pid"), F.col("value").alias("_l_size"),
        F.col("unit").alias("_l_unit"), F.col("unitqty").alias("_l_unitqty"),
        F.coalesce("list", F.lit(0)).cast(MONEY).alias("_l_price"), F.col("source_file").alias("_l_src"))
    existing = variants.filter(F.col("sku").isNotNull())
    joined = existing.join(lines, "sku", "left")
    hit = F.col("_l_pid").isNotNull()
    updated = joined.withColumns({
        "size": F.when(hit, F.col("_l_size")).otherwise(F.col("size")),
        "base_list_price": F.when(hit, F.col("_l_price")).otherwise(F.col("base_list_price")),
        "source_file": F.when(hit, F.col("_l_src")).otherwise(F.col("source_file")),
        "active": F.when(hit, F.lit(True)).otherwise(F.col("active")),
        "stamped": hit,
    }).drop("_l_pid", "_l_size", "_l_unit", "_l_unitqty", "_l_price", "_l_src")
    new = lines.join(existing.select("sku"), "sku", "left_anti")
    new = fresh_ids(new, ["sku"], first_id, "variant_id")
    cols = variants.columns
    new_rows = new.select(
        *[{
            "variant_id": F.col("variant_id"), "product_id": F.col("_l_pid"), "sku": F.col("sku"),
            "size": F.col("_l_size"), "unit": F.col("_l_unit"), "unitqty": F.col("_l_unitqty"),
            "base_list_price": F.col("_l_price"), "lst_price": F.col("_l_price"),
            "active": F.lit(True), "to_remove": F.lit(False), "source_file": F.col("_l_src"),
        }.get(c, F.lit(None)).cast(variants.schema[c].dataType).alias(c) for c in cols],
        F.lit(True).alias("stamped"))
    null_sku = variants.filter(F.col("sku").isNull()).withColumn("stamped", F.lit(False))
    return updated.select(*cols, "stamped").unionByName(new_rows).unionByName(null_sku)


def link_variant_options(variants: DataFrame) -> DataFrame:
    """Each variant with a size links to the option (its own product, 'Size', its size)."""
    return variants.filter(F.col("size").isNotNull() & F.col("sku").isNotNull()).select(
        "sku", "product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), F.col("size").alias("value"))


def upsert_costs(owner_lines: DataFrame, company_id: int, existing: DataFrame | None = None) -> DataFrame:
    """Purchase cost per (company, SKU) from the owning slot (null as 0); the new value replaces
    an older one for that company; other companies' costs are kept."""
    new = owner_lines.select(F.lit(company_id).cast("long").alias("company_id"), "sku",
                             F.coalesce("cost", F.lit(0)).cast(MONEY).alias("cost"))
    if existing is None:
        return new
    kept = existing.join(new.select("company_id", "sku"), ["company_id", "sku"], "left_anti")
    return new.unionByName(kept.select("company_id", "sku", "cost"))


def combination_indices(links: DataFrame) -> DataFrame:
    """Per linked SKU: its option ids (hex MD5 of 'product_id|attribute|value'), sorted as text
    and comma-joined."""
    ids = links.select("sku", option_id_col(F.col("product_id"), F.col("attribute"), F.col("value")).alias("oid"))
    return ids.groupBy("sku").agg(F.array_join(F.array_sort(F.collect_set("oid")), ",").alias("combination_indices"))
