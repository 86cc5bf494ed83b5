"""Matching feed codes to catalog products, updating and inserting products, change detection,
and the stale sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.functions.columns import is_blank
from skuforge.functions.frames import MARK_LIMIT, is_marked, mark_word, marks_of
from skuforge.operators.cleaning import feed_order, type_cells
from skuforge.schema import DROP_SHIP_ROUTE, FEED_FIELDS, MONEY, STALE_POLICIES, VALUE_FIELDS

def with_feed_position(rows: DataFrame) -> DataFrame:
    """Add `_pos`, a long that orders rows as the feed does (received_at, source_file, row_no):
    the file's rank among the run's files times 2**32 plus row_no. Files are ranked on the
    distinct (received_at, source_file) pairs, one row per file."""
    from skuforge.functions.frames import ordered_positions

    files = rows.select("received_at", "source_file").distinct()
    ranked = ordered_positions(files, ["received_at", "source_file"], "_file_rank")
    return rows.join(ranked, ["received_at", "source_file"]).withColumn(
        "_pos", F.col("_file_rank").cast("long") * F.lit(1 << 32) + F.col("row_no")).drop("_file_rank")


def code_state(coded_rows: DataFrame) -> DataFrame:
    """Mergeable per-code summary of feed rows: for each field its last non-null value and the
    feed position it came from (`<field>_at`), plus the code's last row (`_last`). Two states
    merge with merge_code_states, so files can be applied one group at a time. Cells stay as
    written (see type_cells)."""
    order = feed_order()
    aggs = []
    for f in VALUE_FIELDS:
        at = F.when(F.col(f).isNotNull(), order)
        aggs += [F.max_by(F.col(f), at).alias(f), F.max(at).alias(f"{f}_at")]
    return coded_rows.groupBy("product_code").agg(F.max(order).alias("_last"), *aggs)


def merge_code_states(*states: DataFrame) -> DataFrame:
    """Combine code states: per field, the value from the latest feed position wins."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    aggs = []
    for f in VALUE_FIELDS:
        aggs += [F.max_by(F.col(f), F.col(f"{f}_at")).alias(f), F.max(f"{f}_at").alias(f"{f}_at")]
    return union.groupBy("product_code").agg(F.max("_last").alias("_last"), *aggs)


def latest_from_state(state: DataFrame) -> DataFrame:
    """latest_per_code rows (cells typed) from a code state."""
    return type_cells(state.select("product_code", "_last.source_file", "_last.row_no", "_last.received_at", *VALUE_FIELDS))


def latest_per_code(coded_rows: DataFrame) -> DataFrame:
    """One row per cleaned code. Each field takes the value of the code's last row in feed order
    whose file carries that column (non-null cell); source_file, row_no and received_at are those
    of the code's last row; text is cleaned and prices parsed. The ordering key is one long per
    row, and the aggregates combine map-side, so a code repeated on many rows is reduced before
    the shuffle."""
    rows = coded_rows if "_pos" in coded_rows.columns else with_feed_position(coded_rows)
    aggs = [F.expr(f"max_by(`{f}`, CASE WHEN `{f}` IS NOT NULL THEN _pos END)").alias(f) for f in VALUE_FIELDS]
    last = F.expr("max_by(struct(source_file, row_no, received_at), _pos)").alias("_last")
    reduced = rows.groupBy("product_code").agg(last, *aggs).select(
        "product_code", "_last.source_file", "_last.row_no", "_last.received_at", *VALUE_FIELDS)
    return type_cells(reduced)


def lasting_rows(coded_rows: DataFrame) -> DataFrame:
    """The feed rows (with `_pos`) that are their catalog number's last row or give it the last value of a field:
    all that latest_per_code needs. Their description, most of a row's text, stays only where it is the last.
    They are found by their positions alone, so later steps shuffle neither texts that another row
    replaces nor many rows of a catalog number that the feed repeats.

    The rows are dealt by catalog number. So a task that reduces them sorts a part of the numbers, and not all
    texts of the file it reads, however large that is."""
    last = coded_rows.groupBy("product_code").agg(
        F.max("_pos").alias("_last"), *[F.expr(f"max(CASE WHEN `{f}` IS NOT NULL THEN _pos END)").alias(f) for f in VALUE_FIELDS])
    positions = last.select("description", F.explode(F.array_distinct(F.array("_last", *VALUE_FIELDS))).alias("_pos"))
    marks = positions.where("_pos IS NOT NULL").groupBy(mark_word("_pos").alias("_word")).agg(
        marks_of("_pos").alias("_rows"), marks_of("_pos", "_pos = description").alias("_texts")).checkpoint()
    if marks.count() > MARK_LIMIT:
        return coded_rows.repartition("product_code")  # the rows that don't last do no harm
    return (coded_rows.withColumn("_word", mark_word("_pos")).join(F.broadcast(marks), "_word").where(is_marked("_rows", "_pos"))
            .withColumn("description", F.when(is_marked("_texts", "_pos"), F.col("description"))).drop("_word", "_rows", "_texts")
            .repartition("product_code"))


def split_by_match(products: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The products that the feed matches, ready for apply_feed_values, and the others, which no step needs to shuffle.

    matches: (product_id, described), the latter if the feed brings a description. Matched products get
    `description_digest` and keep their description only where the feed brings none, so that a replaced text isn't
    shuffled just to be compared and dropped."""
    marks = matches.groupBy(mark_word("product_id").alias("_word")).agg(
        marks_of("product_id").alias("_matched"), marks_of("product_id", "described").alias("_described")).checkpoint()
    digest = F.unhex(F.sha2("description", 256))
    if marks.count() > MARK_LIMIT:
        return products.withColumn("description_digest", digest), products.limit(0)
    marked = products.withColumn("_word", mark_word("product_id")).join(F.broadcast(marks), "_word", "left")
    found = marked.where(is_marked("_matched", "product_id")).withColumn("description_digest", digest).withColumn(
        "description", F.when(~is_marked("_described", "product_id"), F.col("description")))
    others = marked.where(~is_marked("_matched", "product_id"))
    return found.drop("_word", "_matched", "_described"), others.drop("_word", "_matched", "_described")


def code_owners(products: DataFrame) -> DataFrame:
    """The product a catalog number matches: the lowest product_id holding exactly that code."""
    return products.filter(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.min("product_id").alias("product_id"))


def split_new_existing(codes: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct code: matched (some product has exactly this code, archived ones included)
    and the matched product_id (lowest id), else null."""
    return (
        codes.select("product_code").distinct()
        .join(code_owners(products), "product_code", "left")
        .select("product_code", F.col("product_id").isNotNull().alias("matched"), "product_id")
    )


def nameless_new_codes(latest: DataFrame, products: DataFrame) -> DataFrame:
    """New codes (matching no product) whose latest name is null or blank: these are quarantined."""
    new = latest.join(code_owners(products).select("product_code"), "product_code", "left_anti")
    return new.filter(is_blank(F.col("name"))).select("product_code")


def apply_feed_values(products: DataFrame, matched_latest: DataFrame) -> DataFrame:
    """Overwrite matched products: each field the feed carries (non-null) replaces the stored
    value, blanks included; absent fields keep the stored value. Matched products become active
    and published and are stamped with the file of their code's last row.

    matched_latest: latest_per_code rows joined to their product_id. Returns every product, with
    `matched` telling which were updated, `changed` which of them now differ from before (a feed
    field by value, or archived or unpublished until now), and `old_image_url`. Descriptions are compared
    by their SHA-256 digests if the products have them (see split_by_match)."""
    upd = matched_latest.select(
        F.col("product_code").alias("_code"), F.col("product_id").alias("_owner"), F.col("source_file").alias("_src"),
        *[F.col(f).alias(f"_new_{f}") for f in VALUE_FIELDS])
    # Joined by catalog number, as the feed's rows are already grouped, so that their texts aren't shuffled again.
    joined = products.join(upd, F.col("product_code") == F.col("_code"), "left")
    m = F.coalesce(F.col("_owner") == F.col("product_id"), F.lit(False))
    digests = "description_digest" in products.columns
    over, changed = {}, ~F.col("active") | ~F.col("is_published")
    for f in VALUE_FIELDS:
        new = F.col(f"_new_{f}")
        over[f] = F.when(m & new.isNotNull(), new).otherwise(F.col(f))
        same = F.unhex(F.sha2(new, 256)).eqNullSafe(F.col("description_digest")) if digests and f == "description" else new.eqNullSafe(F.col(f))
        changed = changed | (new.isNotNull() & ~same)
    over["active"] = F.when(m, F.lit(True)).otherwise(F.col("active"))
    over["is_published"] = F.when(m, F.lit(True)).otherwise(F.col("is_published"))
    over["source_file"] = F.when(m, F.col("_src")).otherwise(F.col("source_file"))
    over |= {"matched": m, "changed": m & changed, "old_image_url": F.col("image_url")}
    out = joined.withColumns(over)
    return out.drop("_code", "_owner", "_src", "description_digest", *[f"_new_{f}" for f in VALUE_FIELDS])


def update_stamps(matches: DataFrame, latest: DataFrame) -> DataFrame:
    """Matched products re-activated, re-published and stamped with their code's last file."""
    return (
        matches.filter("matched").join(latest.select("product_code", "source_file"), "product_code")
        .select("product_id", F.lit(True).alias("active"), F.lit(True).alias("is_published"), "source_file")
    )


# Values a newly created product must carry, overriding anything the feed says.
CREATE_DEFAULTS = {
    "categ": "All",
    "uom": "Units",
    "purchase_uom": "Units",
    "type": "consu",
    "tracking": "none",
    "sale_line_warn": "no-message",
    "purchase_line_warn": "no-message",
    "invoice_policy": "order",
    "purchase_method": "receive",
}


def create_defaults(new_latest: DataFrame, invoice_policy: str = "order", purchase_method: str = "receive") -> DataFrame:
    """Fixed creation values per new code, with the file of its last row."""
    values = dict(CREATE_DEFAULTS, invoice_policy=invoice_policy, purchase_method=purchase_method)
    return new_latest.select(
        "product_code", *[F.lit(v).alias(k) for k, v in values.items()],
        *[F.lit(True).alias(k) for k in ("active", "is_published", "sale_ok", "purchase_ok")],
        "source_file")


def enable_dropshipping(routes: Column) -> Column:
    """Route set with the drop-ship route added once, other routes kept."""
    return F.array_union(F.coalesce(routes, F.array().cast("array<string>")), F.array(F.lit(DROP_SHIP_ROUTE)))


def new_product_values(company_id: int, run_time: Column | None = None) -> dict[str, Column]:
    """What a new product carries besides its id, feed values, file and price: creation defaults, the drop-ship
    route and the image flag (set even with a blank URL)."""
    run_time = run_time if run_time is not None else F.current_timestamp()
    return {
        "description_sale": F.lit(None).cast("string"), "default_code": F.lit(None).cast("string"),
        "routes": enable_dropshipping(F.lit(None)), "category_ids": F.array().cast("array<bigint>"),
        "company_id": F.lit(company_id).cast("long"),
        **{k: F.lit(True) for k in ("active", "is_published", "sale_ok", "purchase_ok")},
        "to_remove": F.lit(False), "image_updated": F.lit(True), "image_failed": F.lit(False),
        "created_at": run_time, "updated_at": run_time, "type": F.lit(CREATE_DEFAULTS["type"]),
    }


def empty_products(new: DataFrame, products: DataFrame, company_id: int, run_time: Column | None = None) -> DataFrame:
    """New products (product_id, product_code) as rows of the catalog that have no feed values yet (see apply_feed_values)."""
    values = new_product_values(company_id, run_time) | {
        "product_id": F.col("product_id"), "product_code": F.col("product_code"), "list_price": F.lit(0)}
    return new.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in products.schema])


def insert_products(new_latest: DataFrame, list_prices: DataFrame, first_id: int, company_id: int,
                    run_time: Column | None = None) -> DataFrame:
    """Catalog rows for new codes that have a name: feed fields, the values of every new product, list_price from
    its SKUs (0 when none) and a fresh product_id at or above first_id.

    list_prices: (product_code, list_price) for new codes with lines."""
    from skuforge.functions.frames import fresh_ids

    # Only the codes are put in order; the texts stay where they are.
    ids = fresh_ids(new_latest.select("product_code"), ["product_code"], first_id, "product_id")
    rows = new_latest.join(list_prices, "product_code", "left").join(ids, "product_code")
    return rows.select(
        "product_id", *FEED_FIELDS, F.coalesce("list_price", F.lit(0)).cast(MONEY).alias("list_price"), "source_file",
        *[value.alias(name) for name, value in new_product_values(company_id, run_time).items()])


def detect_changes(updated: DataFrame) -> DataFrame:
    """Per matched product of apply_feed_values' result: product_id, product_code, changed, plus the
    image URL before and after."""
    return updated.filter("matched").select("product_id", "product_code", "changed", F.col("old_image_url").alias("old_url"),
                                            F.col("image_url").alias("new_url"))


def image_changed(old_url: Column, new_url: Column) -> Column:
    """An image URL changed to a non-blank value (null to a value counts)."""
    return ~old_url.eqNullSafe(new_url) & new_url.isNotNull() & (new_url != "")


def image_changes(changes: DataFrame) -> DataFrame:
    """Matched products whose image URL changed to a non-blank value."""
    return changes.filter(image_changed(F.col("old_url"), F.col("new_url"))).select("product_id", "old_url", "new_url")


def stamp_seen(variants: DataFrame, unchanged: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Active variants of matched, unchanged products whose SKU the product's current slots still
    make, stamped with the product's new source_file (so the sweep keeps them).

    unchanged: (product_id, source_file); product_lines: (product_id, sku) of current slots."""
    stamps = unchanged.select("product_id", F.col("source_file").alias("_new_src"))
    return (
        variants.filter("active").select("variant_id", "product_id", "sku").join(stamps, "product_id")
        .join(product_lines.select("product_id", "sku").distinct(), ["product_id", "sku"], "left_semi")
        .select("variant_id", "product_id", "sku", F.col("_new_src").alias("source_file"))
    )


def sweep(rows: DataFrame, seen: Column, policy: str, scope: Column | None = None) -> DataFrame:
    """Stale sweep on a products or variants table: seen rows become active and unflagged; others
    (within scope) get to_remove, and under 'archive' become inactive; 'none' leaves them alone.
    Nothing is deleted."""
    if policy not in STALE_POLICIES:
        raise ValueError(f"unknown stale policy {policy!r}")
    in_scope = scope if scope is not None else F.lit(True)
    stale = ~seen & in_scope
    remove = F.when(seen, F.lit(False)).when(stale & F.lit(policy != "none"), F.lit(True)).otherwise(F.col("to_remove"))
    active = F.when(seen, F.lit(True)).when(stale & F.lit(policy == "archive"), F.lit(False)).otherwise(F.col("active"))
    return rows.withColumns({"to_remove": remove, "active": active})


def check_unique(products: DataFrame, variants: DataFrame, attribute_lines: DataFrame | None = None) -> DataFrame:
    """Catalog keys held more than once: non-null SKUs, non-blank catalog numbers and, given an
    attribute-line table, repeated (product_id, attribute) lines (key 'product_id|attribute')."""
    skus = (variants.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select(F.lit("sku").alias("kind"), F.col("sku").alias("key"), "n"))
    codes = (products.filter(F.col("product_code").isNotNull() & (F.col("product_code") != ""))
             .groupBy("product_code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select(F.lit("product_code").alias("kind"), F.col("product_code").alias("key"), "n"))
    out = skus.unionByName(codes)
    if attribute_lines is not None:
        lines = (attribute_lines.groupBy("product_id", "attribute").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                 .select(F.lit("attribute_line").alias("kind"),
                         F.concat_ws("|", F.col("product_id").cast("string"), "attribute").alias("key"), "n"))
        out = out.unionByName(lines)
    return out


def removal_candidates(products: DataFrame) -> DataFrame:
    """Products flagged for removal, archived or not."""
    return products.filter("to_remove").select("product_id", "product_code", "name", "active", "source_file")
