"""Storefront queries: text, category and facet filters, the shop's listing rule, product page
data and the cart rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.schema import MONEY
from skuforge.functions.columns import contains_like, like_literal
from skuforge.functions.frames import checked_broadcast
from skuforge.schema import BUYER_GROUPS, SIZE_ATTRIBUTE
from skuforge.session import shared_folder


def search_text(products: DataFrame, text: str | None, in_description: bool = True) -> DataFrame:
    """Products whose name (or, optionally, description or sale description) contains the whole
    phrase, ignoring case. '%' and '_' act as wildcards; '\\' is literal. Empty text matches all."""
    if not text:
        return products
    body = like_literal(F.lit(text))
    cond = F.coalesce(contains_like(F.col("name"), body), F.lit(False))
    if in_description:
        for c in ("description", "description_sale"):
            cond = cond | F.coalesce(contains_like(F.col(c), body), F.lit(False))
    return products.filter(cond)


def category_descendants(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Transitive closure of the category tree: (category_id, descendant_id, depth), each
    category with itself at depth 0. Parent ids naming no category start no chain; a cycle
    yields each pair once, at its least depth."""
    shared_folder(spark)
    nodes = categories.select("category_id").where("category_id IS NOT NULL").distinct()
    links = categories.select(F.col("parent_id").alias("category_id"), F.col("category_id").alias("descendant_id")).join(
        nodes, "category_id", "left_semi").where("category_id <> descendant_id").distinct()
    pairs = nodes.select("category_id", F.col("category_id").alias("descendant_id"), F.lit(0).alias("depth")).unionByName(
        links.withColumn("depth", F.lit(1))).checkpoint()
    reach = 1
    # All pairs up to `reach` links apart are known; one more join finds those up to twice as far.
    while not (far := pairs.where(F.col("depth") == reach)).isEmpty():
        onward = pairs.where("depth > 0").select(F.col("category_id").alias("descendant_id"), F.col("descendant_id").alias("next"),
                                                 F.col("depth").alias("more"))
        found = far.join(onward, "descendant_id").select(
            "category_id", F.col("next").alias("descendant_id"), (F.col("depth") + F.col("more")).alias("depth"))
        pairs = pairs.unionByName(found).groupBy("category_id", "descendant_id").agg(F.min("depth").alias("depth")).checkpoint()
        reach *= 2
    return pairs.select("category_id", "descendant_id", F.col("depth").cast("int").alias("depth"))


def product_category_pairs(products: DataFrame) -> DataFrame:
    """(product_id, category_id) for each distinct shop category a product is listed under."""
    return products.select("product_id", F.explode(F.array_distinct("category_ids")).alias("category_id")).distinct()


def filter_category(products: DataFrame, closure: DataFrame, category_id: int) -> DataFrame:
    """Products listed in the category or any category below it."""
    below = checked_broadcast(closure.filter(F.col("category_id") == category_id)
                              .select(F.col("descendant_id").alias("category_id")))
    hits = product_category_pairs(products).join(below, "category_id", "left_semi").select("product_id")
    return products.join(hits, "product_id", "left_semi")


def facet_runs(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """(run, attribute, value): consecutive pairs of one attribute form one run."""
    rows, run, prev = [], -1, object()
    for attribute, value in pairs:
        if attribute != prev:
            run, prev = run + 1, attribute
        rows.append((run, attribute, value))
    return spark.createDataFrame(rows, "run int, attribute string, value string")


def product_values(variants: DataFrame) -> DataFrame:
    """(product_id, attribute, value): each distinct non-null size of a product's variants,
    archived ones included."""
    return variants.filter(F.col("size").isNotNull()).select(
        "product_id", F.lit(SIZE_ATTRIBUTE).alias("attribute"), F.col("size").alias("value")).distinct()


def filter_facets(spark: SparkSession, products: DataFrame, values: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Products having, for every run of consecutive same-attribute pairs, one of its values:
    OR within a run, AND across runs. No pairs: all products pass. The pairs are a literal
    parameter of a few rows, so they are broadcast."""
    if not pairs:
        return products
    runs = facet_runs(spark, pairs)
    n_runs = runs.select("run").distinct().count()
    hits = values.join(F.broadcast(runs), ["attribute", "value"]).groupBy("product_id").agg(
        F.count_distinct("run").alias("_n")).filter(F.col("_n") == n_runs)
    return products.join(hits.select("product_id"), "product_id", "left_semi")


def shop_listing(products: DataFrame) -> DataFrame:
    """The shop's base filter: active, saleable and published products."""
    return products.filter(F.col("active") & F.col("sale_ok") & F.col("is_published"))


def shop_search(spark: SparkSession, products: DataFrame, variants: DataFrame, closure: DataFrame,
                text: str | None = None, category_id: int | None = None, pairs: list[tuple[str, str]] | None = None,
                in_description: bool = True) -> DataFrame:
    """One search: the base filter AND text AND category AND facets."""
    out = shop_listing(products)
    out = search_text(out, text, in_description)
    if category_id is not None:
        out = filter_category(out, closure, category_id)
    if pairs:
        out = filter_facets(spark, out, product_values(variants), pairs)
    return out


def visible_options(options: DataFrame, variants: DataFrame) -> DataFrame:
    """Active options with at least one active variant of that size on that product (flagged
    variants count while active), with the sign and size of a non-zero surcharge."""
    live = variants.filter(F.col("active") & F.col("size").isNotNull()).select(
        "product_id", F.col("size").alias("value")).distinct()
    shown = options.filter("active").join(live, ["product_id", "value"], "left_semi")
    extra = F.col("price_extra")
    return shown.select(
        "product_id", "value", "price_extra",
        F.when(extra > 0, F.lit("+")).when(extra < 0, F.lit("-")).alias("extra_sign"),
        F.when(extra != 0, F.abs(extra)).alias("extra_abs"))


def product_details(products: DataFrame) -> DataFrame:
    """Manufacturer name and number, vendor and catalog number, each null when null or ''."""
    return products.select("product_id", *[F.nullif(F.col(c), F.lit("")).alias(c)
                                           for c in ("mfr_name", "mfr_num", "vendor_name", "product_code")])


def shop_pages(products: DataFrame, variants: DataFrame) -> DataFrame:
    """One record per product the shop shows (active, for sale and published): its details, and its
    active variants with SKU, size and sale price in variant_id order (an empty list when none)."""
    shown = products.filter("active AND sale_ok AND is_published")
    own = variants.filter("active").select("product_id", "variant_id", "sku", "size", "base_list_price")
    sizes = own.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("variant_id", "sku", "size", "base_list_price"))).alias("_own"))
    price = lambda v: F.when(v["base_list_price"] != 0, v["base_list_price"]).otherwise(F.col("list_price")).cast(MONEY)
    entries = F.transform(F.coalesce(F.col("_own"), F.array().cast(sizes.schema["_own"].dataType)), lambda v: F.struct(
        v["variant_id"].alias("variant_id"), v["sku"].alias("sku"), v["size"].alias("size"), price(v).alias("price")))
    details = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("mfr_name", "mfr_num", "vendor_name", "product_code")]
    return shown.join(sizes, "product_id", "left").select("product_id", "name", "description_sale", *details, entries.alias("variants"))


def can_buy_col(hide_cart: F.Column, groups: F.Column) -> F.Column:
    """A visitor may buy unless the company hides the cart and the visitor is in none of the
    buyer groups. Unset hide_cart is false; null or empty groups hold nothing."""
    allowed = F.array(*[F.lit(g) for g in BUYER_GROUPS])
    member = F.size(F.array_intersect(F.coalesce(groups, F.array().cast("array<string>")), allowed)) > 0
    return ~F.coalesce(hide_cart, F.lit(False)) | member


def cart_eligibility(visitors: DataFrame, companies: DataFrame) -> DataFrame:
    """(visitor_id, can_buy) for every visitor. Companies form a small settings table, so it
    is broadcast after a size check."""
    c = checked_broadcast(companies.select("company_id", "hide_cart"))
    return visitors.join(c, "company_id", "left").select("visitor_id", can_buy_col(F.col("hide_cart"), F.col("groups")).alias("can_buy"))


def priced_selection(wishlist: DataFrame, variants: DataFrame, products: DataFrame, visitors: DataFrame,
                     companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Active wishlist and comparison rows with the product's name and sale description, the
    variant's price, the pre-discount list price (no price list: null) and the visitor's cart
    rule (null for unknown visitors)."""
    rows = wishlist.filter("active").select("wish_id", "kind", "variant_id", "visitor_id")
    v = variants.select("variant_id", "product_id").join(prices, "variant_id", "left")
    p = products.select("product_id", "name", "description_sale")
    buy = cart_eligibility(visitors, companies)
    return (rows.join(v, "variant_id", "left").join(p, "product_id", "left").join(buy, "visitor_id", "left")
            .select("wish_id", "kind", "variant_id", "name", "description_sale", "price",
                    F.lit(None).cast("decimal(18,4)").alias("list_price"), "can_buy"))


# Most distinct search patterns scanned in one pass over the products; more patterns take more
# passes, so the pattern list shipped to each task stays bounded.
PATTERNS_PER_PASS = 20_000


def _search_specs(searches: DataFrame) -> DataFrame:
    """Distinct search specifications, keyed by a canonical text of their filters, so repeated
    searches are answered once."""
    text = F.when(F.col("search_text").isNotNull() & (F.col("search_text") != ""), F.col("search_text"))
    facets = F.when(F.size(F.coalesce("facets", F.array())) > 0, F.col("facets"))
    spec = searches.select(
        "search_id", text.alias("text"), F.when(text.isNotNull(), F.col("in_description")).alias("in_desc"),
        F.col("category_id").alias("category"), facets.alias("facets"))
    return spec.withColumn("spec", F.to_json(F.struct("text", "in_desc", "category", "facets")))


def _bits(products: str = "product_id") -> dict[str, Column]:
    """Where a product's bit is in the bitmaps that stand for sets of products: each covers a range of 32768 ids."""
    return {"bucket": F.bitmap_bucket_number(products), "bit": F.bitmap_bit_position(products)}


def _text_sets(spark: SparkSession, base: DataFrame, specs: DataFrame) -> DataFrame:
    """(key, bucket, bits) for each phrase that searches look for: the products with it in their name (key `n<phrase>`),
    and those with it in their name or a description (`d<phrase>`), each as asked for. A set may come in several rows.

    The distinct lower-cased patterns are written to the shared folder in chunks of at most
    PATTERNS_PER_PASS; each pass scans every product text once against one chunk, which the
    tasks read themselves (nothing passes through the driver)."""
    from skuforge.functions import ship_by_value, textmatch
    from skuforge.session import new_run_location, qualified

    ship_by_value(textmatch)
    scan = textmatch.scan_sets

    # The scan treats a backslash as an ordinary character, so the text goes in unescaped.
    patterns = specs.filter(F.col("text").isNotNull()).groupBy(F.lower("text").alias("pattern")).agg(
        F.bool_or(~F.col("in_desc")).alias("by_name"), F.bool_or("in_desc").alias("by_any"))
    n = patterns.count()
    schema = "key string, bucket long, bits binary"
    if n == 0:
        return spark.createDataFrame([], schema)
    chunks = -(-n // PATTERNS_PER_PASS)
    path = qualified(spark, new_run_location(spark, "search-patterns"))
    patterns.withColumn("chunk", F.pmod(F.xxhash64("pattern"), F.lit(chunks))).write.partitionBy("chunk").parquet(path)
    texts = base.withColumns(_bits()).select("bucket", "bit", *(F.lower(c).alias(c) for c in ("name", "description", "description_sale")))
    numbers = [r["chunk"] for r in spark.read.parquet(path).select("chunk").distinct().collect()] if chunks > 1 else [0]
    found = None
    for i in numbers:
        part = texts.mapInPandas(lambda it, p=f"{path}/chunk={i}": scan(it, p), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _facet_parts(value_key: Callable[[Column], Column]) -> Column:
    """The keys of each run of consecutive facets of one attribute."""
    facets, n = F.col("facets"), F.size("facets")
    begins = lambda i: (i == 0) | ~F.get(facets, i)["attribute"].eqNullSafe(F.get(facets, i - 1)["attribute"])
    starts = F.filter(F.sequence(F.lit(0), n - 1), begins)
    run = lambda start, r: F.slice(facets, start + 1, F.coalesce(F.get(starts, r + 1), n) - start)
    return F.transform(starts, lambda start, r: F.transform(run(start, r), value_key))


def shop_search_counts(spark: SparkSession, searches: DataFrame, products: DataFrame, variants: DataFrame,
                       closure: DataFrame) -> DataFrame:
    """For every search: how many products the shop lists for it (base filter AND text AND
    category AND facets).

    Sets of products are bitmaps: one per phrase, category with all below it, and variant size, whatever the number of
    searches. They are written once, by range of products. Searches collapse to distinct specs; the tasks that hold
    these read the sets and combine them, so neither rows nor bitmaps are made for a search and a product. Specs with no
    filter count the listing once."""
    from skuforge.functions import productsets, ship_by_value
    from skuforge.session import new_run_location, qualified

    ship_by_value(productsets)
    count = productsets.count_batches
    specs = _search_specs(searches)
    spec_rows = specs.select("spec", "text", "in_desc", "category", "facets").distinct().checkpoint(eager=True)
    base = shop_listing(products)
    base_ids = base.select("product_id").distinct()
    as_set = lambda pairs: pairs.withColumns(_bits()).groupBy("key", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    value_key = lambda pair: F.to_json(F.struct(pair["attribute"].alias("attribute"), pair["value"].alias("value")))
    below = closure.select(F.concat(F.lit("c"), "category_id").alias("key"), F.col("descendant_id").alias("category_id"))
    in_category = product_category_pairs(base).join(below, "category_id").select("key", "product_id")
    with_value = product_values(variants).join(base_ids, "product_id", "left_semi").select(
        value_key(F.struct("attribute", "value")).alias("key"), "product_id")
    sets = _text_sets(spark, base, spec_rows).unionByName(as_set(in_category)).unionByName(as_set(with_value))
    path = qualified(spark, new_run_location(spark, "product-sets"))
    sets.repartition("bucket").sortWithinPartitions("bucket").write.parquet(path)

    # What each spec asks for: a product must be in one set of every part.
    text_key = F.concat(F.when(F.col("in_desc"), F.lit("d")).otherwise(F.lit("n")), F.lower("text"))
    none = F.array().cast("array<array<string>>")
    parts = F.concat(F.when(F.col("text").isNotNull(), F.array(F.array(text_key))).otherwise(none),
                     F.when(F.col("category").isNotNull(), F.array(F.array(F.concat(F.lit("c"), "category")))).otherwise(none),
                     F.when(F.col("facets").isNotNull(), _facet_parts(value_key)).otherwise(none))
    filtered = spec_rows.select("spec", parts.alias("parts")).where(F.size("parts") > 0)
    tasks = max(spark.sparkContext.defaultParallelism, -(-spec_rows.count() // productsets.SEARCHES_HELD))
    counts = filtered.repartition(tasks).mapInPandas(lambda batches: count(batches, path), "spec string, n long")
    n_all = base_ids.count()
    unfiltered = F.col("text").isNull() & F.col("category").isNull() & F.col("facets").isNull()
    return specs.join(counts, "spec", "left").select(
        "search_id", F.when(unfiltered, F.lit(n_all)).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_products"))
