"""Reference SQL (DuckDB dialect) stating what the named queries return, used to test them.

Each constant is a complete query over the tables registered as views under their own names.
Shared pieces (cell cleaning, the kept feed rows, the latest values per code) are spelled out
once below and composed into the per-query statements.
"""

from __future__ import annotations

from skuforge.schema import FEED_FIELDS, PRICE_FIELDS, TEXT_FIELDS, VALUE_FIELDS

_INT = r"^\s*([+-]?)([0-9]+)\s*$"
_PRICE = r"^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$"


def _clean(c: str) -> str:
    digits = f"regexp_extract({c}, '{_INT}', 2)"
    stripped = f"coalesce(nullif(ltrim({digits}, '0'), ''), '0')"
    sign = f"CASE WHEN regexp_extract({c}, '{_INT}', 1) = '-' AND {stripped} <> '0' THEN '-' ELSE '' END"
    return f"CASE WHEN regexp_matches({c}, '{_INT}') THEN {sign} || {stripped} ELSE {c} END"


def _price(c: str) -> str:
    num = f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^\\+', '')"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN CAST(0 AS DECIMAL(18,4)) "
            f"WHEN regexp_matches({c}, '{_PRICE}') THEN CAST(round(CAST({num} AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) "
            f"ELSE NULL END")


def _malformed(c: str) -> str:
    return f"coalesce({c} IS NOT NULL AND {c} <> '' AND NOT regexp_matches({c}, '{_PRICE}'), false)"


_ROWS = "SELECT * FROM feed_rows QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY received_at) = 1"
_TYPED = ("SELECT source_file, received_at, row_no, CAST(floor(row_no / 1000) AS BIGINT) AS batch_no, "
          "product_code AS raw_code, "
          + ", ".join(f"{_clean(f)} AS {f}" for f in TEXT_FIELDS) + ", "
          + ", ".join(f"{_price(f)} AS {f}" for f in PRICE_FIELDS) + ", ("
          + " OR ".join(_malformed(f) for f in PRICE_FIELDS) + ") AS malformed FROM r")
_ORDER = "ORDER BY received_at, source_file, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_LATEST = ("SELECT DISTINCT product_code, "
           f"last_value(source_file) OVER w AS source_file, last_value(row_no) OVER w AS row_no, "
           + ", ".join(f"last_value({f} IGNORE NULLS) OVER w AS {f}" for f in VALUE_FIELDS)
           + f" FROM coded WINDOW w AS (PARTITION BY product_code {_ORDER})")
_BLANK = "(raw_code IS NULL OR regexp_matches(raw_code, '^\\s*$'))"

# Feed rows de-duplicated and typed (r, t), failed batches dropped (bad, k), blank codes out
# (coded), the latest values per code (latest_all), nameless new codes quarantined (nameless),
# and the kept codes with their matched product (latest).
FEED_CTES = f"""
r AS ({_ROWS}),
t AS ({_TYPED}),
bad AS (SELECT source_file, min(batch_no) AS first_bad FROM t WHERE malformed GROUP BY source_file),
k AS (SELECT t.* FROM t LEFT JOIN bad USING (source_file) WHERE first_bad IS NULL OR batch_no < first_bad),
coded AS (SELECT * FROM k WHERE NOT {_BLANK}),
latest_all AS ({_LATEST}),
owners AS (SELECT product_code, min(product_id) AS product_id FROM catalog_products WHERE product_code IS NOT NULL GROUP BY product_code),
nameless AS (SELECT l.product_code FROM latest_all l LEFT JOIN owners o USING (product_code)
             WHERE o.product_id IS NULL AND (l.name IS NULL OR regexp_matches(l.name, '^\\s*$'))),
latest AS (SELECT l.*, o.product_id, o.product_id IS NOT NULL AS matched FROM latest_all l
           LEFT JOIN owners o USING (product_code) WHERE l.product_code NOT IN (SELECT product_code FROM nameless))
"""


def _slots(src: str, key: str) -> str:
    arms = [f"SELECT {key}, {n} AS slot, size_{n} AS size, unit_{n} AS unit, unitqty_{n} AS unitqty, "
            f"cost_{n} AS cost, list_{n} AS list FROM {src} WHERE unitqty_{n} IS NOT NULL AND unitqty_{n} <> ''"
            for n in (1, 2, 3)]
    return " UNION ALL ".join(arms)


def _unpivot(src: str, key: str) -> str:
    return (f"SELECT {key}, min(slot) AS slot, size, unit, unitqty, cost, list FROM ({_slots(src, key)}) "
            f"GROUP BY {key}, size, unit, unitqty, cost, list")


CLEAN_TEXT_SQL = f"""
WITH r AS ({_ROWS})
SELECT source_file, row_no, {', '.join(f'{_clean(c)} AS {c}' for c in ['product_code', 'upc_code', 'upn_code', 'mfr_num', 'unspsc', 'unitqty_1', 'unitqty_2', 'unitqty_3'])}
FROM r
"""

CLEAN_NUMBERS_SQL = f"""
WITH r AS ({_ROWS})
SELECT source_file, row_no, {', '.join(f'{_price(c)} AS {c}' for c in PRICE_FIELDS)},
       ({' OR '.join(_malformed(c) for c in PRICE_FIELDS)}) AS malformed
FROM r
"""

ISOLATE_FAILURES_SQL = f"""
WITH {FEED_CTES}
SELECT b.source_file, b.first_bad AS batch_no, b.first_bad * 1000 + 2 AS first_sheet_row,
       (b.first_bad + 1) * 1000 + 2 AS last_sheet_row,
       (SELECT count(*) FROM t WHERE t.source_file = b.source_file AND t.batch_no < b.first_bad) AS kept_rows
FROM bad b
"""

QUARANTINE_FEED_ROWS_SQL = f"""
WITH {FEED_CTES}
SELECT source_file, row_no, raw_code AS product_code, 'blank_code' AS reason FROM k WHERE {_BLANK}
UNION ALL
SELECT source_file, row_no, raw_code AS product_code, 'new_without_name' AS reason FROM coded
WHERE product_code IN (SELECT product_code FROM nameless)
"""

SLICE_FEED_SQL = f"""
WITH r AS ({_ROWS})
SELECT source_file, row_no, CAST(floor(row_no / 1000) AS BIGINT) AS batch_no, product_code
FROM r WHERE row_no >= 1000 AND row_no < 2000
"""

LATEST_PER_CODE_SQL = f"""
WITH {FEED_CTES}
SELECT product_code, source_file, row_no, {', '.join(VALUE_FIELDS)} FROM latest
"""

SPLIT_NEW_EXISTING_SQL = f"""
WITH {FEED_CTES}
SELECT product_code, matched, product_id FROM latest
"""

FEED_VARIANT_SUMMARY_SQL = f"""
WITH {FEED_CTES},
s AS ({_unpivot('latest_all', 'product_code')}),
lines AS (SELECT *, concat_ws('', product_code, unit, unitqty) AS sku FROM s),
own AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_code, slot) = 1)
SELECT product_code, count(*) AS n_variants, CAST(min(coalesce(list, 0)) AS DECIMAL(18,4)) AS list_price
FROM own GROUP BY product_code
"""

_UPDATED = f"""
upd AS (
  SELECT p.product_id, p.product_code,
         {', '.join(f'CASE WHEN l.{f} IS NOT NULL THEN l.{f} ELSE p.{f} END AS {f}' for f in VALUE_FIELDS)},
         true AS active, true AS is_published, l.source_file AS source_file
  FROM catalog_products p JOIN latest l ON l.matched AND l.product_id = p.product_id)
"""

UPDATE_PRODUCTS_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}
SELECT * FROM upd
"""

_CHANGES = f"""
ch AS (
  SELECT u.product_id, u.product_code,
         ({' OR '.join(f'u.{f} IS DISTINCT FROM p.{f}' for f in FEED_FIELDS)} OR NOT p.active OR NOT p.is_published) AS changed,
         p.image_url AS old_url, u.image_url AS new_url
  FROM upd u JOIN catalog_products p USING (product_id))
"""

DETECT_CHANGES_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES}
SELECT product_id, product_code, changed FROM ch
"""

DETECT_IMAGE_CHANGES_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES}
SELECT product_id, old_url, new_url FROM ch
WHERE old_url IS DISTINCT FROM new_url AND new_url IS NOT NULL AND new_url <> ''
"""

FLAG_IMAGES_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES}
SELECT product_code, CAST(NULL AS BIGINT) AS product_id, true AS image_updated, false AS image_failed
FROM latest WHERE NOT matched
UNION ALL
SELECT product_code, product_id, true, false FROM ch
WHERE old_url IS DISTINCT FROM new_url AND new_url IS NOT NULL AND new_url <> ''
"""

APPLY_UPDATE_STAMPS_SQL = f"""
WITH {FEED_CTES}
SELECT product_id, true AS active, true AS is_published, source_file FROM latest WHERE matched
"""

APPLY_CREATE_DEFAULTS_SQL = f"""
WITH {FEED_CTES}
SELECT product_code, 'All' AS categ, 'Units' AS uom, 'Units' AS purchase_uom, 'consu' AS type, 'none' AS tracking,
       'no-message' AS sale_line_warn, 'no-message' AS purchase_line_warn, 'order' AS invoice_policy,
       'receive' AS purchase_method, true AS active, true AS is_published, true AS sale_ok, true AS purchase_ok,
       source_file
FROM latest WHERE NOT matched
"""

ENABLE_DROPSHIPPING_SQL = f"""
WITH {FEED_CTES}
SELECT product_code, ['drop_ship'] AS routes FROM latest WHERE NOT matched
"""

IMPORT_STATS_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES},
keptrows AS (SELECT DISTINCT source_file, batch_no FROM coded WHERE product_code NOT IN (SELECT product_code FROM nameless)),
credit AS (SELECT l.source_file, CAST(floor(l.row_no / 1000) AS BIGINT) AS batch_no, NOT l.matched AS created,
                  l.matched AND coalesce(ch.changed, false) AS updated
           FROM latest l LEFT JOIN ch USING (product_code)),
agg AS (SELECT source_file, batch_no, count(*) FILTER (WHERE created) AS created, count(*) FILTER (WHERE updated) AS updated
        FROM credit GROUP BY ALL)
SELECT k.source_file, k.batch_no, coalesce(a.created, 0) AS created, coalesce(a.updated, 0) AS updated
FROM keptrows k LEFT JOIN agg a USING (source_file, batch_no)
"""

FINISH_IMPORT_SQL = f"""
WITH {FEED_CTES},
files AS (SELECT DISTINCT source_file FROM feed_rows),
anyfail AS (SELECT count(*) > 0 AS f FROM bad)
SELECT files.source_file, bad.source_file IS NOT NULL AS failed, NOT anyfail.f AS complete, NOT anyfail.f AS swept
FROM files LEFT JOIN bad USING (source_file) CROSS JOIN anyfail
"""

DISCOVER_VENDORS_SQL = f"""
WITH {FEED_CTES},
n AS (SELECT DISTINCT vendor_name AS name FROM latest WHERE vendor_name IS NOT NULL AND vendor_name <> ''
      AND vendor_name NOT IN (SELECT name FROM vendor_partners WHERE name IS NOT NULL))
SELECT name, (SELECT max(partner_id) FROM vendor_partners) + row_number() OVER (ORDER BY name) AS partner_id,
       true AS active, 'contact' AS partner_type
FROM n
"""

SYNC_VARIANT_PRICES_SQL = f"""
WITH {FEED_CTES}
SELECT v.variant_id, v.base_list_price AS lst_price FROM catalog_variants v
WHERE v.product_id IN (SELECT product_id FROM latest WHERE matched)
"""

PURGE_OFFERS_SQL = f"""
WITH {FEED_CTES},
tp AS (SELECT product_id FROM latest WHERE matched),
tv AS (SELECT variant_id FROM catalog_variants WHERE product_id IN (SELECT product_id FROM tp))
SELECT offer_id, partner_id, product_id, variant_id, price FROM supplier_offers
WHERE (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM tp))
  AND (variant_id IS NULL OR variant_id NOT IN (SELECT variant_id FROM tv))
"""

CHECK_UNIQUE_SQL = """
SELECT 'sku' AS kind, sku AS key, count(*) AS n FROM catalog_variants WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT 'product_code', product_code, count(*) FROM catalog_products
WHERE product_code IS NOT NULL AND product_code <> '' GROUP BY product_code HAVING count(*) > 1
"""

REMOVAL_CANDIDATES_SQL = """
SELECT product_id, product_code, name, active, source_file FROM catalog_products WHERE to_remove
"""

_CATALOG_SLOTS = f"slots AS ({_unpivot('catalog_products', 'product_id, product_code')})"
_CATALOG_LINES = f"""{_CATALOG_SLOTS},
lines AS (SELECT *, concat_ws('', product_code, unit, unitqty) AS sku, 'Size' AS attribute, size AS value FROM slots),
owned AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY product_code, product_id, slot) = 1 AS owner FROM lines),
alines AS (SELECT DISTINCT product_id FROM lines WHERE value IS NOT NULL AND value <> ''),
existing AS (SELECT DISTINCT product_id, size AS value FROM catalog_variants WHERE size IS NOT NULL)"""

UNPIVOT_SIZES_SQL = f"""
WITH {_CATALOG_SLOTS}
SELECT product_id, slot, size, unit, unitqty, cost, list FROM slots
"""

EXTEND_SIZE_DICTIONARY_SQL = f"""
WITH {_CATALOG_SLOTS}
SELECT DISTINCT 'Size' AS attribute, size AS value FROM slots
WHERE size IS NOT NULL AND size NOT IN (SELECT size FROM catalog_variants WHERE size IS NOT NULL)
"""

BUILD_VARIANT_LINES_SQL = f"""
WITH {_CATALOG_LINES}
SELECT product_id, product_code, slot, sku, attribute, value, list, cost, owner FROM owned
"""

UPSERT_ATTRIBUTE_LINES_SQL = f"""
WITH {_CATALOG_LINES}
SELECT product_id, 'Size' AS attribute, true AS active FROM alines
"""

LINK_LINE_VALUES_SQL = f"""
WITH {_CATALOG_LINES}
SELECT DISTINCT product_id, 'Size' AS attribute, value FROM (
  SELECT product_id, value FROM lines WHERE value IS NOT NULL AND product_id IN (SELECT product_id FROM alines)
  UNION ALL SELECT product_id, value FROM existing)
"""

EXTEND_OPTIONS_SQL = f"""
WITH {_CATALOG_LINES}
SELECT DISTINCT product_id, 'Size' AS attribute, value, CAST(0 AS DECIMAL(18,4)) AS price_extra, true AS active FROM (
  SELECT product_id, value FROM lines WHERE value IS NOT NULL AND product_id IN (SELECT product_id FROM alines)
  UNION ALL SELECT product_id, value FROM existing)
"""

_UPSERTED = f"""{_CATALOG_LINES},
ol AS (SELECT * FROM owned WHERE owner),
up AS (
  SELECT v.sku, v.variant_id, v.product_id,
         CASE WHEN ol.sku IS NOT NULL THEN ol.value ELSE v.size END AS size, v.unit, v.unitqty,
         CASE WHEN ol.sku IS NOT NULL THEN CAST(coalesce(ol.list, 0) AS DECIMAL(18,4)) ELSE v.base_list_price END AS base_list_price,
         CASE WHEN ol.sku IS NOT NULL THEN true ELSE v.active END AS active, v.to_remove,
         CASE WHEN ol.sku IS NOT NULL THEN p.source_file ELSE v.source_file END AS source_file
  FROM catalog_variants v LEFT JOIN ol ON ol.sku = v.sku LEFT JOIN catalog_products p ON p.product_id = ol.product_id
  WHERE v.sku IS NOT NULL
  UNION ALL
  SELECT ol.sku, NULL, ol.product_id, ol.value, ol.unit, ol.unitqty, CAST(coalesce(ol.list, 0) AS DECIMAL(18,4)),
         true, false, p.source_file
  FROM ol JOIN catalog_products p ON p.product_id = ol.product_id
  WHERE ol.sku NOT IN (SELECT sku FROM catalog_variants WHERE sku IS NOT NULL))"""

LINK_VARIANT_OPTIONS_SQL = f"""
WITH {_UPSERTED}
SELECT sku, product_id, 'Size' AS attribute, size AS value FROM up WHERE size IS NOT NULL
"""

COMBINATION_INDICES_SQL = f"""
WITH {_UPSERTED}
SELECT sku, md5(CAST(product_id AS VARCHAR) || '|Size|' || size) AS combination_indices FROM up WHERE size IS NOT NULL
"""

UPSERT_COSTS_SQL = f"""
WITH {_CATALOG_LINES}
SELECT CAST(1 AS BIGINT) AS company_id, sku, CAST(coalesce(cost, 0) AS DECIMAL(18,4)) AS cost FROM owned WHERE owner
"""

ROLLUP_LIST_PRICE_SQL = """
SELECT p.product_id, coalesce(m.mn, p.list_price) AS list_price FROM catalog_products p
LEFT JOIN (SELECT product_id, min(base_list_price) AS mn FROM catalog_variants WHERE active GROUP BY product_id) m USING (product_id)
"""

_EFFECTIVE = """eff AS (
  SELECT v.variant_id, CAST(CASE WHEN v.base_list_price <> 0 THEN v.base_list_price ELSE p.list_price END AS DECIMAL(18,4)) AS price
  FROM catalog_variants v LEFT JOIN catalog_products p USING (product_id))"""

EFFECTIVE_PRICE_SQL = f"WITH {_EFFECTIVE} SELECT variant_id, price FROM eff"

CONVERT_PRICE_UOM_SQL = f"""
WITH {_EFFECTIVE}
SELECT variant_id, price, CAST(price * 12 AS DECIMAL(18,4)) AS price_per_dozen, price AS price_per_kg FROM eff
"""

_COUNTS = """vid AS (SELECT name, max(partner_id) AS vendor_id FROM vendor_partners WHERE name IS NOT NULL GROUP BY name),
cnt AS (SELECT product_id, count(*) AS n_variants FROM catalog_variants GROUP BY product_id),
vc AS (SELECT p.product_id, cnt.n_variants, vid.vendor_id FROM catalog_products p JOIN vid ON vid.name = p.vendor_name
       JOIN cnt USING (product_id))"""

VARIANT_COUNTS_SQL = f"WITH {_COUNTS} SELECT product_id, n_variants, vendor_id FROM vc"

_OFFER_BASE = f"""{_COUNTS}, {_CATALOG_SLOTS},
lines AS (SELECT *, concat_ws('', product_code, unit, unitqty) AS sku FROM slots),
best AS (SELECT product_id, sku, arg_min(cost, slot) AS cost FROM lines GROUP BY product_id, sku),
m AS (SELECT v.variant_id, v.product_id, b.cost FROM catalog_variants v JOIN best b ON b.product_id = v.product_id AND b.sku = v.sku)"""

SINGLE_VARIANT_OFFERS_SQL = f"""
WITH {_OFFER_BASE}
SELECT vc.vendor_id AS partner_id, vc.product_id, CAST(NULL AS BIGINT) AS variant_id, p.default_code AS vendor_product_code,
       p.mfr_name, p.mfr_num, 'USD' AS currency, CAST(1 AS BIGINT) AS company_id, 1 AS sequence, 0 AS min_qty, 1 AS delay,
       CAST(coalesce(m.cost, 0) AS DECIMAL(18,4)) AS price
FROM vc JOIN m USING (product_id) JOIN catalog_products p USING (product_id) WHERE vc.n_variants = 1
"""

MULTI_VARIANT_OFFERS_SQL = f"""
WITH {_OFFER_BASE}
SELECT vc.vendor_id AS partner_id, vc.product_id, m.variant_id, p.default_code AS vendor_product_code,
       p.mfr_name, p.mfr_num, 'USD' AS currency, CAST(1 AS BIGINT) AS company_id, 1 AS sequence, 0 AS min_qty, 1 AS delay,
       CAST(coalesce(m.cost, 0) AS DECIMAL(18,4)) AS price
FROM vc JOIN m USING (product_id) JOIN catalog_products p USING (product_id) WHERE vc.n_variants > 1
"""

OFFER_LISTING_SQL = """
SELECT o.offer_id, o.partner_id, p.product_code, o.variant_id, o.price, v.to_remove
FROM supplier_offers o LEFT JOIN catalog_products p USING (product_id) LEFT JOIN catalog_variants v ON v.variant_id = o.variant_id
"""

PENDING_IMAGES_SQL = """
SELECT product_id, image_url, CAST((row_number() OVER (ORDER BY product_id) - 1) // 80 AS BIGINT) AS batch_no
FROM catalog_products WHERE image_updated AND NOT image_failed
"""

_FETCH = """(url IS NOT NULL AND trim(url, ' \t\n\r') <> '' AND NOT suffix(url, '7'))"""

# Fetch results without the error text, which is whatever the fetcher reports.
FETCH_IMAGES_SQL = f"""
SELECT DISTINCT image_url AS url, {_FETCH.replace('url', 'image_url')} AS ok,
       CASE WHEN {_FETCH.replace('url', 'image_url')} THEN encode(image_url) END AS content
FROM catalog_products WHERE image_updated AND NOT image_failed AND image_url IS NOT NULL
"""

DOWNLOAD_IMAGES_SQL = f"""
SELECT product_id, image_url, coalesce({_FETCH.replace('url', 'image_url')}, false) AS ok,
       CASE WHEN coalesce({_FETCH.replace('url', 'image_url')}, false) THEN false ELSE image_updated END AS image_updated,
       NOT coalesce({_FETCH.replace('url', 'image_url')}, false) AS image_failed
FROM catalog_products WHERE image_updated AND NOT image_failed
"""

DOWNLOAD_SELECTED_IMAGES_SQL = f"""
SELECT product_id, image_url, coalesce({_FETCH.replace('url', 'image_url')}, false) AS ok,
       CASE WHEN coalesce({_FETCH.replace('url', 'image_url')}, false) THEN false ELSE image_updated END AS image_updated,
       NOT coalesce({_FETCH.replace('url', 'image_url')}, false) AS image_failed
FROM catalog_products WHERE company_id = 2
"""

IMPORT_BACKLOG_SQL = """
SELECT q.n AS queued_files, p.n AS pending_images, q.n + p.n > 0 AS backlog
FROM (SELECT count(*) AS n FROM feed_files) q,
     (SELECT count(*) AS n FROM catalog_products WHERE image_updated AND NOT image_failed) p
"""

_CLOSURE = """walk(category_id, descendant_id, depth, path) AS (
  SELECT category_id, category_id, 0, [category_id] FROM shop_categories
  UNION ALL
  SELECT w.category_id, c.category_id, w.depth + 1, list_append(w.path, c.category_id)
  FROM walk w JOIN shop_categories c ON c.parent_id = w.descendant_id WHERE NOT list_contains(w.path, c.category_id)),
closure AS (SELECT category_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL)"""

CATEGORY_DESCENDANTS_SQL = f"WITH RECURSIVE {_CLOSURE} SELECT category_id, descendant_id, depth FROM closure"

FILTER_CATEGORY_SQL = f"""
WITH RECURSIVE {_CLOSURE},
pc AS (SELECT product_id, unnest(category_ids) AS category_id FROM catalog_products)
SELECT DISTINCT pc.product_id FROM pc JOIN closure c ON c.descendant_id = pc.category_id WHERE c.category_id = 3
"""

FILTER_FACETS_SQL = """
SELECT DISTINCT product_id FROM catalog_products
WHERE product_id IN (SELECT product_id FROM catalog_variants WHERE size IN ('Box', 'Case'))
"""

SEARCH_TEXT_SQL = """
SELECT product_id FROM catalog_products
WHERE lower(name) LIKE '%pipette tip%' OR lower(description) LIKE '%pipette tip%' OR lower(description_sale) LIKE '%pipette tip%'
"""

VISIBLE_OPTIONS_SQL = f"""
WITH {_CATALOG_LINES},
opts AS (SELECT DISTINCT product_id, value FROM (
  SELECT product_id, value FROM lines WHERE value IS NOT NULL AND product_id IN (SELECT product_id FROM alines)
  UNION ALL SELECT product_id, value FROM existing))
SELECT o.product_id, o.value, CAST(0 AS DECIMAL(18,4)) AS price_extra, CAST(NULL AS VARCHAR) AS extra_sign,
       CAST(NULL AS DECIMAL(18,4)) AS extra_abs
FROM opts o WHERE EXISTS (SELECT 1 FROM catalog_variants v WHERE v.active AND v.product_id = o.product_id AND v.size = o.value)
"""

PRODUCT_DETAILS_SQL = """
SELECT product_id, nullif(mfr_name, '') AS mfr_name, nullif(mfr_num, '') AS mfr_num,
       nullif(vendor_name, '') AS vendor_name, nullif(product_code, '') AS product_code
FROM catalog_products
"""

_CAN_BUY = """cb AS (
  SELECT v.visitor_id,
         NOT coalesce(c.hide_cart, false)
         OR len(list_intersect(coalesce(v.groups, []), ['portal', 'internal', 'technical'])) > 0 AS can_buy
  FROM shop_visitors v LEFT JOIN companies c USING (company_id))"""

CART_ELIGIBILITY_SQL = f"WITH {_CAN_BUY} SELECT visitor_id, can_buy FROM cb"

PRICED_SELECTION_SQL = f"""
WITH {_CAN_BUY}, {_EFFECTIVE}
SELECT w.wish_id, w.kind, w.variant_id, p.name, p.description_sale, eff.price, CAST(NULL AS DECIMAL(18,4)) AS list_price,
       cb.can_buy
FROM wishlist_rows w LEFT JOIN catalog_variants v ON v.variant_id = w.variant_id
LEFT JOIN catalog_products p ON p.product_id = v.product_id
LEFT JOIN eff ON eff.variant_id = w.variant_id
LEFT JOIN cb ON cb.visitor_id = w.visitor_id
WHERE w.active
"""

SHOP_SEARCH_COUNTS_SQL = f"""
WITH RECURSIVE {_CLOSURE},
base AS (SELECT * FROM catalog_products WHERE active AND sale_ok AND is_published),
pc AS (SELECT DISTINCT product_id, unnest(category_ids) AS category_id FROM base),
pv AS (SELECT DISTINCT product_id, 'Size' AS attribute, size AS value FROM catalog_variants WHERE size IS NOT NULL),
s AS (SELECT search_id, CASE WHEN search_text <> '' THEN search_text END AS text, in_description, category_id,
             CASE WHEN len(facets) > 0 THEN facets END AS facets FROM shop_searches),
fx AS (SELECT search_id, unnest(facets) AS f, unnest(range(len(facets))) AS pos FROM s WHERE facets IS NOT NULL),
fr AS (SELECT search_id, pos, f.attribute AS attribute, f.value AS value,
              CASE WHEN pos = 0 OR f.attribute IS DISTINCT FROM lag(f.attribute) OVER (PARTITION BY search_id ORDER BY pos)
                   THEN 1 ELSE 0 END AS nr FROM fx),
runs AS (SELECT search_id, attribute, value, sum(nr) OVER (PARTITION BY search_id ORDER BY pos) AS run FROM fr),
nruns AS (SELECT search_id, count(DISTINCT run) AS n FROM runs GROUP BY search_id),
pairs AS (
  SELECT s.search_id, b.product_id FROM s CROSS JOIN base b
  WHERE (s.text IS NULL OR lower(b.name) LIKE '%' || lower(s.text) || '%'
         OR (s.in_description AND (lower(b.description) LIKE '%' || lower(s.text) || '%'
                                   OR lower(b.description_sale) LIKE '%' || lower(s.text) || '%')))
    AND (s.category_id IS NULL OR b.product_id IN (
          SELECT pc.product_id FROM pc JOIN closure c ON c.descendant_id = pc.category_id WHERE c.category_id = s.category_id))
    AND (s.facets IS NULL OR (SELECT count(DISTINCT r.run) FROM runs r JOIN pv ON pv.attribute = r.attribute AND pv.value = r.value
                              WHERE r.search_id = s.search_id AND pv.product_id = b.product_id)
                             = (SELECT n FROM nruns WHERE nruns.search_id = s.search_id)))
SELECT s.search_id, count(p.product_id) AS n_products FROM s LEFT JOIN pairs p USING (search_id) GROUP BY s.search_id
"""

_SEEN = f"""
touched_p AS (
  SELECT u.product_id, u.product_code, {', '.join(f'u.{f}' for f in VALUE_FIELDS)} FROM upd u JOIN ch USING (product_id) WHERE ch.changed
  UNION ALL
  SELECT CAST(NULL AS BIGINT), product_code, {', '.join(VALUE_FIELDS)} FROM latest WHERE NOT matched),
tslots AS ({_unpivot('touched_p', 'product_id, product_code')}),
tlines AS (SELECT *, concat_ws('', product_code, unit, unitqty) AS sku FROM tslots),
towners AS (SELECT * FROM tlines QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_code, slot) = 1),
unch AS (SELECT u.* FROM upd u JOIN ch USING (product_id) WHERE NOT ch.changed),
uslots AS ({_unpivot('unch', 'product_id, product_code')}),
ulines AS (SELECT DISTINCT product_id, concat_ws('', product_code, unit, unitqty) AS sku FROM uslots),
restamped AS (SELECT v.variant_id, v.product_id, v.sku, unch.source_file FROM catalog_variants v
              JOIN ulines l ON l.product_id = v.product_id AND l.sku = v.sku JOIN unch ON unch.product_id = v.product_id
              WHERE v.active),
seen_v AS (SELECT variant_id FROM catalog_variants WHERE sku IN (SELECT sku FROM towners)
           UNION SELECT variant_id FROM restamped)
"""

STAMP_SEEN_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES}, {_SEEN}
SELECT variant_id, product_id, sku, source_file FROM restamped
"""

# Company 1 sweeps under the archive policy.
SWEEP_STALE_SQL = f"""
WITH {FEED_CTES}, {_UPDATED}, {_CHANGES}, {_SEEN}
SELECT 'product' AS kind, p.product_id AS id, m.product_id IS NOT NULL AS active, m.product_id IS NULL AS to_remove
FROM catalog_products p LEFT JOIN (SELECT product_id FROM latest WHERE matched) m USING (product_id)
UNION ALL
SELECT 'variant', v.variant_id, s.variant_id IS NOT NULL, s.variant_id IS NULL
FROM catalog_variants v LEFT JOIN seen_v s USING (variant_id)
"""
