"""Small catalogs and feeds for import tests, with the real tables' schemas. The products,
vendors and feed rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skuforge.plans.catalog import Catalog, read_table
from skuforge.schema import FEED_FIELDS

T0 = dt.datetime(2026, 1, 1)


def _value(field, v):
    from pyspark.sql.types import DecimalType
    if isinstance(field.dataType, DecimalType) and isinstance(v, (int, float)):
        return Decimal(str(v))
    return v


def _rows(schema, dicts, defaults):
    out = []
    for d in dicts:
        row = dict(defaults)
        row.update(d)
        out.append(tuple(_value(f, row.get(f.name)) for f in schema.fields))
    return out


def product(pid, code, **kw):
    d = {"product_id": pid, "product_code": code, "name": f"Item {code}", "list_price": Decimal(0), "routes": [],
         "category_ids": [], "company_id": 1, "active": True, "is_published": True, "sale_ok": True,
         "purchase_ok": True, "to_remove": False, "image_updated": False, "image_failed": False,
         "created_at": T0, "updated_at": T0, "image_url": ""}
    d.update(kw)
    return d


def variant(vid, pid, sku, size, unit, qty, price, **kw):
    d = {"variant_id": vid, "product_id": pid, "sku": sku, "size": size, "unit": unit, "unitqty": qty,
         "base_list_price": Decimal(price), "lst_price": Decimal(price), "active": True, "to_remove": False}
    d.update(kw)
    return d


def catalog(spark, folder, products, variants=(), vendors=(), offers=(), policy="archive"):
    schemas = {n: read_table(spark, folder, n).schema for n in
               ("catalog_products", "catalog_variants", "vendor_partners", "supplier_offers", "companies")}
    companies = [{"company_id": 1, "name": "Test Co", "stale_policy": policy, "hide_cart": None, "currency": "USD"},
                 {"company_id": 2, "name": "Other Co", "stale_policy": "flag", "hide_cart": True, "currency": "USD"}]

    def df(name, dicts):
        return spark.createDataFrame(_rows(schemas[name], dicts, {}), schemas[name])

    return Catalog(products=df("catalog_products", products), variants=df("catalog_variants", variants),
                   vendors=df("vendor_partners", vendors), offers=df("supplier_offers", offers),
                   companies=df("companies", companies))


def feed(spark, folder, rows):
    """Feed rows from dicts with source_file, row_no and cells; absent fields are null."""
    schema = read_table(spark, folder, "feed_rows").schema
    full = []
    for r in rows:
        d = {"received_at": T0}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(_rows(schema, full, {}), schema)


def cells(code, name="", **kw):
    """A feed row's cells with every column present (blank unless given)."""
    d = {f: "" for f in FEED_FIELDS}
    d.update(product_code=code, name=name, **kw)
    return d
