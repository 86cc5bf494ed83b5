"""Catalog field definitions shared by the readers, the cleaning steps and the merge."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

SLOTS = (1, 2, 3)

# Feed fields in their natural order, each with the spreadsheet header label that vendors use.
FIELD_LABELS: list[tuple[str, str]] = [
    ("product_code", "CATNO"),
    ("name", "SHORT DESCRIPTION"),
    ("description", "LONG DESCRIPTION"),
    ("categ_one", "CATEGORY1"),
    ("categ_two", "CATEGORY2"),
    ("unspsc", "UNSPSC"),
    ("image_url", "IMAGE"),
    ("product_url", "PRODUCT URL"),
    ("weblink", "ADDITIONAL WEBLINK"),
    ("weblink_title", "ADDITIONAL WEBLINK_TITLE"),
    ("upc_code", "UPC"),
    ("upn_code", "UPN"),
    ("mfr_num", "MFRNO"),
    ("mfr_name", "MFRNAME"),
    ("vendor_name", "Vendor Name"),
    ("size_1", "SIZE_1"),
    ("unit_1", "UNIT_1"),
    ("unitqty_1", "UNITQTY_1"),
    ("cost_1", "COST1"),
    ("list_1", "LIST1"),
    ("size_2", "SIZE_2"),
    ("unit_2", "UNIT_2"),
    ("unitqty_2", "UNITQTY_2"),
    ("cost_2", "COST2"),
    ("list_2", "LIST2"),
    ("size_3", "SIZE_3"),
    ("unit_3", "UNIT_3"),
    ("unitqty_3", "UNITQTY_3"),
    ("cost_3", "COST3"),
    ("list_3", "LIST3"),
]

FEED_FIELDS: list[str] = [f for f, _ in FIELD_LABELS]
PRICE_FIELDS: list[str] = [f"{k}_{n}" for n in SLOTS for k in ("cost", "list")]
TEXT_FIELDS: list[str] = [f for f in FEED_FIELDS if f not in PRICE_FIELDS]
# Fields other than the match key; the merge overwrites these.
VALUE_FIELDS: list[str] = [f for f in FEED_FIELDS if f != "product_code"]

SIZE_ATTRIBUTE = "Size"
DROP_SHIP_ROUTE = "drop_ship"
# Groups whose members may buy even where a company hides the cart from anonymous visitors.
BUYER_GROUPS = ("portal", "internal", "technical")
STALE_POLICIES = ("archive", "flag", "none")
XLSX_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
CSV_MIME = "text/csv"


def feed_field_type(field: str) -> T.DataType:
    return MONEY if field in PRICE_FIELDS else T.StringType()


def typed_feed_schema() -> T.StructType:
    """Schema of cleaned feed fields: text as string, prices as decimal(18,4)."""
    return T.StructType([T.StructField(f, feed_field_type(f), True) for f in FEED_FIELDS])
