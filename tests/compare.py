"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["feed_rows", "feed_files", "catalog_products", "catalog_variants", "vendor_partners", "supplier_offers",
          "companies", "shop_categories", "shop_visitors", "wishlist_rows", "image_requests", "shop_searches"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """(equal, report) for the Spark rows and the SQL rows as multisets, columns by name."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(folder, sql)
    cols = [c for c in scols if c not in ignore]
    if sorted(cols) != sorted(c for c in dcols if c not in ignore) or not cols:
        return False, f"columns differ: spark {scols} sql {dcols}"
    si = [scols.index(c) for c in cols]
    di = [dcols.index(c) for c in cols]
    a = Counter(tuple(_norm(r[i]) for i in si) for r in srows)
    b = Counter(tuple(_norm(r[i]) for i in di) for r in drows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; {cols}\n only spark: {only_s}\n"
                   f" only sql: {only_d}")
