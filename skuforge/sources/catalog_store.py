"""Persisting the catalog between runs: each run writes to a new location, never over its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuforge.plans.catalog import RUN_TABLES, Catalog


def write_catalog(catalog: Catalog, out: str) -> None:
    """Write the catalog tables as `<out>/<table>.parquet`; fails if the location exists."""
    tables = {"catalog_products": catalog.products, "catalog_variants": catalog.variants,
              "vendor_partners": catalog.vendors, "supplier_offers": catalog.offers, "companies": catalog.companies}
    tables |= {name: getattr(catalog, field) for field, name in RUN_TABLES.items() if getattr(catalog, field) is not None}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    """The catalog a previous run wrote, as the next run's input."""
    return Catalog.load(spark, location)


def tables_equal(a: DataFrame, b: DataFrame) -> bool:
    """Same schema and the same multiset of rows (a distributed exceptAll both ways)."""
    return a.schema == b.schema and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
