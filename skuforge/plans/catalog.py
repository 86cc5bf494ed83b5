"""The catalog as a named set of DataFrames, loaded from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skuforge.session import read_if_present

CATALOG_TABLES = ("catalog_products", "catalog_variants", "vendor_partners", "supplier_offers")

#: Catalog fields whose tables only folders written by an import hold.
RUN_TABLES = {"costs": "variant_costs", "attribute_lines": "attribute_lines", "line_values": "line_values", "options": "options"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Catalog:
    products: DataFrame
    variants: DataFrame
    vendors: DataFrame
    offers: DataFrame
    companies: DataFrame
    costs: DataFrame | None = None
    attribute_lines: DataFrame | None = None
    line_values: DataFrame | None = None
    options: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, companies_folder: str | None = None) -> "Catalog":
        return cls(
            products=read_table(spark, folder, "catalog_products"),
            variants=read_table(spark, folder, "catalog_variants"),
            vendors=read_table(spark, folder, "vendor_partners"),
            offers=read_table(spark, folder, "supplier_offers"),
            companies=read_table(spark, companies_folder or folder, "companies"),
            **{field: read_if_present(spark, f"{folder.rstrip('/')}/{name}.parquet") for field, name in RUN_TABLES.items()},
        )


def company_settings(companies: DataFrame, company_id: int) -> dict:
    """One company's settings (a single small row): stale_policy, currency, hide_cart."""
    row = companies.filter(companies.company_id == company_id).select("stale_policy", "currency", "hide_cart").first()
    if row is None:
        raise ValueError(f"unknown company {company_id}")
    return row.asDict()
