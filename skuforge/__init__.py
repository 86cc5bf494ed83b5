"""skuforge: a PySpark engine for vendor price-list feeds and the product catalog they update.

Vendor feeds (CSV or XLSX uploads, or feed rows already landed as a table) are mapped to catalog
fields, cleaned, merged into the catalog with change detection, expanded into SKUs, priced, and
turned into vendor offers; products that a complete run no longer lists are flagged or archived.
Storefront queries (text, category and facet search, visible options, cart rules) run over the
same tables. Every operator is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
