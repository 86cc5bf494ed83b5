"""Text corpus operators: cleaning, scoring, de-duplicating, tokenising and packing documents.

Each operator takes and returns DataFrames. `skuforge.llm.jobs` applies them to a folder of tables.
"""
