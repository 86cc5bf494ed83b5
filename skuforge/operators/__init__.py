"""Catalog operators: functions from DataFrames to DataFrames, grouped by stage of the import."""
