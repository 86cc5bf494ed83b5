"""Compositions of operators: the catalog tables, the import run and the named jobs."""
