"""Readers and writers: vendor uploads (CSV, XLSX), feed parts, and the catalog store."""
