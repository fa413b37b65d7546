"""Readers and writers for input tables, published tables, semicolon-delimited CSV, ZIP archives and API responses."""
