"""Readers and writers for input tables, CSV files, published tables and incrementally loaded tables."""
