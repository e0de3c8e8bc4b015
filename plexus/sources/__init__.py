"""Readers: raw tables with explicit schemas, in Parquet or in their text layouts."""

from plexus.sources.tables import read_table, table_path, SCHEMAS

__all__ = ["read_table", "table_path", "SCHEMAS"]
