"""Readers and writers for Parquet and CSV tables, warehouses and upsert tables."""
