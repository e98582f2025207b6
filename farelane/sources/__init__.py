"""Readers that load Parquet tables, CSV files and JSON documents as typed rows."""
