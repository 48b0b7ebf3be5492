"""Readers and writers for raw CSV, Parquet tables, streams, exports and the catalog."""
