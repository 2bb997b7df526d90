"""Readers and writers for raw files, Parquet tables, scratch storage and the serving database."""
