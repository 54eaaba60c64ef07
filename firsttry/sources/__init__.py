"""Readers and writers for Parquet tables, TSV files, raw text lines and keyed upsert tables."""
