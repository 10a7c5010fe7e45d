"""Readers and writers: raw CSV exports, CSV datasets and Parquet tables."""
