"""Readers and writers for Parquet tables, CSV files, stored results and models."""
