"""Readers and writers for Parquet tables, CSV files, dataset splits, published tables and scratch storage."""
