"""Readers and writers for CSV folders and archives, Parquet tables and published namespaces."""
