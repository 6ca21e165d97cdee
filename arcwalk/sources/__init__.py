"""Readers and writers for edge files, result files and Parquet tables."""
