"""Readers and writers for feed files, staging tables, versioned Parquet tables and databases."""
