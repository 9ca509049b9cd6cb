"""Readers and writers for Parquet tables, call files, the roster, databases, reports and stored tables."""
