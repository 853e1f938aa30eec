"""Readers and writers for Parquet books, CSV deliveries and stored tables."""
