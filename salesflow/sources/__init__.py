"""Readers for databases, web services, CSV folders and Parquet extracts."""
