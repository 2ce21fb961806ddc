"""A sales data warehouse on Spark: loads, fact tables, audits, reports, streams and models."""
