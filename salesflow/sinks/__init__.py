"""Table sinks. Each table is a folder of Parquet files and assumes a single writer at a time."""
