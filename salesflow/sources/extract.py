"""Readers for extracts: folders with a Parquet copy of each source and staging table, named ``<table>.parquet``.

A table may be a single file or a partitioned folder. The warehouse uses the same naming convention, so these
readers also work on warehouse tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas
from salesflow.operators.conform import as_struct_type, with_declared_types

# Default load date for queries over an extract.
DEFAULT_LOAD_DATE = date(2025, 2, 17)

TABLES = {
    "src_orders": schemas.ORDERS,
    "src_order_items": schemas.ORDER_ITEMS,
    "src_customers": schemas.CUSTOMERS,
    "src_payments": schemas.PAYMENTS,
    "product_responses": schemas.RESPONSES,
    "feedback_files": schemas.FEEDBACK_FILES,
    "feedback_records": schemas.FEEDBACK_RECORDS,
    "stg_orders": schemas.ORDER_HISTORY,
    "stg_product": schemas.PRODUCT_HISTORY,
    "stg_feedback": schemas.STAGED_FEEDBACK,
    "load_state": schemas.LOAD_STATE,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` within an extract."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema. Fails fast if the table does not exist."""
    schema = as_struct_type(TABLES[name])
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table_all_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table including columns outside its declared schema, for copy and staging jobs."""
    df = spark.read.option("recursiveFileLookup", True).parquet(
        table_path(folder, name)
    )
    return with_declared_types(df, TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]
