"""Register warehouse tables in the catalog for SQL access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators.conform import as_struct_type, empty_frame, quoted
from salesflow.operators.rows import union_batches
from salesflow.plans.fact import FACT_COLUMNS
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.parquet import CURRENT, SNAPSHOT, publish_folder
from salesflow.storage import exists


def publish_tables(
    warehouse: Warehouse, database: str, include_checks: bool = True
) -> list[str]:
    """Publish ``orders``, ``product``, ``feedback`` and ``order_fact`` in ``database``, and return their names.

    They always reflect the current data, so there is no need to republish after loads or rebuilds.
    ``include_checks`` exposes the validation columns that the loads add to orders and products.
    """
    spark = warehouse.spark
    fact_path = f"{warehouse.fact_path}/{SNAPSHOT}={CURRENT}"
    if not spark.catalog.databaseExists(database):
        location = (
            warehouse.path(f"databases/{database}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'"
        )
    staging_tables = {
        "orders": (warehouse.orders, schemas.ORDER_HISTORY),
        "product": (warehouse.products, schemas.PRODUCT_HISTORY),
        "feedback": (warehouse.feedback, schemas.STAGED_FEEDBACK),
    }
    for name, (table, base_schema) in staging_tables.items():
        table.publish(
            f"{database}.{name}",
            None if include_checks else as_struct_type(base_schema).names,
        )
    if not exists(spark, fact_path):
        empty_frame(spark, schemas.ORDER_FACT).write.parquet(fact_path)
    publish_folder(spark, f"{database}.order_fact", fact_path, FACT_COLUMNS)
    return [*staging_tables, "order_fact"]


def describe_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Query the tables through SQL and return each column's position, data type, row count and null count."""

    def describe_table(table_name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {quoted(database)}.{quoted(table_name)}")
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(quoted(column))).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_batches(map(describe_table, table_names))
