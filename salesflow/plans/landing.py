"""Land raw source data in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.functions.dates import to_utc_ntz
from salesflow.operators.conform import as_struct_type, conform_schema, warehouse_schema
from salesflow.plans.feedback import FEEDBACK_SERIES
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.parquet import replace_table
from salesflow.sinks.partitioned import PartitionedTable
from salesflow.sources.csv_files import read_records
from salesflow.sources.extract import TABLES, table_path


def land_raw_table(
    source: DataFrame, warehouse: Warehouse, name: str, load_date: date
) -> PartitionedTable:
    """Write a full snapshot of ``source`` to the load date's partition of ``raw/<name>`` and return that table.

    Columns are cast to warehouse types, but nothing is filtered or cleaned.
    """
    table = warehouse.table(f"raw/{name}", warehouse_schema(source.schema))
    table.replace_day(source, load_date)
    return table


def mirror_source_table(source: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Overwrite the warehouse's copy of the source table ``name``. Audits read this copy instead of the source."""
    schema = as_struct_type(TABLES[name])
    extra_fields = [
        field
        for field in warehouse_schema(source.schema)
        if field.name not in schema.names
    ]
    replace_table(
        conform_schema(source, StructType([*schema, *extra_fields])),
        table_path(warehouse.root, name),
    )


def archive_feedback(folder: str, warehouse: Warehouse) -> None:
    """Archive the daily feedback files as a file listing and a table of unparsed records."""
    spark = warehouse.spark
    files = FEEDBACK_SERIES.present(spark, folder)
    records = read_records(spark, files).select(
        "row_seq", "filename", "record_text", "header_line"
    )
    archived_records = replace_table(
        records, table_path(warehouse.root, "feedback_records")
    )
    listing = spark.read.load([file.path for file in files], "binaryFile").select(
        F.col("_metadata.file_name").alias("filename"),
        to_utc_ntz(F.col("modificationTime")).alias("arrived_at"),
    )
    headers = archived_records.select("filename", "header_line").distinct()
    mirror_source_table(
        listing.join(headers, "filename", "left").fillna({"header_line": ""}),
        warehouse,
        "feedback_files",
    )
