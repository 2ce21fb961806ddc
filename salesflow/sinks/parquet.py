"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.operators.conform import empty_frame, quoted
from salesflow.storage import find_any_file, exists, resolve_hadoop_path

# Full-refresh tables store all their rows in this single partition.
SNAPSHOT, CURRENT = "snapshot", "current"


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Spark stages the new files and swaps the folders only after every task has succeeded, so a failed
    job changes nothing and ``df`` can safely read from the partitions it overwrites.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Overwrite one partition with ``df``, even if ``df`` is empty, and return the written rows."""
    spark = df.sparkSession
    folder = f"{path}/{column}={value}"
    with clearing_unwritten(spark, df.schema, [folder]):
        replace_partitions(df.withColumn(column, F.lit(value)), path, column)
    return read_or_empty(spark, df.schema, folder)


@contextmanager
def clearing_unwritten(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> Iterator[None]:
    """Truncate any partition ``folders`` that the wrapped write skipped because it had no rows for them."""
    previous_files = {folder: find_any_file(spark, folder) for folder in folders}
    yield
    for folder, file in previous_files.items():
        if file and exists(spark, file):
            empty_frame(spark, schema).write.mode("overwrite").parquet(folder)


def publish_folder(
    spark: SparkSession, view_name: str, folder: str, columns: Iterable[str]
) -> None:
    """Create or replace a view over a Parquet folder. Unlike a table, it refreshes its file listing on every query."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    quoted_view = ".".join(map(quoted, view_name.split(".")))
    quoted_path = quoted(file_system.makeQualified(hadoop_path).toString())
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_view} AS SELECT {', '.join(map(quoted, columns))} FROM parquet.{quoted_path}"
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written rows.

    A static overwrite would clear the folder first. Overwriting a single partition preserves the previous
    table if the build fails, and leaves everything else in the folder untouched.
    """
    return replace_partition(df, path, SNAPSHOT, CURRENT)


def read_snapshot(
    spark: SparkSession, schema: StructType | str, path: str
) -> DataFrame:
    """Read a table written by `replace_table`, or return an empty DataFrame if it does not exist."""
    return read_or_empty(spark, schema, f"{path}/{SNAPSHOT}={CURRENT}")


def read_or_empty(
    spark: SparkSession, schema: StructType | str, path: str, partition: str = ""
) -> DataFrame:
    """Read a table or one of its partitions, or return an empty DataFrame if the folder does not exist."""
    folder = f"{path}/{partition}"
    if not exists(spark, folder):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(folder)
