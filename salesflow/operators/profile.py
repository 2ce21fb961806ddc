"""Exact column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``row_count``, ``null_count``, ``distinct_count`` and ``top_count``.

    ``top_count`` is the number of rows with the most frequent non-null value, a direct measure of skew.
    A single scan counts the values of all columns in their native types, using one grouping set per column,
    and counts are partially aggregated before the shuffle.
    """
    aliases = [f"c{i}" for i in range(len(df.columns))]
    column_name = F.coalesce(
        *[
            F.when(F.grouping(alias) == 0, name)
            for alias, name in zip(aliases, df.columns)
        ]
    )
    has_value = F.coalesce(
        *[F.when(F.isnotnull(alias), True) for alias in aliases], F.lit(False)
    )
    value_counts = (
        df.toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(
            column_name.alias("column_name"),
            has_value.alias("has_value"),
            F.count("*").alias("rows"),
        )
        .drop(*aliases)
    )
    # An empty table produces no groups, so add zero counts to guarantee one row per column.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"),
        F.lit(False).alias("has_value"),
        F.lit(0).alias("rows"),
    )
    non_null_count = F.when(F.col("has_value"), F.col("rows")).otherwise(0)
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - non_null_count).alias("null_count"),
            F.count_if("has_value").alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
        )
    )
