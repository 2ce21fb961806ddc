"""Exact global ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.storage import materialize


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` ordered by ``order_by``, and ``grand_total``.

    Both are computed per group of ``keys``, which may be empty. Rows are range-partitioned and summed
    in parallel, and only one subtotal per partition goes through a shared window. Range boundaries are
    sampled, so the partitioned data is materialized before it is read twice. The order of tied rows is
    nondeterministic. The source partition id is part of the range key, so even a very large tie is distributed.
    """
    partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight, "_all": F.lit(0)}
        )
    )
    group_window = Window.partitionBy("_all", *keys)
    offsets = (
        partitioned.groupBy("_all", *keys, "_range")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_subtotal").over(group_window.orderBy("_range"))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (F.col("_offset") + F.sum("_weight").over(running_window)).alias(
        "running_total"
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, total, "grand_total"
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_name: str
) -> DataFrame:
    """Assign 1-based row numbers by ``order_by`` within groups of any size. Tied rows get consecutive numbers."""
    return (
        running_total(df, keys, order_by, F.lit(1))
        .withColumnRenamed("running_total", rank_name)
        .drop("grand_total")
    )


def quantile_scores(
    df: DataFrame, measures: dict[str, Column], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to ``grades`` for each of ``measures``, which must share a numeric type.

    A row's score is ``1 + floor(grades * s / n)``, where ``s`` of the ``n`` rows have a strictly
    smaller value, so equal values get the same score. This equals one plus the number of exact
    quantile boundaries below the value, so only those boundaries are collected and applied to the rows.
    """
    measure_values = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), value.alias("value"))
            for name, value in measures.items()
        ]
    )
    value_counts = (
        df.select(F.inline(measure_values)).groupBy("measure", "value").count()
    )
    cumulative_count = F.col("running_total")
    threshold = F.col("step") * F.col("grand_total")
    bounds = (
        running_total(value_counts, ["measure"], [F.asc("value")], F.col("count"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(grades - 1))))
        .filter(
            ((cumulative_count - F.col("count")) * grades < threshold)
            & (threshold <= cumulative_count * grades)
        )
        .select("measure", "value")
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (value > bound.value).cast("int")
                    for bound in bounds
                    if bound.measure == name
                ),
                F.lit(1),
            )
            for name, value in measures.items()
        }
    )
