"""Row-level filters, flags and partition columns. None of these transformations causes a shuffle."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesflow.functions.dates import parse_timestamp, strip_timezone, time_partition


def require_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. The filter is pushed down to the source scan."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def is_text(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` is a string column."""
    return isinstance(df.schema[column].dataType, StringType)


def wall_clock_time(df: DataFrame, column: str) -> Column:
    """Return ``column`` as a timestamp without time zone, parsing it only if it is a string."""
    return (
        parse_timestamp(F.col(column))
        if is_text(df, column)
        else strip_timezone(F.col(column))
    )


def drop_invalid_dates(df: DataFrame, column: str) -> DataFrame:
    """Convert ``column`` to a timestamp without time zone and drop rows where it is null or invalid.

    Strings are parsed once regardless of downstream filters. Filters on a typed column are still pushed down.
    """
    timestamp = wall_clock_time(df, column)
    parsed = (
        with_column_once(df, column, timestamp)
        if is_text(df, column)
        else df.withColumn(column, timestamp)
    )
    return require_keys(parsed, [column])


def add_constant_flag(df: DataFrame, name: str, value: bool = True) -> DataFrame:
    """Add a constant flag column for a disabled check, keeping the table's schema stable."""
    return df.withColumn(name, F.lit(value))


def keep_valid(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``flags`` are all true."""
    return df.filter(reduce(and_, map(F.col, flags)))


def stamp_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Set ``part_dt`` to the load date."""
    return df.withColumn("part_dt", F.lit(load_date))


def stamp_event_date(df: DataFrame, column: str) -> DataFrame:
    """Set ``part_dt`` to the date of the event time in ``column``."""
    return df.withColumn("part_dt", time_partition(F.col(column), "day"))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter on the column.
    It cannot push filters through a generator, so exploding a single-element array prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
