"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.conform import quoted

AS_OF_BLOCK_DAYS = 8


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That fails in the most common case, where ``right`` has just
    been grouped by the join key. Joining on a synthetic key derived from ``keys`` prevents partitioning
    reuse both upstream and downstream, at the cost of one extra shuffle of the aggregated side. Spark
    still broadcasts a side whose runtime size is below the broadcast threshold.

    ``how`` must be an inner join or any type of left join. For left joins, the hot keys must be on the
    left side. ``condition`` is an additional join predicate on the non-key columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split")
    key_types = [left.schema[key].dataType.simpleString() for key in keys]
    if key_types != [right.schema[key].dataType.simpleString() for key in keys]:
        raise TypeError(
            f"the join keys {', '.join(keys)} have different types on each side"
        )
    if key_types == ["bigint"]:
        # Bitwise NOT is one-to-one, so the join keeps a single integer key, which Spark sorts and looks up fastest.
        synthetic_key, join_keys = F.bitwise_not(keys[0]), ["_tag"]
    else:
        synthetic_key, join_keys = F.xxhash64(*keys), [*keys, "_tag"]
    right_aliases = {name: f"_right_{name}" for name in (*keys, "_tag")}
    keys_match = F.expr(
        " AND ".join(
            f"{quoted(name)} = {quoted(right_aliases[name])}" for name in join_keys
        )
    )
    keyed_right = right.withColumn("_tag", synthetic_key).withColumnsRenamed(
        right_aliases
    )
    return (
        left.withColumn("_tag", synthetic_key)
        .join(
            keyed_right,
            keys_match if condition is None else keys_match & condition,
            how,
        )
        .drop("_tag", *right_aliases.values())
    )


def flag_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` to ``left`` marking rows whose keys exist in ``right``. Null keys never match."""
    right_keys = right.select(*keys).distinct().withColumn("_matched", F.lit(True))
    return (
        skew_join(left, right_keys, keys, "left")
        .withColumn(flag_column, F.isnotnull("_matched"))
        .drop("_matched")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date: Column,
    valid_from: str,
) -> DataFrame:
    """Join each event to the version of its ``key`` effective on ``event_date``, with nulls if there is none.

    ``versions`` must have at most one row per key and ``valid_from`` date, and each version is valid until
    the next. Versions are exploded into the short date buckets they overlap and each event joins only its
    own bucket, so the work per event does not grow with the length of the history.
    """
    value_columns = [name for name in versions.columns if name != key]
    max_date = versions.agg(F.max(valid_from)).scalar()
    valid_to = F.date_sub(
        F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from)), 1
    )
    version_ranges = versions.withColumn("_last_day", valid_to).select(
        key,
        F.struct(
            valid_from, *[name for name in value_columns if name != valid_from]
        ).alias("_version"),
        F.sequence(
            _date_bucket(F.col(valid_from)),
            _date_bucket(F.coalesce("_last_day", max_date)),
        ).alias("_blocks"),
    )
    bucketed_versions = (
        version_ranges.withColumn("_block", F.explode_outer("_blocks"))
        .groupBy(key, "_block")
        .agg(F.sort_array(F.collect_list("_version"), asc=False).alias("_versions"))
    )
    bucketed_events = events.withColumns(
        {"_day": event_date, "_block": _date_bucket(F.least(event_date, max_date))}
    )
    effective_version = F.get(
        F.filter("_versions", lambda version: version[valid_from] <= F.col("_day")), 0
    )
    return (
        skew_join(bucketed_events, bucketed_versions, [key, "_block"], "left")
        .withColumn("_version", effective_version)
        .select(*events.columns, *[f"_version.{name}" for name in value_columns])
    )


def _date_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / AS_OF_BLOCK_DAYS)
