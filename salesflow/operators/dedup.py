"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.joins import skew_join
from salesflow.storage import materialize

HOT_KEY_ROWS = 20_000
SAMPLE_FRACTION = 0.001


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def descending_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so a hot key sends at most ``limit`` rows per
    task into the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys have at least ``HOT_KEY_ROWS`` rows. Use only to choose a query plan."""
    counts = df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    return counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION).drop("count")


def keep_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows with the latest version for their key. ``keys`` and ``version_cols`` must not contain nulls.

    A window needs only one shuffle, but would send all tied rows of a hot key to a single task. To avoid that
    skew, this first runs a small job to detect hot keys. Their latest versions are materialized in a small
    table, and their rows are selected by a semi join against it, without being shuffled.
    """
    skewed_keys = hot_keys(df, keys)
    if skewed_keys.isEmpty():
        return first_per_key_with_ties(df, keys, descending_nulls_last(*version_cols))
    hot_versions = skew_join(
        df.select(*keys, *version_cols), materialize(skewed_keys), keys, "left_semi"
    )
    latest = materialize(
        first_per_key(
            hot_versions.distinct(), keys, descending_nulls_last(*version_cols)
        )
    )
    non_skewed = first_per_key_with_ties(
        skew_join(df, latest, keys, "left_anti"),
        keys,
        descending_nulls_last(*version_cols),
    )
    return non_skewed.unionByName(
        skew_join(df, latest, [*keys, *version_cols], "left_semi")
    )


def first_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return all rows tied for first per key, sorted by ``order_by``. Each key is processed by a single task."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", rank)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )
