"""Current-state product and feedback tables, and the upserts that maintain them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators.key_sets import KeySet
from salesflow.plans.current import (
    FEEDBACK_KEYS,
    PRODUCT_VALUES,
    get_current_feedback,
    get_current_products,
)
from salesflow.plans.feedback import stage_feedback_per_file, read_folder_records
from salesflow.sinks.keyed import KeyedTable
from salesflow.storage import materialize


def get_product_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest valid version of each product."""
    return KeyedTable(spark, path, schemas.PRODUCT_HISTORY, ["product_id"])


def get_feedback_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest feedback per order and customer."""
    return KeyedTable(spark, path, schemas.STAGED_FEEDBACK, FEEDBACK_KEYS)


def merge_products(staged_products: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert catalogue loads and return the table with rows labelled ``inserted``, ``updated`` or ``unchanged``.

    Nothing is deleted: a product that is now missing or invalid keeps its existing version.
    """
    has_changed = F.struct(*PRODUCT_VALUES) != F.struct(
        *[f"stored.{name}" for name in PRODUCT_VALUES]
    )
    changes = _upsert_latest(
        get_current_products(staged_products),
        table,
        F.when(has_changed, "updated").otherwise("unchanged"),
    )
    return with_change_type(table.read(), changes, table.keys, "unchanged")


def backfill_feedback(folder: str, table: KeyedTable) -> DataFrame:
    """Upsert every daily file regardless of age, using its file date as the load date.

    Returns the table with rows labelled ``inserted``, ``replaced`` or ``kept``.
    """
    staged_feedback = stage_feedback_per_file(
        read_folder_records(table.spark, folder), F.col("file_date")
    )
    changes = _upsert_latest(
        get_current_feedback(staged_feedback), table, F.lit("replaced")
    )
    return with_change_type(table.read(), changes, table.keys, "kept")


def with_change_type(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], default: str
) -> DataFrame:
    """Add ``change_type`` from ``changes`` to ``df``, or ``default`` if unmatched. Both must have one row per key."""
    return df.join(changes.select(*keys, "change_type"), list(keys), "left").fillna(
        {"change_type": default}
    )


def _upsert_latest(
    incoming: DataFrame, table: KeyedTable, matched_change_type: Column
) -> DataFrame:
    """Upsert rows that are new or at least as recent as the existing ones, and return them with ``change_type``."""
    incoming = materialize(incoming)
    is_new = F.isnull("stored")
    existing = table.lookup(KeySet(incoming.select(*table.keys)))
    changes = materialize(
        incoming.join(
            existing.select(*table.keys, F.struct(*table.schema.names).alias("stored")),
            table.keys,
            "left",
        )
        .filter(is_new | (F.col("part_dt") >= F.col("stored.part_dt")))
        .select(
            *table.schema.names,
            F.when(is_new, "inserted")
            .otherwise(matched_change_type)
            .alias("change_type"),
        )
    )
    table.upsert(changes.drop("change_type"))
    return changes
