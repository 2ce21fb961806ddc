"""Derive the current state of orders, products and feedback from the load history.

Ties are always broken by column values, so results do not depend on row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import fold_label
from salesflow.operators.dedup import (
    first_per_key,
    descending_nulls_last,
    ascending_nulls_last,
    keep_latest_rows,
)
from salesflow.operators.joins import skew_join
from salesflow.operators.rows import require_keys

ORDER_VERSION = ("order_date", "part_dt")
PRODUCT_VALUES = ("name", "category", "price", "in_stock")
FEEDBACK_KEYS = ("order_id", "customer_id")
UNKNOWN = "unknown"


def order_dedup_ordering() -> list[Column]:
    """Return the sort order for deduplicating staged orders: latest version first, then lowest product id."""
    return descending_nulls_last(*ORDER_VERSION) + ascending_nulls_last(
        "product_id", "customer_id", "total_amount", "status"
    )


def change_dedup_ordering() -> list[Column]:
    """Return the sort order for deduplicating valid source orders: most recently updated first."""
    return descending_nulls_last("last_updated") + ascending_nulls_last(
        "customer_id", "order_date", "total_amount", "status"
    )


def product_dedup_ordering() -> list[Column]:
    """Return the sort order for deduplicating staged products: latest load first, then lowest attribute values."""
    return descending_nulls_last("part_dt") + ascending_nulls_last(*PRODUCT_VALUES)


def current_orders(staged_orders: DataFrame) -> DataFrame:
    """Return one row per order: its latest version, with one of its products."""
    return first_per_key(
        staged_orders.drop("quantity", "price"), ["order_id"], order_dedup_ordering()
    )


def get_current_lines(staged_orders: DataFrame) -> DataFrame:
    """Return all lines of each order's latest version, including duplicates."""
    return keep_latest_rows(staged_orders, ["order_id"], ORDER_VERSION)


def get_current_products(staged_products: DataFrame) -> DataFrame:
    """Return the latest row per product. A product missing from later loads keeps its last known version."""
    return first_per_key(
        require_keys(staged_products, ["product_id"]),
        ["product_id"],
        product_dedup_ordering(),
    )


def get_product_snapshots(staged_products: DataFrame) -> DataFrame:
    """Deduplicate staged products to one row per product and load."""
    products = require_keys(staged_products, ["product_id"]).select(
        "product_id", "part_dt", *PRODUCT_VALUES
    )
    return first_per_key(
        products, ["product_id", "part_dt"], ascending_nulls_last(*PRODUCT_VALUES)
    )


def get_current_feedback(staged_feedback: DataFrame) -> DataFrame:
    """Return the latest loaded row per order and customer, even if only an older row has a rating."""
    return first_per_key(
        require_keys(staged_feedback, FEEDBACK_KEYS),
        FEEDBACK_KEYS,
        descending_nulls_last("part_dt"),
    )


def with_category(df: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Add the current product's ``name``, ``in_stock`` and ``category``, with the category normalized for reporting.

    The category is lowercased and trimmed, and defaults to ``unknown`` if it is empty or the product is not found.
    """
    products = get_current_products(staged_products).select(
        "product_id",
        "name",
        "in_stock",
        fold_label(F.col("category")).alias("category"),
    )
    return skew_join(df, products, ["product_id"], "left").fillna({"category": UNKNOWN})
