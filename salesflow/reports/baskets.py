"""Market basket analysis. An order's basket is the set of products on its current lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.itemsets import frequent_pairs, frequent_sets
from salesflow.plans.current import get_current_lines
from salesflow.storage import materialize


def find_product_pairs(staged_orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    items, basket_count = _build_baskets(staged_orders)
    pair_support = F.col("support")
    support_a = F.col("support_a")
    support_b = F.col("support_b")
    return frequent_pairs(items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_support.alias("pair_orders"),
        support_a.alias("orders_a"),
        support_b.alias("orders_b"),
        (pair_support / support_a).alias("confidence_ab"),
        (pair_support / support_b).alias("confidence_ba"),
        (
            pair_support.cast("double")
            * basket_count
            / (support_a.cast("double") * support_b)
        ).alias("lift"),
    )


def find_frequent_product_sets(
    staged_orders: DataFrame,
    min_orders: int = 5,
    min_support_ratio: Fraction = Fraction("0.0002"),
) -> DataFrame:
    """Return itemsets of two or more products that meet both ``min_orders`` and ``min_support_ratio``."""
    items, basket_count = _build_baskets(staged_orders)
    return frequent_sets(
        items, max(min_orders, math.ceil(min_support_ratio * basket_count))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("support").alias("order_count"),
    )


def _build_baskets(staged_orders: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct (basket, item) pairs and return them with the basket count."""
    lines = get_current_lines(staged_orders)
    items = materialize(
        lines.select(
            F.col("order_id").alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )
    return items, items.select("basket").distinct().count()
