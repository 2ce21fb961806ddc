"""Validation of the order database and reconciliation against the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numbers import money_sum
from salesflow.functions.text import fold_label
from salesflow.operators.dedup import (
    first_per_key,
    descending_nulls_last,
    ascending_nulls_last,
)
from salesflow.operators.joins import flag_matches, skew_join
from salesflow.operators.profile import profile_columns
from salesflow.operators.rows import require_keys, union_batches, wall_clock_time
from salesflow.plans.current import change_dedup_ordering, current_orders
from salesflow.plans.orders import (
    compute_order_totals,
    get_valid_items,
    get_valid_orders,
)
from salesflow.schemas import MONEY_SUM


def validate_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each source order's first rejection reason, or null if it is valid."""
    reason = F.coalesce(
        _row_reject_reason(orders), F.when(~F.col("has_items"), "no_items")
    )
    flagged = flag_matches(orders, get_valid_items(items), ["order_id"], "has_items")
    return flagged.withColumn("reason", reason).drop("has_items")


def validate_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each order item's first rejection reason, or null if it is valid."""
    order_flags = orders.groupBy("order_id").agg(
        F.bool_or(_row_reject_reason(orders).isNull()).alias("has_valid_row")
    )
    reason = (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("product_id"), "missing_product_id")
        .when(F.isnull("has_valid_row"), "unknown_order")
        .when(~F.col("has_valid_row"), "rejected_order")
    )
    return (
        skew_join(items, order_flags, ["order_id"], "left")
        .withColumn("reason", reason)
        .drop("has_valid_row")
    )


def order_rejects(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders that fail `validate_orders`."""
    return require_keys(validate_orders(orders, items), ["reason"])


def item_rejects(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order items that fail `validate_items`."""
    return require_keys(validate_items(orders, items), ["reason"])


def total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each stated order total that is null or differs from the sum of its items, with the difference."""
    stated = F.col("total_amount")
    calculated = F.col("calculated_total")
    return (
        skew_join(
            get_valid_orders(orders).select("order_id", stated).distinct(),
            compute_order_totals(items),
            ["order_id"],
        )
        .filter(~F.coalesce(stated == calculated, F.lit(False)))
        .select(
            "order_id",
            stated,
            calculated,
            (stated - calculated).cast(MONEY_SUM).alias("difference"),
            "item_count",
            "unpriced_items",
        )
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile the latest order total with captured and refunded payments for every order ID in either table."""
    latest_orders = first_per_key(
        require_keys(orders, ["order_id"]),
        ["order_id"],
        descending_nulls_last("last_updated") + ascending_nulls_last("total_amount"),
    )
    sums_by_status = {
        status: money_sum(F.when(F.col("status") == status, F.col("amount")))
        for status in ("captured", "refunded")
    }
    payment_totals = (
        require_keys(payments, ["order_id"])
        .withColumn("status", fold_label(F.col("status")))
        .groupBy("order_id")
        .agg(*[total.alias(status) for status, total in sums_by_status.items()])
    )
    total = F.col("total_amount")
    captured = F.col("captured")
    finding = (
        F.when(F.isnull("is_known"), "unknown_order")
        .when(total.isNull(), "no_total")
        .when(F.col("refunded") != 0, "refunded")
        .when(captured == total, "settled")
        .when(captured == 0, "unpaid")
        .when(captured < total, "underpaid")
        .otherwise("overpaid")
    )
    return (
        latest_orders.select("order_id", total, F.lit(True).alias("is_known"))
        .join(payment_totals, "order_id", "full")
        .fillna(0, list(sums_by_status))
        .select("order_id", total, *sums_by_status, finding.alias("finding"))
    )


def source_warehouse_diff(orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Compare each source order with its staged version: ``same``, ``changed``, ``new`` or ``missed``.

    An order is ``missed`` if it is not staged even though its order date has already been loaded. Incremental
    loads by order date never pick up changed or missed orders.
    """
    compared_fields = F.struct("customer_id", "order_date", "total_amount", "status")
    source = first_per_key(
        get_valid_orders(orders), ["order_id"], change_dedup_ordering()
    )
    staged = current_orders(staged_orders).select(
        "order_id", compared_fields.alias("staged")
    )
    watermark = staged_orders.agg(F.max("order_date").cast("date")).scalar()
    finding = (
        F.when(F.col("staged") == compared_fields, "same")
        .when(F.isnotnull("staged"), "changed")
        .when(F.col("order_date").cast("date") <= watermark, "missed")
        .otherwise("new")
    )
    return source.join(staged, "order_id", "left").select(
        "order_id",
        "order_date",
        F.col("status").alias("source_status"),
        F.col("staged.status").alias("staged_status"),
        finding.alias("finding"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, distinct values and skew for every column of the given tables."""
    return union_batches(
        profile_columns(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def _row_reject_reason(orders: DataFrame) -> Column:
    return (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("customer_id"), "missing_customer_id")
        .when(wall_clock_time(orders, "order_date").isNull(), "bad_order_date")
    )
