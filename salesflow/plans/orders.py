"""Validate orders, reconcile them with their items and load them into staging."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.functions.numbers import line_total, money_sum
from salesflow.functions.text import standardize_status
from salesflow.operators.conform import quoted, warehouse_schema
from salesflow.operators.dedup import hot_keys, keep_latest_rows
from salesflow.operators.joins import skew_join
from salesflow.operators.key_sets import within_id_ranges
from salesflow.operators.rows import (
    drop_invalid_dates,
    is_text,
    keep_valid,
    require_keys,
    stamp_event_date,
    stamp_load_date,
    wall_clock_time,
)
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.partitioned import PartitionedTable
from salesflow.sinks.watermarks import parse_time_strict
from salesflow.sources.incremental import (
    high_watermark,
    incremental_scan,
    updated_since_scan,
)
from salesflow.storage import materialized

log = logging.getLogger(__name__)

ORDER_KEYS = ("order_id", "customer_id")
ITEM_KEYS = ("order_id", "product_id")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "status")
ITEM_COLUMNS = (*ITEM_KEYS, "quantity", "price")
CHECK_COLUMNS = ("calculated_total", "is_total_correct")
SUFFIXES = ("_x", "_y")
CANCELLED = "CANCELLED"

# Watermark keys for each type of order load.
ORDERS = "orders"
ORDER_CHANGES = "order_changes"
CHANGED_ORDERS = "changed_orders"


def get_valid_orders(orders: DataFrame) -> DataFrame:
    """Return orders with both ids and a valid ``order_date``, parsing the date and uppercasing the status."""
    valid_orders = drop_invalid_dates(require_keys(orders, ORDER_KEYS), "order_date")
    return valid_orders.withColumn("status", standardize_status(F.col("status")))


def get_valid_items(items: DataFrame) -> DataFrame:
    """Return items with a non-null ``order_id`` and ``product_id``."""
    return require_keys(items, ITEM_KEYS).select(*ITEM_COLUMNS)


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate valid items per order: exact total, item count and count of items missing a quantity or price."""
    amounts = get_valid_items(items).withColumn(
        "amount", line_total(F.col("quantity"), F.col("price"))
    )
    return amounts.groupBy("order_id").agg(
        money_sum(F.col("amount")).alias("calculated_total"),
        F.count("*").alias("item_count"),
        F.count_if(F.isnull("amount")).alias("unpriced_items"),
    )


def flag_total_correct(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``calculated_total`` and ``is_total_correct`` to valid orders. Orders without items are dropped."""
    totals = compute_order_totals(items).select(
        "order_id", F.col("calculated_total").try_cast(schemas.MONEY)
    )
    return _with_total_correct_flag(
        skew_join(orders.drop("calculated_total"), totals, ["order_id"])
    )


def build_order_lines(
    orders: DataFrame, items: DataFrame, only_reconciled: bool = False
) -> DataFrame:
    """Join valid order rows to their items, one row per pair, and check each order's total against its items.

    All columns from both sides are kept. Shared column names other than ``order_id`` get the suffix ``_x`` on
    the order side and ``_y`` on the item side.

    A small job first checks for hot keys. If there are none, each side is shuffled once and a window sums the
    items on the same partitioning. Otherwise, the items are pre-aggregated so that AQE can split both joins.
    """
    orders, items = orders.drop(*CHECK_COLUMNS), require_keys(items, ITEM_KEYS)
    order_columns = [*orders.columns, *CHECK_COLUMNS]
    shared_columns = {*order_columns} & {*items.columns} - {"order_id"}
    order_aliases, item_aliases = (
        {name: name + suffix for name in shared_columns} for suffix in SUFFIXES
    )
    item_columns = [
        F.col(quoted(name)).alias(item_aliases.get(name, name))
        for name in items.columns
    ]
    if hot_keys(
        orders.select("order_id").union(items.select("order_id")), ["order_id"]
    ).isEmpty():
        amount = F.coalesce(line_total(F.col("quantity"), F.col("price")), F.lit(0))
        total = (
            F.try_sum(amount)
            .over(Window.partitionBy("order_id"))
            .try_cast(schemas.MONEY)
            .alias("calculated_total")
        )
        lines = _with_total_correct_flag(
            orders.join(items.select(*item_columns, total), "order_id")
        )
    else:
        lines = skew_join(
            flag_total_correct(orders, items), items.select(*item_columns), ["order_id"]
        )
    if only_reconciled:
        lines = keep_valid(lines, ["is_total_correct"])
    return lines.select(
        *map(quoted, dict.fromkeys(order_columns + lines.columns))
    ).withColumnsRenamed(order_aliases)


def orders_after(
    orders: DataFrame, watermark: date | None, overlap_days: int = 0
) -> DataFrame:
    """Return the valid orders dated after the ``watermark`` day.

    For a typed ``order_date``, the filter is pushed down to the source. Date strings with optional zero padding
    sort chronologically only by year, so just the year filter is pushed down and the rest is applied after parsing.
    """
    if watermark is not None and is_text(orders, "order_date"):
        orders = orders.filter(
            F.col("order_date") >= f"{(watermark - timedelta(overlap_days)).year:04d}"
        )
    return incremental_scan(
        get_valid_orders(orders), "order_date", watermark, overlap_days
    )


def get_min_order_id(orders: DataFrame) -> int | None:
    """Return the minimum ``order_id``, or None if there are no orders."""
    return orders.agg(F.min("order_id")).first()[0]


def load_orders(
    orders: DataFrame,
    items: DataFrame,
    warehouse: Warehouse,
    load_date: date,
    overlap_days: int = 0,
) -> DataFrame:
    """Stage orders dated after the saved watermark (all orders on the initial load) and return the load's partition.

    Items have no date column, so an incremental load filters them by the id ranges of its orders.

    The watermark advances to the latest order date in the written partition, never moves backwards, and is
    committed last. An interrupted run is therefore safe to retry, and an empty batch changes nothing.
    """
    watermark = warehouse.watermarks.before(ORDERS, load_date)
    log.info("Loading orders for %s from watermark %s", load_date, watermark)
    pending_orders = orders_after(orders, watermark, overlap_days)
    if watermark is not None:
        items = items.filter(within_id_ranges(pending_orders, "order_id"))
    lines = _build_staging_lines(pending_orders, items)
    staged = warehouse.orders.widened(lines).replace_day(lines, load_date)
    if max_order_date := high_watermark(staged, "order_date"):
        warehouse.watermarks.commit(
            ORDERS, load_date, max(max_order_date.date(), watermark or date.min)
        )
    return staged


def get_pending_changes(
    orders: DataFrame, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Return source rows updated after the `load_changed_orders` watermark, up to and including the load date."""
    watermark = warehouse.watermarks.before(
        CHANGED_ORDERS, load_date, parse_time_strict
    )
    return updated_since_scan(orders, "last_updated", watermark).filter(
        F.col("last_updated").cast("date") <= load_date
    )


def load_changed_orders(
    orders: DataFrame, items: DataFrame, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Stage the latest version of each changed order, regardless of order date, and return the partition.

    Use this instead of `load_orders`, which writes the same partitions, to propagate later shipments, cancellations
    and late-arriving orders to the fact table. Its own watermark, the maximum ``last_updated`` read, is committed last.
    """
    with materialized(get_pending_changes(orders, warehouse, load_date)) as changes:
        latest_orders = keep_latest_rows(
            get_valid_orders(changes), ["order_id"], ["last_updated"]
        )
        lines = _build_staging_lines(
            latest_orders, items.filter(within_id_ranges(changes, "order_id"))
        )
        staged = warehouse.orders.widened(lines).replace_day(lines, load_date)
        if new_watermark := high_watermark(changes, "last_updated"):
            warehouse.watermarks.commit(CHANGED_ORDERS, load_date, new_watermark)
    return staged


def load_orders_by(
    orders: DataFrame, items: DataFrame, path: str, load_date: date, column: str
) -> PartitionedTable:
    """Stage all valid orders, with all source columns, in a table partitioned by the date of ``column``.

    The table's schema is inferred from the batch. Only partitions present in the batch are overwritten.
    """
    lines = stamp_load_date(
        build_order_lines(get_valid_orders(orders), items), load_date
    )
    table = PartitionedTable(
        orders.sparkSession, path, warehouse_schema(lines.schema), by=column
    )
    table.replace_days(lines)
    return table


def load_reconciled_orders(
    orders: DataFrame, items: DataFrame, table: PartitionedTable
) -> None:
    """Stage only orders whose total matches their items, partitioned by order date."""
    lines = _build_staging_lines(get_valid_orders(orders), items, only_reconciled=True)
    table.widened(lines).replace_days(stamp_event_date(lines, "order_date"))


def classify_order_arrivals(
    staged_orders: DataFrame, load_date: date, watermark: date | None
) -> DataFrame:
    """Count each order's ``in_batch`` rows and classify its ``arrival`` for a load starting from ``watermark``.

    ``arrival`` is ``not_read``, ``reread`` (seen in an earlier load), ``late`` (read only via the overlap) or ``new``.
    """
    in_batch = F.col("in_batch")
    arrival = (
        F.when(~F.bool_or(in_batch), "not_read")
        .when(F.min("part_dt") < load_date, "reread")
        .when(
            F.bool_or(in_batch & (F.col("order_date").cast("date") <= watermark)),
            "late",
        )
        .otherwise("new")
    )
    return staged_orders.groupBy("order_id").agg(
        F.count_if(in_batch).alias("batch_rows"), arrival.alias("arrival")
    )


def load_order_changes(
    orders: DataFrame, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Stage the raw order rows updated since the ``last_updated`` watermark and return the partition.

    ``missed_by_date`` flags rows dated on or before the watermark date, which `load_orders` would
    have skipped. It is null if the order date cannot be parsed.
    """
    watermark = warehouse.watermarks.before(ORDER_CHANGES, load_date, parse_time_strict)
    changes = updated_since_scan(
        require_keys(orders, ORDER_KEYS), "last_updated", watermark
    )
    order_day = wall_clock_time(orders, "order_date").cast("date")
    is_missed = (
        order_day <= watermark.date()
        if watermark
        else F.when(order_day.isNotNull(), False)
    )
    batch = changes.withColumn("missed_by_date", is_missed)
    staged = warehouse.table("staging/order_changes", batch.schema).replace_day(
        batch, load_date
    )
    if new_watermark := high_watermark(staged, "last_updated"):
        warehouse.watermarks.commit(ORDER_CHANGES, load_date, new_watermark)
    return staged


def _with_total_correct_flag(df: DataFrame) -> DataFrame:
    is_correct = F.coalesce(
        F.col("total_amount") == F.col("calculated_total"), F.lit(False)
    )
    return df.withColumn("is_total_correct", is_correct)


def _build_staging_lines(
    orders: DataFrame, items: DataFrame, only_reconciled: bool = False
) -> DataFrame:
    """Build the staging lines that feed the fact tables, restoring declared column names and keeping extra columns."""
    columns_and_suffixes = zip((ORDER_COLUMNS, ITEM_COLUMNS), SUFFIXES)
    renames = {
        name + suffix: name for names, suffix in columns_and_suffixes for name in names
    }
    return build_order_lines(
        orders.drop("last_updated"), items, only_reconciled
    ).withColumnsRenamed(renames)
