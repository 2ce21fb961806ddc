"""Standalone runs of the loads and table builds. Each reads an extract and writes any tables to a scratch warehouse."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans import history, orders
from salesflow.plans.current import (
    get_current_feedback,
    current_orders,
    get_current_products,
)
from salesflow.plans.landing import land_raw_table
from salesflow.plans.publishing import describe_tables, publish_tables
from salesflow.plans.refresh import (
    compare_facts,
    refresh_order_fact,
    get_incremental_fact,
)
from salesflow.plans.upserts import merge_products, get_product_table
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.parquet import replace_table
from salesflow.sources.extract import DEFAULT_LOAD_DATE, read_table, read_tables
from salesflow.storage import materialize

STAGING_TABLES = ("stg_orders", "stg_product", "stg_feedback")

# Dates of the incremental loads by update time. The last date is repeated to exercise idempotency.
CHANGE_LOADS = (
    date(2025, 1, 15),
    date(2025, 1, 31),
    DEFAULT_LOAD_DATE,
    DEFAULT_LOAD_DATE,
)


def ingest_orders(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run an initial full load of orders and order items, and return the staged table."""
    sources = read_tables(spark, sf_dir, "src_orders", "src_order_items")
    return orders.load_orders(*sources, Warehouse.scratch(spark), load_date)


def ingest_orders_incremental(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load orders incrementally from the extract's saved watermark, and return the ``load_date`` partition."""
    warehouse = Warehouse.scratch(spark)
    warehouse.watermarks.restore(read_table(spark, sf_dir, "load_state"))
    return orders.load_orders(
        *read_tables(spark, sf_dir, "src_orders", "src_order_items"),
        warehouse,
        load_date
    )


def reconciled_orders_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only the orders whose totals match their items, partitioned by order date."""
    table = Warehouse.scratch(spark).orders
    orders.load_reconciled_orders(
        *read_tables(spark, sf_dir, "src_orders", "src_order_items"), table
    )
    return table.read()


def orders_updated_since(
    spark: SparkSession,
    sf_dir: str,
    since: datetime = datetime(2025, 1, 15, 12),
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load order rows updated after ``since``, flagging those that an order-date watermark would miss."""
    warehouse = Warehouse.scratch(spark)
    warehouse.watermarks.commit(orders.ORDER_CHANGES, load_date - timedelta(1), since)
    return orders.load_order_changes(
        read_table(spark, sf_dir, "src_orders"), warehouse, load_date
    )


def land_customers(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Stage the raw customers table, cast to the warehouse's data types."""
    return land_raw_table(
        read_table(spark, sf_dir, "src_customers"),
        Warehouse.scratch(spark),
        "customers",
        load_date,
    ).read()


def order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each order's total from its line items."""
    return orders.compute_order_totals(read_table(spark, sf_dir, "src_order_items"))


def latest_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate staged orders to the latest row per order."""
    return current_orders(read_table(spark, sf_dir, "stg_orders"))


def latest_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest staged version of each product."""
    return get_current_products(read_table(spark, sf_dir, "stg_product"))


def latest_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest staged feedback per order and customer."""
    return get_current_feedback(read_table(spark, sf_dir, "stg_feedback"))


def order_fact_refresh(
    spark: SparkSession, sf_dir: str, last_refresh: date = date(2024, 12, 24)
) -> DataFrame:
    """Merge the loads after ``last_refresh`` into the fact table, and return it with each order's ``change_type``."""
    warehouse = _build_loaded_warehouse(spark, sf_dir)
    refresh_order_fact(warehouse, through=last_refresh)
    return refresh_order_fact(warehouse)


def changed_orders_to_fact(
    spark: SparkSession, sf_dir: str, load_dates: Sequence[date] = CHANGE_LOADS
) -> DataFrame:
    """Load updated orders and refresh the fact table for each date. Return it with ``part_dt`` and ``change_type``."""
    warehouse = _build_loaded_warehouse(spark, sf_dir)
    sources = read_tables(spark, sf_dir, "src_orders", "src_order_items")
    fact = get_incremental_fact(warehouse)
    refresh_order_fact(warehouse)
    baseline = materialize(fact.read())
    for load_date in load_dates:
        orders.load_changed_orders(*sources, warehouse, load_date)
        refresh_order_fact(warehouse)
    order_load_dates = fact.orders.read_for_join().select("order_id", "part_dt")
    return compare_facts(
        baseline, fact.facts.read_for_join().join(order_load_dates, "order_id")
    ).filter(F.isnotnull("part_dt"))


def product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, write and return the version history of each product."""
    target = Warehouse.scratch(spark).path("history/products")
    return replace_table(
        history.build_product_history(read_table(spark, sf_dir, "stg_product")), target
    )


def catalogue_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products added, removed or changed by each catalogue load."""
    return history.catalogue_changes(read_table(spark, sf_dir, "stg_product"))


def staging_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the staged orders and return each partition's row counts before and after."""
    staged = read_table(spark, sf_dir, "stg_orders")
    return history.compact_orders(
        staged,
        Warehouse.scratch(spark).table("staging/compacted_orders", staged.schema),
    )


def _build_loaded_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.import_history(*read_tables(spark, sf_dir, *STAGING_TABLES))
    return warehouse
