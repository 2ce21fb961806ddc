"""Load the sources and log rejected records."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.audits.catalogue import product_rejects
from salesflow.audits.orders import item_rejects, order_rejects
from salesflow.operators.conform import quoted
from salesflow.operators.rows import require_keys, union_batches, wall_clock_time
from salesflow.plans.feedback import (
    read_incremental_records,
    first_feedback,
    parse_feedback,
)
from salesflow.plans.nightly import Sources, load_sources
from salesflow.plans.orders import ORDERS, get_pending_changes
from salesflow.plans.warehouse import Warehouse
from salesflow.sources.responses import with_failure_reason, with_load_date
from salesflow.storage import materialized

log = logging.getLogger(__name__)

LOGGED_SOURCES = ("orders", "order_items", "product_calls", "products", "feedback")


def load_and_log_rejects(
    sources: Sources,
    warehouse: Warehouse,
    load_date: date,
    overlap_days: int = 0,
    by_last_change: bool = False,
) -> DataFrame:
    """Run `load_sources` and return the day's log of failed API calls and rejected records.

    The ``rejects/log`` table holds each entry's ``source``, ``reason``, ``origin`` and ``raw`` content. The day's
    log is written before any load can save a watermark, and a rerun overwrites it. Staged and dropped row counts
    per source are written to ``audits/load_counts``.
    """
    with materialized(
        parse_feedback(
            read_incremental_records(sources.feedback_folder, warehouse, load_date)
        )
    ) as records:
        orders = _filter_orders_for_load(
            sources.orders, warehouse, load_date, overlap_days, by_last_change
        )
        rejects = warehouse.quarantine(
            "log", _build_reject_entries(sources, orders, records), load_date
        )
    staged_orders, staged_feedback = load_sources(
        sources, warehouse, load_date, overlap_days, by_last_change
    )

    catalogue_dates = [
        day
        for (day,) in with_load_date(sources.responses)
        .select("part_dt")
        .distinct()
        .collect()
    ]
    staged_products = warehouse.products.read().filter(
        F.col("part_dt").isin(catalogue_dates)
    )
    counts = _count_by_source(
        rejects,
        orders=staged_orders,
        products=staged_products,
        feedback=staged_feedback,
    )
    for row in (
        warehouse.table("audits/load_counts", counts.schema)
        .replace_day(counts, load_date)
        .collect()
    ):
        log.info(
            "Load of %s, %s: %d staged, %d dropped",
            load_date,
            row.source,
            row.staged_rows,
            row.dropped_rows,
        )
    return rejects


def _filter_orders_for_load(
    orders: DataFrame,
    warehouse: Warehouse,
    load_date: date,
    overlap_days: int,
    by_last_change: bool,
) -> DataFrame:
    """Filter out source rows covered by earlier loads. Rows without a parseable date are always included."""
    if by_last_change:
        return get_pending_changes(orders, warehouse, load_date)
    cutoff_date = F.date_sub(
        F.lit(warehouse.watermarks.before(ORDERS, load_date)), overlap_days
    )
    return orders.filter(
        F.coalesce(
            wall_clock_time(orders, "order_date").cast("date") > cutoff_date,
            F.lit(True),
        )
    )


def _build_reject_entries(
    sources: Sources, orders: DataFrame, records: DataFrame
) -> DataFrame:
    def to_log_entries(
        source: str, df: DataFrame, origin: str, raw_col: str | None = None
    ) -> DataFrame:
        payload = (
            F.col(raw_col)
            if raw_col
            else F.to_json(F.struct(*map(quoted, df.drop("reason").columns)))
        )
        return require_keys(df, ["reason"]).select(
            F.lit(source).alias("source"),
            "reason",
            F.col(origin).cast("string").alias("origin"),
            payload.alias("raw"),
        )

    keys = ["filename", "row_seq"]
    rejected = records.join(
        first_feedback(records.filter(F.isnull("reason"))).select(*keys),
        keys,
        "left_anti",
    )
    feedback_rejects = rejected.withColumn(
        "reason", F.when(F.isnull("reason"), "duplicate").otherwise("corrupt")
    )
    return union_batches(
        [
            to_log_entries("orders", order_rejects(orders, sources.items), "order_id"),
            to_log_entries(
                "order_items", item_rejects(sources.orders, sources.items), "order_id"
            ),
            to_log_entries(
                "product_calls", with_failure_reason(sources.responses), "response_id"
            ),
            to_log_entries(
                "products",
                product_rejects(sources.responses),
                "response_id",
                "record_json",
            ),
            to_log_entries("feedback", feedback_rejects, "filename", "record_text"),
        ]
    )


def _count_by_source(rejects: DataFrame, **staged: DataFrame) -> DataFrame:
    """Count staged and dropped rows per source. Order items are staged under orders, and API calls under products."""
    all_sources = rejects.sparkSession.range(1).select(
        F.explode(F.lit(list(LOGGED_SOURCES))).alias("source")
    )
    tagged = [
        df.select(F.lit(name).alias("source"), F.lit(True).alias("is_staged"))
        for name, df in staged.items()
    ]
    return (
        union_batches([all_sources, rejects.select("source", "reason"), *tagged])
        .groupBy("source")
        .agg(
            F.count("is_staged").alias("staged_rows"),
            F.count("reason").alias("dropped_rows"),
        )
    )
