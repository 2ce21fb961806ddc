"""Job entry points for schedulers. Each takes plain argument values and is exposed by name as a CLI subcommand.

Database tables are read over JDBC using settings from the environment, unless ``extract`` points to a folder of
Parquet copies. Every job is idempotent and safe to retry after a failure.
"""

import inspect
import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas
from salesflow.audits import queries as audit_queries
from salesflow.audits.catalogue import api_failures, product_rejects
from salesflow.audits.feedback import quarantine_corrupt_records
from salesflow.audits.loads import store_volume_alerts
from salesflow.audits.orders import item_rejects, order_rejects
from salesflow.audits.reject_log import load_and_log_rejects
from salesflow.models import queries as model_queries
from salesflow.plans import (
    extraction,
    fact,
    feedback,
    history,
    landing,
    orders,
    products,
    refresh,
    upserts,
)
from salesflow.plans import queries as plan_queries
from salesflow.plans.nightly import Sources, rebuild_fact
from salesflow.plans.publishing import publish_tables
from salesflow.plans.warehouse import Warehouse
from salesflow.reports import queries as report_queries
from salesflow.sinks.parquet import replace_table
from salesflow.sinks.state import State, due_loads
from salesflow.sources.daily_files import LOOKBACK_DAYS
from salesflow.sources.database import Database
from salesflow.sources.extract import read_table, read_tables, read_table_all_columns
from salesflow.sources.incremental import high_watermark
from salesflow.sources.paging import MAX_ATTEMPTS, build_web_service
from salesflow.sources.responses import with_load_date
from salesflow.sources.rest import http_transport
from salesflow.streaming.fact import StreamedFact
from salesflow.streaming.feedback import (
    FirstFeedback,
    StagedFeedbackFiles,
    arriving_feedback,
)
from salesflow.streaming.orders import CurrentOrders, HourlySales, OrderPayments
from salesflow.streaming.runner import Progress, parquet_stream
from salesflow.streaming.service import ServiceAlerts

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (plan_queries, audit_queries, report_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

# Defaults for query date parameters, in days before the latest staged orders load. These leave a holdout period
# of one month for models and two weeks for forecasts.
DAYS_BEFORE_LAST_LOAD = {"cutoff": 30, "start": 13, "last_refresh": 7, "since": 0}


def _parquet_stream_readers(*table_schemas: str) -> list[Callable[..., DataFrame]]:
    return [partial(parquet_stream, schema=schema) for schema in table_schemas]


# Maps each stream name to its table class and one reader per input folder.
STREAMS = {
    "feedback_files": (StagedFeedbackFiles, [arriving_feedback]),
    "first_feedback": (FirstFeedback, [arriving_feedback]),
    "current_orders": (CurrentOrders, _parquet_stream_readers(schemas.ORDERS)),
    "hourly_sales": (HourlySales, _parquet_stream_readers(schemas.ORDERS)),
    "order_payments": (
        OrderPayments,
        _parquet_stream_readers(schemas.ORDERS, schemas.PAYMENTS),
    ),
    "order_fact": (
        StreamedFact,
        _parquet_stream_readers(
            schemas.ORDER_HISTORY, schemas.PRODUCT_HISTORY, schemas.STAGED_FEEDBACK
        ),
    ),
    "service_alerts": (ServiceAlerts, _parquet_stream_readers(schemas.RESPONSES)),
}


def nightly(
    warehouse: Warehouse,
    load_date: date,
    feedback_folder: str,
    extract: str | None = None,
    url: str | None = None,
    attempts: int = MAX_ATTEMPTS,
    empty_page_ends: bool = False,
    overlap_days: int = 0,
    by_last_change: bool = False,
    source_zone: str | None = None,
) -> None:
    """Load orders, products and feedback, log rejected records, and rebuild the fact table if all loads succeed."""
    order_dfs = _read_incremental_orders(
        warehouse, load_date, extract, overlap_days, by_last_change
    )
    sources = Sources(
        *order_dfs,
        _get_catalogue_responses(
            warehouse, load_date, extract, url, attempts, empty_page_ends
        ),
        feedback_folder,
    )
    load_and_log_rejects(sources, warehouse, load_date, overlap_days, by_last_change)
    rebuild_fact(warehouse, source_zone)


def load_orders(
    warehouse: Warehouse,
    load_date: date,
    extract: str | None = None,
    overlap_days: int = 0,
    by_last_change: bool = False,
) -> None:
    """Stage orders placed or updated after the saved watermark, along with their items."""
    order_dfs = _read_incremental_orders(
        warehouse, load_date, extract, overlap_days, by_last_change
    )
    if by_last_change:
        orders.load_changed_orders(*order_dfs, warehouse, load_date)
    else:
        orders.load_orders(*order_dfs, warehouse, load_date, overlap_days)


def load_orders_by(
    warehouse: Warehouse, load_date: date, column: str, extract: str | None = None
) -> None:
    """Stage all orders with all their columns in staging/orders_by_COLUMN, partitioned by that column's date."""
    target_path = warehouse.path(f"staging/orders_by_{column}")
    orders.load_orders_by(
        *_read_orders_since(warehouse, extract, None), target_path, load_date, column
    )


def load_order_changes(
    warehouse: Warehouse, load_date: date, extract: str | None = None
) -> None:
    """Stage the order rows changed since the last such load in staging/order_changes."""
    orders.load_order_changes(
        _read_source_table(warehouse, extract, "orders"), warehouse, load_date
    )


def load_reconciled_orders(warehouse: Warehouse, extract: str | None = None) -> None:
    """Stage the orders whose totals match their items, by order day, in staging/reconciled_orders."""
    table = warehouse.table("staging/reconciled_orders", schemas.STAGED_ORDERS)
    orders.load_reconciled_orders(*_read_orders_since(warehouse, extract, None), table)


def load_products(
    warehouse: Warehouse,
    load_date: date,
    extract: str | None = None,
    url: str | None = None,
    attempts: int = MAX_ATTEMPTS,
    empty_page_ends: bool = False,
    only_ordered: bool = False,
) -> None:
    """Stage the catalogue from the product API or from an extract's response log."""
    responses_df = _get_catalogue_responses(
        warehouse, load_date, extract, url, attempts, empty_page_ends
    )
    if only_ordered:
        products.load_ordered_products(
            responses_df,
            _read_source_table(warehouse, extract, "order_items"),
            warehouse,
        )
    else:
        products.load_products(responses_df, warehouse)


def load_feedback(
    warehouse: Warehouse,
    load_date: date,
    feedback_folder: str,
    lookback_days: int = LOOKBACK_DAYS,
    allow_empty: bool = False,
) -> None:
    """Stage the daily feedback files dated after the saved watermark."""
    feedback.load_feedback(
        feedback_folder, warehouse, load_date, lookback_days, allow_empty
    )


def land(
    warehouse: Warehouse, load_date: date, table: str, extract: str | None = None
) -> None:
    """Write a full raw snapshot of a database table to raw/TABLE."""
    landing.land_raw_table(
        _read_source_table(warehouse, extract, table), warehouse, table, load_date
    )


def build_fact(warehouse: Warehouse, source_zone: str | None = None) -> None:
    """Rebuild facts/orders from the staging tables."""
    rebuild_fact(warehouse, source_zone)


def build_item_fact(warehouse: Warehouse) -> None:
    """Rebuild facts/order_items from the staging tables."""
    replace_table(
        fact.item_fact(*warehouse.staged()), warehouse.path("facts/order_items")
    )


def refresh_fact(warehouse: Warehouse) -> None:
    """Merge the daily partitions loaded, reloaded or cleared since the last refresh into facts/refreshed."""
    refresh.refresh_order_fact(warehouse)


def merge_products(warehouse: Warehouse) -> None:
    """Merge the catalogue loads staged since the last merge into current/products."""
    table = upserts.get_product_table(
        warehouse.spark, warehouse.path("current/products")
    )
    state_store = State(warehouse.spark, table.path, "merged_days")
    with due_loads(
        state_store, {"products": warehouse.products.read()}
    ) as pending_loads:
        if pending_loads:
            upserts.merge_products(pending_loads["products"].rows, table)


def backfill_feedback(warehouse: Warehouse, feedback_folder: str) -> None:
    """Backfill daily feedback files, regardless of age, for the next fact table refresh or rebuild."""
    feedback.catch_up_feedback(feedback_folder, warehouse)


def merge_feedback(warehouse: Warehouse, feedback_folder: str) -> None:
    """Merge every daily feedback file, however old, into current/feedback."""
    table = upserts.get_feedback_table(
        warehouse.spark, warehouse.path("current/feedback")
    )
    upserts.backfill_feedback(feedback_folder, table)


def compact_orders(warehouse: Warehouse, load_date: date) -> None:
    """Copy the staged order lines that are still current to compacted/LOAD_DATE."""
    target_table = warehouse.table(f"compacted/{load_date}", schemas.STAGED_ORDERS)
    replace_table(
        history.compact_orders(warehouse.orders.read(), target_table),
        warehouse.path("audits/compaction"),
    )


def publish(warehouse: Warehouse, database: str = "default") -> None:
    """Register orders, product, feedback and order_fact in the metastore. They reflect later loads automatically."""
    publish_tables(warehouse, database)


def mirror_sources(
    warehouse: Warehouse, feedback_folder: str, extract: str | None = None
) -> None:
    """Copy the source database tables and feedback files into the warehouse for auditing."""
    for table in extraction.DATABASE_TABLES:
        landing.mirror_source_table(
            _read_source_table(warehouse, extract, table), warehouse, f"src_{table}"
        )
    landing.archive_feedback(feedback_folder, warehouse)


def quarantine(
    warehouse: Warehouse, load_date: date, extract: str | None = None
) -> None:
    """Write rejected records and their rejection reasons to rejects/. Reads the mirrored sources or an extract."""
    read = partial(read_tables, warehouse.spark, extract or warehouse.root)
    orders_df, items_df, responses_df = read(
        "src_orders", "src_order_items", "product_responses"
    )
    warehouse.quarantine("orders", order_rejects(orders_df, items_df), load_date)
    warehouse.quarantine("order_items", item_rejects(orders_df, items_df), load_date)
    api_calls_df = with_load_date(responses_df)
    warehouse.quarantine("product_calls", api_failures(api_calls_df), api_calls_df)
    warehouse.quarantine("products", product_rejects(api_calls_df), api_calls_df)
    records_df = feedback.get_archived_records(
        *read("feedback_files", "feedback_records")
    )
    quarantine_corrupt_records(records_df, warehouse, load_date)


def check_volumes(warehouse: Warehouse) -> None:
    """Write alerts for days with a missing load or an unusually low or high row count to alerts/load_volumes."""
    store_volume_alerts(warehouse.orders.read(), warehouse.feedback.read(), warehouse)


def query(
    warehouse: Warehouse,
    query_name: str,
    as_of: date | None = None,
    extract: str | None = None,
    show: int = 0,
) -> None:
    """Run an audit, report or model against the warehouse or an extract, and write the output to results/NAME."""
    spark = warehouse.spark
    query_fn = QUERIES[query_name]
    source_dir = extract or warehouse.root
    date_params = {*inspect.signature(query_fn).parameters} & {
        "load_date",
        "load_dates",
        *DAYS_BEFORE_LAST_LOAD,
    }
    date_kwargs = {
        name: _resolve_query_date(spark, source_dir, name, as_of)
        for name in date_params
    }
    target_path = warehouse.path(f"results/{query_name}")
    result_df = replace_table(query_fn(spark, source_dir, **date_kwargs), target_path)
    log.info("Stored %s in %s", query_name, target_path)
    if show:
        result_df.show(show)


def stream(
    warehouse: Warehouse,
    stream_name: str,
    inputs: list[str],
    every: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Run a streaming query that updates streams/NAME from new files in the input folders."""
    table_cls, readers = STREAMS[stream_name]
    if len(inputs) != len(readers):
        raise ValueError(
            f"the stream {stream_name} reads {len(readers)} folders, not {len(inputs)}"
        )
    spark = warehouse.spark
    path = warehouse.path(f"streams/{stream_name}")
    input_dfs = [
        read(spark, folder, max_bytes_per_batch=max_bytes_per_batch)
        for read, folder in zip(readers, inputs)
    ]
    table_cls(spark, f"{path}/table").follow(
        *input_dfs, Progress(f"{path}/progress", every)
    ).awaitTermination()


def _read_source_table(
    warehouse: Warehouse, extract: str | None, table: str
) -> DataFrame:
    if extract:
        return read_table_all_columns(warehouse.spark, extract, f"src_{table}")
    return extraction.scan_table(warehouse.spark, Database.from_environment(), table)


def _read_orders_since(
    warehouse: Warehouse,
    extract: str | None,
    watermark: date | None,
    overlap_days: int = 0,
) -> list[DataFrame]:
    if extract:
        return [
            _read_source_table(warehouse, extract, table)
            for table in ("orders", "order_items")
        ]
    return list(
        extraction.extract_since(
            warehouse.spark, Database.from_environment(), watermark, overlap_days
        )
    )


def _read_incremental_orders(
    warehouse: Warehouse,
    load_date: date,
    extract: str | None,
    overlap_days: int,
    by_last_change: bool,
) -> list[DataFrame]:
    if extract:
        return _read_orders_since(warehouse, extract, None)
    if by_last_change:
        changes_df = orders.get_pending_changes(
            _read_source_table(warehouse, None, "orders"), warehouse, load_date
        )
        return list(
            extraction.extract_from_first(changes_df, Database.from_environment())
        )
    return _read_orders_since(
        warehouse,
        None,
        warehouse.watermarks.before(orders.ORDERS, load_date),
        overlap_days,
    )


def _get_catalogue_responses(
    warehouse: Warehouse,
    load_date: date,
    extract: str | None,
    url: str | None,
    attempts: int,
    empty_page_ends: bool,
) -> DataFrame:
    if url:
        service = build_web_service(url, http_transport(), empty_page_ends)
        catalogue = products.fetch_whole_catalogue(
            service, warehouse, [load_date], attempts
        )
        if catalogue.incomplete_days:
            raise ConnectionError(
                f"the catalogue of {load_date} is incomplete; a rerun keeps the pages that came"
            )
        return catalogue.responses
    if extract:
        return read_table(warehouse.spark, extract, "product_responses")
    raise ValueError("the catalogue needs the product service's URL or an extract")


def _resolve_query_date(
    spark: SparkSession, source_dir: str, param_name: str, as_of: date | None
) -> date | list[date]:
    """Resolve a query date to ``as_of``, defaulting to today for load dates or else an offset from the latest load."""
    query_date = as_of or datetime.now(UTC).date()
    if as_of is None and param_name in DAYS_BEFORE_LAST_LOAD:
        last_load_date = (
            high_watermark(read_table(spark, source_dir, "stg_orders"), "part_dt")
            or query_date
        )
        query_date = last_load_date - timedelta(DAYS_BEFORE_LAST_LOAD[param_name])
    return {
        "load_dates": [query_date],
        "since": datetime.combine(query_date, time.min),
    }.get(param_name, query_date)
