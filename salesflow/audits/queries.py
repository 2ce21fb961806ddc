"""Audit queries over a data extract. Queries that quarantine rows write them to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesflow.audits import catalogue, feedback, loads, orders
from salesflow.plans.feedback import FEEDBACK, get_archived_records
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.watermarks import read_watermark
from salesflow.sources.extract import DEFAULT_LOAD_DATE, read_table, read_tables

ORDER_DATABASE = ("src_orders", "src_order_items", "src_customers", "src_payments")


def order_rejects(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Quarantine invalid source orders and return them with their rejection reasons."""
    rejects = orders.order_rejects(
        *read_tables(spark, sf_dir, "src_orders", "src_order_items")
    )
    return Warehouse.scratch(spark).quarantine("orders", rejects, load_date)


def order_item_rejects(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Quarantine invalid order items and return them with their rejection reasons."""
    rejects = orders.item_rejects(
        *read_tables(spark, sf_dir, "src_orders", "src_order_items")
    )
    return Warehouse.scratch(spark).quarantine("order_items", rejects, load_date)


def order_total_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose stated total does not match the sum of their items."""
    return orders.total_mismatches(
        *read_tables(spark, sf_dir, "src_orders", "src_order_items")
    )


def payment_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each order's total with its captured and refunded payments."""
    return orders.payment_reconciliation(
        *read_tables(spark, sf_dir, "src_orders", "src_payments")
    )


def source_warehouse_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each source order with its staged version."""
    return orders.source_warehouse_diff(
        *read_tables(spark, sf_dir, "src_orders", "stg_orders")
    )


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew for every column in the order database."""
    return orders.column_profile(
        {name: read_table(spark, sf_dir, name) for name in ORDER_DATABASE}
    )


def infer_catalogue_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields and types of each catalogue load."""
    return catalogue.infer_field_types(read_table(spark, sf_dir, "product_responses"))


def stale_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ordered products missing from the latest catalogue load."""
    return catalogue.stale_products(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product")
    )


def price_at_order_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each order line with the catalogue as of its order date."""
    return catalogue.price_at_order_time(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product")
    )


def corrupt_csv_records(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Quarantine and return corrupt feedback records. Well-formed records are written to a separate table."""
    records = get_archived_records(
        *read_tables(spark, sf_dir, "feedback_files", "feedback_records")
    )
    return feedback.quarantine_corrupt_records(
        records, Warehouse.scratch(spark), load_date
    )


def feedback_file_gaps(
    spark: SparkSession, sf_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """List the feedback files expected since the watermark, flagging those that are late or missing."""
    files, records, state = read_tables(
        spark, sf_dir, "feedback_files", "feedback_records", "load_state"
    )
    return feedback.file_gaps(
        files, records, read_watermark(state, FEEDBACK, load_date), load_date
    )


def feedback_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records flagged by each validation and cleaning rule per daily file."""
    return feedback.quality_report(
        *read_tables(spark, sf_dir, "feedback_files", "feedback_records")
    )


def unmatched_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged feedback that has no matching order."""
    return feedback.unmatched_feedback(
        *read_tables(spark, sf_dir, "stg_orders", "stg_feedback")
    )


def watermark_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each load's saved watermark against its staged rows."""
    return loads.watermark_audit(
        *read_tables(spark, sf_dir, "stg_orders", "stg_feedback", "load_state")
    )


def load_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's load volume with the previous seven days and write anomalies to an alerts table."""
    staged = read_tables(spark, sf_dir, "stg_orders", "stg_feedback")
    return loads.store_volume_alerts(*staged, Warehouse.scratch(spark))


def order_fact_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fact table completeness per order date."""
    return loads.fact_coverage(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product", "stg_feedback")
    )


def load_control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each source's accepted rows and its rejected rows by reason."""
    sources = (
        "src_orders",
        "src_order_items",
        "product_responses",
        "feedback_files",
        "feedback_records",
    )
    return loads.control_totals(*read_tables(spark, sf_dir, *sources))


def order_load_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of ingestion lag, in days, per order month."""
    return loads.load_lag(read_table(spark, sf_dir, "stg_orders"))
