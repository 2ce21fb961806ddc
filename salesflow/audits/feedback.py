"""Audits of feedback files and staged feedback."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.concurrency import run_concurrently
from salesflow.functions.dates import date_series, normalize_date
from salesflow.functions.text import SYMBOL
from salesflow.operators.joins import skew_join
from salesflow.operators.rows import require_keys
from salesflow.plans.current import current_orders
from salesflow.plans.feedback import (
    FEEDBACK_SERIES,
    get_archived_records,
    filter_daily_files,
    parse_feedback,
    parse_valid_feedback,
    parse_rating,
)
from salesflow.plans.warehouse import Warehouse
from salesflow.schemas import FEEDBACK_CSV_COLUMNS
from salesflow.sources.daily_files import LOOKBACK_DAYS


def quarantine_corrupt_records(
    records: DataFrame, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Write valid records to the raw table, quarantine corrupt ones, and return the quarantined records."""
    corrupt = require_keys(parse_feedback(records), ["reason"]).select(
        "filename", "record_text", "reason"
    )
    valid = parse_valid_feedback(records).select(
        *FEEDBACK_CSV_COLUMNS, "filename", "file_date"
    )
    rejects, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("feedback_records", corrupt, load_date),
        lambda: warehouse.table("raw/feedback", valid.schema).replace_day(
            valid, load_date
        ),
    )
    return rejects


def file_gaps(
    files: DataFrame, records: DataFrame, watermark: date | None, load_date: date
) -> DataFrame:
    """Classify each daily file expected since ``watermark`` as ``on_time``, ``late`` or ``missing``.

    Days that are not ``in_lookback`` are too old for the batch load and need a backfill.
    """
    lookback_start = F.lit(load_date - timedelta(LOOKBACK_DAYS))
    start_date = (
        lookback_start if watermark is None else F.date_add(F.lit(watermark), 1)
    )
    file_date = F.col("file_date")
    expected_files = (
        files.sparkSession.range(1, numPartitions=1)
        .select(date_series(start_date, F.lit(load_date)).alias("file_date"))
        .withColumn("filename", FEEDBACK_SERIES.name_of(file_date))
    )
    record_counts = (
        records.filter(F.col("record_text") != "").groupBy("filename").count()
    )
    file_state = (
        F.when(F.isnull("arrived_at"), "missing")
        .when(F.col("arrived_at").cast("date") > file_date, "late")
        .otherwise("on_time")
    )
    return expected_files.join(
        files.join(record_counts, "filename", "left"), "filename", "left"
    ).select(
        file_date,
        "filename",
        (file_date >= lookback_start).alias("in_lookback"),
        file_state.alias("file_state"),
        "arrived_at",
        F.coalesce("count", F.lit(0)).alias("record_count"),
    )


def quality_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records flagged by each validation and cleaning rule per daily file. A record may match several."""
    is_well_formed = F.isnull("reason")
    quality_checks = {
        "missing_ids": F.isnull("order_id") | F.isnull("customer_id"),
        "bad_ratings": parse_rating(F.col("rating")).isNull(),
        "bad_dates": normalize_date(F.col("feedback_date")).isNull(),
        "missing_texts": F.isnull("feedback_text"),
        "altered_texts": F.col("feedback_text").rlike(SYMBOL),
    }
    order_metrics = {
        "record_count": F.count("*"),
        "corrupt": F.count_if(~is_well_formed),
        "duplicates": F.greatest(F.count_if(is_well_formed) - 1, F.lit(0)),
        **{
            name: F.count_if(is_well_formed & condition)
            for name, condition in quality_checks.items()
        },
    }
    file_counts = (
        parse_feedback(get_archived_records(files, records))
        .groupBy("filename", "order_id")
        .agg(*[metric.alias(name) for name, metric in order_metrics.items()])
        .groupBy("filename")
        .agg(*[F.sum(name).alias(name) for name in order_metrics])
    )
    return (
        filter_daily_files(files)
        .select("filename")
        .join(file_counts, "filename", "left")
        .fillna(0)
    )


def unmatched_feedback(
    staged_orders: DataFrame, staged_feedback: DataFrame
) -> DataFrame:
    """Return staged feedback that has no matching order in the fact table, with the ``reason``."""
    customers = current_orders(staged_orders).select(
        "order_id", F.col("customer_id").alias("order_customer_id")
    )
    reason = (
        F.when(F.isnull("order_id") | F.isnull("customer_id"), "missing_id")
        .when(F.isnull("order_customer_id"), "unknown_order")
        .when(F.col("order_customer_id") != F.col("customer_id"), "other_customer")
    )
    validated = skew_join(staged_feedback, customers, ["order_id"], "left").select(
        "order_id",
        "customer_id",
        "filename",
        "part_dt",
        reason.alias("reason"),
        "order_customer_id",
    )
    return require_keys(validated, ["reason"])
