"""Audits of load runs and fact table completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.audits.orders import validate_items, validate_orders
from salesflow.functions.dates import date_series, format_date
from salesflow.operators.dedup import (
    first_per_key,
    descending_nulls_last,
    ascending_nulls_last,
)
from salesflow.operators.joins import flag_matches
from salesflow.operators.rows import union_batches
from salesflow.plans.current import FEEDBACK_KEYS, get_current_feedback, current_orders
from salesflow.plans.feedback import (
    FEEDBACK,
    FEEDBACK_SERIES,
    get_archived_records,
    parse_feedback,
)
from salesflow.plans.orders import ORDERS
from salesflow.plans.products import catalogue_records
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.parquet import replace_table
from salesflow.sources.responses import with_failure_reason

BASELINE_DAYS = 7
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5


def watermark_audit(
    staged_orders: DataFrame, staged_feedback: DataFrame, state: DataFrame
) -> DataFrame:
    """Check each load's saved watermark against its staged rows: ``ok``, ``wrong``, ``not_saved`` or ``no_data``."""
    saved = state.filter(F.col("table_name").isin(ORDERS, FEEDBACK)).withColumnRenamed(
        "watermark", "saved_watermark"
    )
    finding = (
        F.when(F.col("staged_rows") == 0, "no_data")
        .when(F.isnull("saved_watermark"), "not_saved")
        .when(
            F.col("saved_watermark") != format_date(F.col("expected_watermark")),
            "wrong",
        )
        .otherwise("ok")
    )
    loads = _summarize_loads(staged_orders, staged_feedback)
    return (
        loads.join(saved, ["table_name", "load_date"], "full")
        .fillna(0)
        .withColumn("finding", finding)
    )


def volume_alerts(staged_orders: DataFrame, staged_feedback: DataFrame) -> DataFrame:
    """Compare daily row counts with the median of the previous seven days: ``ok``, ``missing``, ``low`` or ``high``.

    The window functions run on data aggregated to one row per table and day.
    """
    daily_window = Window.partitionBy("table_name").orderBy("load_date")
    load_date = F.col("load_date")
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    daily_counts = (
        _summarize_loads(staged_orders, staged_feedback)
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead(load_date).over(daily_window), 1), load_date),
        )
        .withColumn("day", date_series(load_date, F.col("until")))
        .select(
            "table_name",
            F.col("day").alias("load_date"),
            F.when(F.col("day") == load_date, F.col("staged_rows"))
            .otherwise(0)
            .alias("row_count"),
        )
    )
    trailing_counts = F.sort_array(
        F.collect_list(row_count).over(daily_window.rowsBetween(-BASELINE_DAYS, -1))
    )
    alert = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline * LOW_VOLUME, "low")
        .when(row_count > baseline * HIGH_VOLUME, "high")
        .otherwise("ok")
    )
    median = F.when(
        F.size(trailing_counts) == BASELINE_DAYS,
        F.get(trailing_counts, BASELINE_DAYS // 2),
    )
    return daily_counts.withColumn("baseline", median).withColumn("alert", alert)


def store_volume_alerts(
    staged_orders: DataFrame, staged_feedback: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write `volume_alerts` to an audit table and its anomalies to an alerts table. Return the full audit table."""
    volumes = replace_table(
        volume_alerts(staged_orders, staged_feedback),
        warehouse.path("audits/load_volumes"),
    )
    replace_table(
        volumes.filter(F.col("alert") != "ok"), warehouse.path("alerts/load_volumes")
    )
    return volumes


def fact_coverage(
    staged_orders: DataFrame, staged_products: DataFrame, staged_feedback: DataFrame
) -> DataFrame:
    """Report product, feedback and rating coverage and the number of late-arriving orders per order date."""
    first_loads = staged_orders.groupBy("order_id").agg(
        F.min("part_dt").alias("first_load")
    )
    ratings = get_current_feedback(staged_feedback).select(
        *FEEDBACK_KEYS, F.isnotnull("rating").alias("is_rated")
    )
    orders = (
        current_orders(staged_orders)
        .join(first_loads, "order_id")
        .join(ratings, list(FEEDBACK_KEYS), "left")
    )
    return (
        flag_matches(orders, staged_products, ["product_id"], "is_listed")
        .withColumn("order_day", F.col("order_date").cast("date"))
        .groupBy("order_day")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_listed").alias("with_product"),
            F.count("is_rated").alias("with_feedback"),
            F.count_if("is_rated").alias("with_rating"),
            F.count_if(F.col("first_load") > F.col("order_day")).alias("loaded_late"),
        )
    )


def control_totals(
    orders: DataFrame,
    items: DataFrame,
    responses: DataFrame,
    files: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Count each source's accepted rows and its rejected rows by reason.

    The counts sum to the source's total row count, so every row is accounted for. Archived feedback records that
    no load reads are reported as ``unlisted_file``, ``stray_file`` (the filename does not match the daily pattern)
    or ``empty_record``.
    """
    skip_reason = (
        F.when(~F.col("is_listed"), "unlisted_file")
        .when(FEEDBACK_SERIES.date_of(F.col("filename")).isNull(), "stray_file")
        .when(F.col("record_text") == "", "empty_record")
    )
    skipped = (
        flag_matches(records, files, ["filename"], "is_listed")
        .select(skip_reason.alias("reason"))
        .dropna()
    )
    validated_by_source = {
        "orders": validate_orders(orders, items),
        "order_items": validate_items(orders, items),
        "product_calls": with_failure_reason(responses),
        "products": catalogue_records(responses),
        "feedback": parse_feedback(get_archived_records(files, records))
        .select("reason")
        .union(skipped),
    }
    outcomes = union_batches(
        df.select(
            F.lit(name).alias("source"),
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        )
        for name, df in validated_by_source.items()
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("source"))
    return (
        outcomes.groupBy("source", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", share)
    )


def load_lag(staged_orders: DataFrame) -> DataFrame:
    """Count orders by order month and by the lag in days between the order date and the first load.

    ``share_loaded`` is the cumulative fraction of orders loaded within that lag. It shows how long daily figures
    stay provisional and how many days of overlap an incremental load needs. The order date is taken from the
    first load, since later corrections do not reflect ingestion latency.
    """
    order_day = F.col("order_date").cast("date")
    count = F.col("order_count")
    window = Window.partitionBy("order_month")
    return (
        first_per_key(
            staged_orders,
            ["order_id"],
            ascending_nulls_last("part_dt") + descending_nulls_last("order_date"),
        )
        .withColumns(
            {
                "order_month": F.trunc(order_day, "month"),
                "lag_days": F.datediff("part_dt", order_day),
            }
        )
        .groupBy("order_month", "lag_days")
        .agg(F.count("*").alias("order_count"))
        .withColumn(
            "share_loaded",
            F.sum(count).over(window.orderBy("lag_days")) / F.sum(count).over(window),
        )
    )


def _summarize_loads(staged_orders: DataFrame, staged_feedback: DataFrame) -> DataFrame:
    """Return the staged row count and expected watermark for each table and non-empty load."""

    def summarize_table(
        table_name: str, staged: DataFrame, watermark_col: Column
    ) -> DataFrame:
        return staged.groupBy(
            F.lit(table_name).alias("table_name"), F.col("part_dt").alias("load_date")
        ).agg(
            F.count("*").alias("staged_rows"),
            F.max(watermark_col).cast("date").alias("expected_watermark"),
        )

    return summarize_table(ORDERS, staged_orders, F.col("order_date")).unionByName(
        summarize_table(FEEDBACK, staged_feedback, F.col("part_dt"))
    )
