"""Audits of product API responses, and of order lines against the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.json_text import json_kind, member_value
from salesflow.functions.numbers import line_total, money_sum
from salesflow.operators.joins import as_of_join, skew_join
from salesflow.operators.rows import require_keys
from salesflow.plans.current import get_current_lines, get_product_snapshots
from salesflow.plans.products import RECORD_FIELDS, catalogue_records
from salesflow.schemas import MONEY_SUM
from salesflow.sources.responses import (
    response_records,
    with_failure_reason,
    with_load_date,
)
from salesflow.storage import materialize


def api_failures(responses: DataFrame) -> DataFrame:
    """Return failed API calls with their ``reason`` and whether a later call that day ``recovered`` the page.

    Validation results are materialized without the successful response bodies, so each body is parsed only once.
    """
    is_failed = F.isnotnull("reason")
    validated = with_failure_reason(with_load_date(responses))
    calls = materialize(validated.withColumn("body", F.when(is_failed, F.col("body"))))
    sort_key = F.struct("fetched_at", "response_id")
    successes = (
        calls.filter(~is_failed)
        .groupBy("url", "part_dt")
        .agg(F.max(sort_key).alias("last_success"))
    )
    recovered = F.coalesce(F.col("last_success") > sort_key, F.lit(False)).alias(
        "recovered"
    )
    failures = skew_join(calls.filter(is_failed), successes, ["url", "part_dt"], "left")
    return failures.select(
        *responses.drop("part_dt").columns, "reason", recovered, "part_dt"
    )


def product_rejects(responses: DataFrame) -> DataFrame:
    """Return catalogue records that fail price validation, with their ``reason`` and raw JSON."""
    return require_keys(catalogue_records(responses), ["reason"]).select(
        "response_id",
        "record_no",
        "product_id",
        "reason",
        F.col("record").alias("record_json"),
        "part_dt",
    )


def infer_field_types(responses: DataFrame) -> DataFrame:
    """Count each JSON field's occurrences per load and infer the narrowest warehouse type that fits its values."""
    json_type = F.col("kind")
    record_count = F.col("count")
    warehouse_type = (
        F.when(F.every(json_type == "null"), "STRING")
        .when(F.every(json_type.isin("null", "integer")), "INTEGER")
        .when(F.every(json_type.isin("null", "integer", "float")), "FLOAT")
        .when(F.every(json_type.isin("null", "boolean")), "BOOLEAN")
        .otherwise("STRING")
    )
    return (
        response_records(responses)
        .withColumn("field_name", F.explode(F.array_distinct("field_names")))
        .withColumn(
            "value",
            member_value(
                F.col("field_names"), F.col("field_values"), F.col("field_name")
            ),
        )
        .groupBy("part_dt", "field_name", json_kind(F.col("value")).alias("kind"))
        .count()
        .groupBy("part_dt", "field_name")
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum(F.when(json_type == "null", record_count).otherwise(0)).alias(
                "null_count"
            ),
            warehouse_type.alias("warehouse_type"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*RECORD_FIELDS))
    )


def stale_products(staged_orders: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Return ordered products missing from the latest catalogue load, whose fact attributes are ``stale`` or null."""
    sales = (
        get_current_lines(staged_orders)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            money_sum(line_total(F.col("quantity"), F.col("price"))).alias("revenue"),
            F.max("order_date").alias("last_ordered"),
        )
    )
    listings = staged_products.groupBy("product_id").agg(
        F.max("part_dt").alias("last_listed")
    )
    latest_load = staged_products.agg(F.max("part_dt")).scalar()
    finding = F.when(F.isnull("last_listed"), "never_listed").when(
        F.col("last_listed") < latest_load, "stale"
    )
    audited = sales.join(listings, "product_id", "left").select(
        "product_id",
        finding.alias("finding"),
        "last_listed",
        "line_count",
        "revenue",
        "last_ordered",
    )
    return require_keys(audited, ["finding"])


def price_at_order_time(
    staged_orders: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Join each current order line to the catalogue price and stock status as of its order date."""
    lines = get_current_lines(staged_orders).select(
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        F.col("price").alias("item_price"),
    )
    snapshots = get_product_snapshots(staged_products).select(
        "product_id",
        F.col("part_dt").alias("catalogue_dt"),
        F.col("price").alias("catalogue_price"),
        "in_stock",
    )
    priced_lines = as_of_join(
        lines, snapshots, "product_id", F.col("order_date").cast("date"), "catalogue_dt"
    )
    return priced_lines.withColumn(
        "price_gap", (F.col("item_price") - F.col("catalogue_price")).cast(MONEY_SUM)
    )
