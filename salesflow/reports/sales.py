"""Sales reports by day, category, region and product, plus order status transitions. All statuses are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import time_partition
from salesflow.functions.numbers import line_total, money_sum, sum_or_zero
from salesflow.operators.dedup import first_per_key, top_per_key
from salesflow.operators.joins import skew_join
from salesflow.plans.current import (
    UNKNOWN,
    get_current_lines,
    current_orders,
    order_dedup_ordering,
    with_category,
)
from salesflow.plans.orders import CANCELLED

TRAILING_DAYS = 7


def daily_sales(staged_orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by day, with rolling 7-day and month-to-date revenue.

    Days without orders are omitted. A day is duplicated into the next month if it falls within a rolling
    window there, so that both running sums can use windows partitioned by month.
    """
    order_day = F.col("order_day")
    revenue = F.col("revenue")
    daily_df = (
        current_orders(staged_orders)
        .groupBy(_order_period("day").alias("order_day"))
        .agg(*_order_counts(), money_sum(F.col("total_amount")).alias("revenue"))
    )
    order_month = F.trunc(order_day, "month")
    window_months = F.array_distinct(
        F.array(order_month, F.trunc(F.date_add(order_day, TRAILING_DAYS - 1), "month"))
    )
    month_window = Window.partitionBy("month").orderBy(F.unix_date(order_day))
    is_order_month = F.col("month") == order_month
    return (
        daily_df.withColumn("month", F.explode(window_months))
        .withColumn(
            "revenue_7d",
            F.sum(revenue).over(month_window.rangeBetween(1 - TRAILING_DAYS, 0)),
        )
        .withColumn(
            "revenue_month_to_date",
            F.sum(F.when(is_order_month, revenue)).over(month_window),
        )
        .filter(is_order_month)
        .drop("month")
    )


def category_rollup(staged_orders: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by month and category, with subtotals for each and a grand total.

    An order belongs to one month but can span several categories. Flagging only its first category makes every
    measure additive, so the cube needs only one pre-aggregated row per month and category.
    """
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "revenue")]
    month_category_df = (
        with_category(get_current_lines(staged_orders), staged_products)
        .groupBy("order_id", _order_period("month").alias("order_month"), "category")
        .agg(*_line_sums())
        .withColumn("is_first", is_first_category)
        .groupBy("order_month", "category")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_first").alias("first_orders"),
            *sum_exprs,
        )
    )
    grain = F.get(
        F.lit(["month_category", "month", "category", "total"]),
        F.grouping_id().cast("int"),
    )
    order_count = F.when(F.grouping("category") == 0, F.sum("orders")).otherwise(
        F.sum("first_orders")
    )
    return (
        month_category_df.cube("order_month", "category")
        .agg(grain.alias("grain"), order_count.alias("order_count"), *sum_exprs)
        .select("grain", "order_month", "category", "order_count", "units", "revenue")
    )


def summarize_regional_sales(
    staged_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, customers, cancellations and revenue by month and customer sales region."""
    regions_df = customers.select("customer_id", "sales_region")
    return (
        skew_join(current_orders(staged_orders), regions_df, ["customer_id"], "left")
        .fillna({"sales_region": UNKNOWN})
        .groupBy(_order_period("month").alias("order_month"), "sales_region")
        .agg(
            *_order_counts(),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
    )


def get_top_products(
    staged_orders: DataFrame, staged_products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, breaking ties by lowest product ID."""
    sales_df = get_current_lines(staged_orders).groupBy("product_id").agg(*_line_sums())
    ordering = [F.desc("revenue"), F.asc("product_id")]
    return top_per_key(
        with_category(sales_df, staged_products),
        ["category"],
        ordering,
        top_n,
        "sales_rank",
    ).select(
        "category",
        "sales_rank",
        "product_id",
        F.col("name").alias("product_name"),
        "in_stock",
        "units",
        "revenue",
    )


def summarize_status_transitions(staged_orders: DataFrame) -> DataFrame:
    """Count order status transitions between consecutive loads, with their mean and maximum duration in days.

    Orders are first deduplicated to one row per load, which bounds the size of each window partition.
    """
    deduped_df = first_per_key(
        staged_orders, ["order_id", "part_dt"], order_dedup_ordering()
    ).fillna({"status": "UNKNOWN"})
    order_window = Window.partitionBy("order_id").orderBy("part_dt")
    return (
        deduped_df.select(
            "order_id",
            F.lag("status").over(order_window).alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff("part_dt", F.lag("part_dt").over(order_window)).alias("days"),
        )
        .filter(F.col("from_status") != F.col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def _order_period(grain: str) -> Column:
    return time_partition(F.col("order_date"), grain)


def _order_counts() -> list[Column]:
    return [
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    ]


def _line_sums() -> list[Column]:
    quantity = F.col("quantity")
    return [
        sum_or_zero(quantity).alias("units"),
        money_sum(line_total(quantity, F.col("price"))).alias("revenue"),
    ]
