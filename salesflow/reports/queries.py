"""Entry points that run each report against an extract."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans.warehouse import Warehouse
from salesflow.reports import (
    baskets,
    customers,
    payments,
    sales,
    satisfaction,
    sketches,
)
from salesflow.sources.extract import read_table, read_tables


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize orders, customers and revenue per day, with trailing-week and month-to-date revenue."""
    return sales.daily_sales(read_table(spark, sf_dir, "stg_orders"))


def category_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up sales by month and category, with subtotals and a grand total."""
    return sales.category_rollup(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product")
    )


def regional_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize monthly orders, cancellations and revenue by sales region."""
    return sales.summarize_regional_sales(
        *read_tables(spark, sf_dir, "stg_orders", "src_customers")
    )


def top_products_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.get_top_products(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product")
    )


def order_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize order status transitions between loads."""
    return sales.summarize_status_transitions(read_table(spark, sf_dir, "stg_orders"))


def payment_method_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize monthly attempts, failures, captured amounts and refunds by payment method."""
    return payments.summarize_payment_methods(read_table(spark, sf_dir, "src_payments"))


def customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(read_table(spark, sf_dir, "stg_orders"))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts, defined by first order week."""
    return customers.cohort_retention(read_table(spark, sf_dir, "stg_orders"))


def duplicate_customer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared email addresses or phone numbers."""
    return customers.find_duplicate_groups(read_table(spark, sf_dir, "src_customers"))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    return baskets.find_product_pairs(read_table(spark, sf_dir, "stg_orders"))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    return baskets.find_frequent_product_sets(read_table(spark, sf_dir, "stg_orders"))


def product_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize customer ratings per product."""
    return satisfaction.summarize_product_ratings(
        *read_tables(spark, sf_dir, "stg_orders", "stg_feedback")
    )


def complaint_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how strongly each word in the feedback is associated with low ratings."""
    return satisfaction.complaint_words(read_table(spark, sf_dir, "stg_feedback"))


def approx_distinct_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall from persisted daily sketches."""
    buyer_sketches = sketches.BuyerSketches(
        spark, Warehouse.scratch(spark).path("summaries/daily_buyers")
    )
    buyer_sketches.add(read_table(spark, sf_dir, "stg_orders"))
    return buyer_sketches.buyers()


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate order value percentiles per month and overall."""
    return sketches.order_value_quantiles(read_table(spark, sf_dir, "stg_orders"))


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each month's most ordered products without keeping a count for every product."""
    return sketches.estimate_best_sellers(read_table(spark, sf_dir, "stg_orders"))
