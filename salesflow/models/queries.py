"""Model queries over an extract. Models with a cutoff train on earlier data and predict the period that follows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesflow.models import categories, customers, feedback, orders, recommendations
from salesflow.sources.extract import read_table, read_tables

DEFAULT_CUTOFF = date(2024, 12, 1)


def predict_missing_ratings(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict ratings from feedback text."""
    return feedback.estimate_ratings(read_table(spark, sf_dir, "stg_feedback"), cutoff)


def feedback_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recurring feedback themes with their top words, feedback count and mean rating."""
    return feedback.feedback_themes(read_table(spark, sf_dir, "stg_feedback"))


def predict_missing_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories from product names."""
    return categories.suggest_categories(read_table(spark, sf_dir, "stg_product"))


def order_cancellation_risk(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation risk of each order placed on or after ``cutoff``."""
    return orders.cancellation_risk(read_table(spark, sf_dir, "stg_orders"), cutoff)


def category_demand_forecast(
    spark: SparkSession, sf_dir: str, start: date = date(2024, 12, 18)
) -> DataFrame:
    """Forecast two weeks of daily orders per category."""
    return orders.demand_forecast(
        *read_tables(spark, sf_dir, "stg_orders", "stg_product"), start
    )


def repeat_purchase_propensity(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering again in the next month."""
    return customers.repeat_propensity(read_table(spark, sf_dir, "stg_orders"), cutoff)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.customer_segments(read_table(spark, sf_dir, "stg_orders"))


def product_recommendations(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer that they have not ordered yet."""
    return recommendations.recommend_products(
        read_table(spark, sf_dir, "stg_orders"), cutoff
    )
