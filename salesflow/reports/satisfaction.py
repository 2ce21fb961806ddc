"""Customer satisfaction reports: product ratings and words associated with low ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numbers import null_outside_range
from salesflow.functions.text import words
from salesflow.operators.joins import skew_join
from salesflow.plans.current import (
    FEEDBACK_KEYS,
    get_current_feedback,
    get_current_lines,
)
from salesflow.plans.feedback import HIGHEST_RATING, LOWEST_RATING, NO_FEEDBACK

LOW_RATING = 2


def summarize_product_ratings(
    staged_orders: DataFrame, staged_feedback: DataFrame
) -> DataFrame:
    """Aggregate purchases, feedback and ratings by product. Feedback is attributed to every product in the order."""
    purchases_df = (
        get_current_lines(staged_orders).select(*FEEDBACK_KEYS, "product_id").distinct()
    )
    feedback_df = get_current_feedback(staged_feedback).select(
        *FEEDBACK_KEYS, "part_dt", _valid_rating().alias("rating")
    )
    return (
        skew_join(purchases_df, feedback_df, FEEDBACK_KEYS, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count("part_dt").alias("with_feedback"),
            F.count("rating").alias("rated"),
            F.count_if(F.col("rating") <= LOW_RATING).alias("low_rated"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def complaint_words(staged_feedback: DataFrame, min_mentions: int = 5) -> DataFrame:
    """Compute rating statistics and low-rating lift for each word in at least ``min_mentions`` rated texts."""
    rated_df = get_current_feedback(staged_feedback).filter(
        _valid_rating().isNotNull() & (F.col("feedback_text") != NO_FEEDBACK)
    )
    is_low_rating = F.col("rating") <= LOW_RATING
    baseline_low_share = rated_df.agg(F.avg(is_low_rating.cast("double"))).scalar()
    return (
        rated_df.select(
            "rating",
            F.explode(F.array_distinct(words(F.col("feedback_text")))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(is_low_rating).alias("low_mentions"),
            F.avg("rating").alias("mean_rating"),
        )
        .filter(F.col("mentions") >= min_mentions)
        .withColumn(
            "low_lift",
            F.try_divide(F.col("low_mentions") / F.col("mentions"), baseline_low_share),
        )
    )


def _valid_rating() -> Column:
    return null_outside_range(F.col("rating"), LOWEST_RATING, HIGHEST_RATING)
