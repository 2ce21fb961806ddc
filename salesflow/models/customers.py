"""Repeat-purchase propensity and RFM customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.concurrency import run_concurrently
from salesflow.models.logistic import fit_logistic_regression
from salesflow.plans.current import current_orders
from salesflow.reports.customers import compute_customer_totals
from salesflow.storage import materialize

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
SEGMENT_SEEDS = (1, 2, 3)


def repeat_propensity(
    staged_orders: DataFrame, cutoff: date, horizon_days: int = 31
) -> DataFrame:
    """Predict the probability that each customer with orders before ``cutoff`` reorders within ``horizon_days`` of it.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed before the
    cutoff. Later orders are used only to compute ``ordered_again`` for evaluation.
    """
    as_of, age = F.col("as_of"), F.col("age")
    customers = materialize(
        current_orders(staged_orders)
        .withColumn(
            "as_of", F.explode(F.lit([cutoff - timedelta(horizon_days), cutoff]))
        )
        .withColumn("age", F.datediff(as_of, F.col("order_date").cast("date")))
        .groupBy("customer_id", as_of)
        .agg(
            F.count_if(age > 0).alias("past_orders"),
            F.count_if(age.between(1, horizon_days)).alias("recent_orders"),
            F.min(F.when(age > 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = (
        F.col("days_since_last")
        * F.col("past_orders")
        / (F.col("days_since_first") + horizon_days)
    )
    features = [
        F.log("past_orders"),
        F.log1p("recent_orders"),
        F.log1p(expected_orders),
        F.log("days_since_first"),
    ]
    propensity = fit_logistic_regression(
        customers.filter(as_of < cutoff), features, "ordered_again"
    )
    return customers.filter(as_of == cutoff).select(
        "customer_id", "past_orders", "ordered_again", propensity.alias("propensity")
    )


def customer_segments(staged_orders: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and spending, each log-transformed and standardized."""
    totals = materialize(compute_customer_totals(staged_orders))
    last_day = totals.agg(F.max("last_order_day")).first()[0]
    recency = F.datediff(F.lit(last_day), "last_order_day").alias("recency_days")
    customers = totals.select("customer_id", recency, "order_count", "revenue")
    if last_day is None:
        return customers.withColumn("segment", F.lit(0))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in customers.columns[1:]
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*_standardize(customers, log_features)))
    )
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
        for seed in SEGMENT_SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *[lambda kmeans=kmeans: kmeans.fit(features_df) for kmeans in estimators]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardize(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale ``columns`` to zero mean and unit variance over ``df``. Constant columns become 0."""
    moments = df.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in columns]
    ).first()
    return [
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(columns, moments)
    ]
