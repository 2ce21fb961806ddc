"""Order cancellation risk and demand forecasting."""

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.dates import date_series
from salesflow.models.logistic import fit_logistic_regression
from salesflow.operators.joins import skew_join
from salesflow.plans.current import get_current_lines, current_orders, with_category
from salesflow.plans.orders import CANCELLED
from salesflow.storage import materialize

FOLDS = 5
HOURS_PER_DAY_PART = 6

# Smoothing strength: at this many orders, a customer's cancellation rate has the same weight as the global rate.
PRIOR_ORDERS = 10

HISTORY_DAYS = 91
HALF_LIFE_DAYS = 21

# A day is an outlier (a sale or an outage) if demand is above or below its weekday baseline by more than this factor.
OUTLIER_FACTOR = 1.5


def cancellation_risk(staged_orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the cancellation ``risk`` of each order on or after ``cutoff``, training on earlier orders.

    Features are the order amount, the time of day and the customer's historical cancellation rate. That
    rate is computed out of fold to prevent target leakage.
    """
    cancelled = F.col("cancelled")
    is_past = F.col("is_past")
    fold = F.col("fold")
    orders = current_orders(staged_orders).withColumns(
        {
            "cancelled": F.col("status").eqNullSafe(CANCELLED),
            "is_past": F.col("order_date").cast("date") < cutoff,
            "fold": F.pmod(F.hash("order_id"), FOLDS),
        }
    )
    past_orders = orders.filter(is_past)
    global_rate = past_orders.agg(
        (F.count_if(cancelled) + 1) / (F.count("*") + 2)
    ).scalar()
    out_of_fold_aggs = [
        F.struct(
            F.count_if(fold != held_out).alias("orders"),
            F.count_if(cancelled & (fold != held_out)).alias("lost"),
        )
        for held_out in range(FOLDS)
    ]
    customer_stats = past_orders.groupBy("customer_id").agg(
        F.array(*out_of_fold_aggs).alias("records")
    )
    oof_stats = F.get("records", fold)
    relative_rate = (oof_stats["lost"] / global_rate + PRIOR_ORDERS) / (
        oof_stats["orders"] + PRIOR_ORDERS
    )
    features_df = materialize(
        skew_join(orders, customer_stats, ["customer_id"], "left").select(
            "order_id",
            cancelled,
            is_past,
            F.coalesce(F.log(relative_rate), F.lit(0.0)).alias("customer_record"),
            F.log1p(F.abs("total_amount")).alias("amount"),
            F.floor(F.hour("order_date") / HOURS_PER_DAY_PART).alias("day_part"),
        )
    )
    features = [
        F.col("customer_record"),
        F.coalesce("amount", F.lit(0.0)),
        F.coalesce(F.col("amount") == 0, F.lit(True)),
        *[F.col("day_part") == part for part in range(1, 24 // HOURS_PER_DAY_PART)],
    ]
    risk = fit_logistic_regression(features_df.filter(is_past), features, "cancelled")
    return features_df.filter(~is_past).select(
        "order_id", cancelled, risk.alias("risk")
    )


def demand_forecast(
    staged_orders: DataFrame, staged_products: DataFrame, start: date, horizon: int = 14
) -> DataFrame:
    """Forecast daily orders per category for ``horizon`` days from ``start``, using only earlier data.

    Weekly seasonality is estimated across all categories to reduce noise, then scaled by each category's
    recent share of demand. ``actual_orders`` is included for comparison with the forecast.
    """
    day = F.col("day")
    demand = materialize(
        with_category(get_current_lines(staged_orders), staged_products)
        .groupBy("category", F.col("order_date").cast("date").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    history = demand.filter(day < start)
    recent = history.filter(day >= start - timedelta(HISTORY_DAYS))
    baselines, weights = _estimate_weekly_seasonality(
        dict(recent.groupBy(day).sum("orders").collect()), start
    )
    weight = F.coalesce(
        F.get(F.lit(weights), F.datediff(F.lit(start), day) - 1), F.lit(0.0)
    )
    return (
        history.groupBy("category")
        .agg(F.sum(F.col("orders") * weight).alias("share"))
        .withColumn(
            "day", date_series(F.lit(start), F.lit(start + timedelta(horizon - 1)))
        )
        .join(demand, ["category", "day"], "left")
        .select(
            "category",
            day.alias("forecast_day"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            (F.col("share") * F.get(F.lit(baselines), F.weekday(day))).alias(
                "forecast_orders"
            ),
        )
    )


def _estimate_weekly_seasonality(
    totals: dict[date, int], start: date
) -> tuple[list[float], list[float]]:
    """Return the baseline total demand per weekday and a weight for each day before ``start``, latest first.

    Weights decay exponentially with age and are zero on outlier days. They are normalized so that a
    category's weighted demand equals its share of the baseline total.
    """
    num_days = (start - min(totals)).days if totals else 1
    days = [start - timedelta(age) for age in range(1, num_days + 1)]
    by_weekday = [
        [totals.get(day, 0) for day in days if day.weekday() == weekday]
        for weekday in range(7)
    ]
    baselines = [
        float(median(obs) or fmean(obs)) if obs else sum(totals.values()) / num_days
        for obs in by_weekday
    ]
    expected = [baselines[day.weekday()] for day in days]
    decay_weights = [0.5 ** (age / HALF_LIFE_DAYS) for age in range(num_days)]
    weights = [
        (
            weight
            if 0
            < baseline / OUTLIER_FACTOR
            <= totals.get(day, 0)
            <= baseline * OUTLIER_FACTOR
            else 0.0
        )
        for day, baseline, weight in zip(days, expected, decay_weights)
    ]
    weights = weights if any(weights) else decay_weights
    scale = sum(weight * baseline for weight, baseline in zip(weights, expected)) or 1.0
    return baselines, [weight / scale for weight in weights]
