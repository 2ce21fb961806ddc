"""Approximate reports based on bounded-size sketches that are built per task and then merged."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import format_date, time_partition
from salesflow.operators.rows import require_keys
from salesflow.plans.current import get_current_lines, current_orders
from salesflow.schemas import MONEY
from salesflow.sinks.keyed import KeyedTable

ALL_TIME = "all"

# 2^14 registers: at most 16 KB per day, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# About 25,000 values per KLL sketch, for a rank error near 0.04 percentage points.
QUANTILE_SKETCH_K = 8192

# Counters tracked per top-k slot. Keeps the count error below a tenth of the requested minimum share.
COUNTERS_PER_PLACE = 22


class BuyerSketches:
    """Persisted daily HyperLogLog sketches that can be merged to estimate distinct buyers over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, "order_day date, sketch binary", ["order_day"]
        )

    def add(self, staged_orders: DataFrame) -> None:
        """Merge staged orders into the sketches for their order dates. Replaying a load does not double-count."""
        new_sketches_df = staged_orders.groupBy(
            F.col("order_date").cast("date").alias("order_day")
        ).agg(F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"))
        sketches_by_day = (
            self.table.read().unionByName(new_sketches_df).groupBy("order_day")
        )
        self.table.overwrite(
            sketches_by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def buyers(self) -> DataFrame:
        """Estimate distinct ``buyers`` per ``period``: daily, monthly and all time."""
        day = format_date(F.col("order_day"))
        periods = F.explode(
            F.array(day, F.substring_index(day, "-", 2), F.lit(ALL_TIME))
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return (
            self.table.read()
            .withColumn("period", periods)
            .groupBy("period")
            .agg(estimate.alias("buyers"))
        )


def order_value_quantiles(
    staged_orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the order ``total_amount``, per month and over all time.

    The sketch stores integer cents, so every estimate exactly matches an actual order total.
    """
    month = F.substring_index(format_date(F.col("order_date").cast("date")), "-", 2)
    sketch = F.kll_sketch_agg_bigint(
        (F.col("total_amount") * 100).cast("bigint"), QUANTILE_SKETCH_K
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        require_keys(current_orders(staged_orders), ["total_amount"])
        .withColumn("period", F.explode(F.array(month, F.lit(ALL_TIME))))
        .groupBy("period")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "period", "order_count", F.explode("values").alias("percentile", "cents")
        )
        .withColumn("order_value", (F.col("cents") * Decimal("0.01")).cast(MONEY))
        .select("period", "percentile", "order_count", "order_value")
    )


def estimate_best_sellers(
    staged_orders: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least ``min_share`` of each month's order lines, using a frequent-items sketch.

    The threshold is 75% of ``min_share``, which leaves a margin larger than the sketch's error on both sides:
    no product above ``min_share`` is missed, and none below half of ``min_share`` is reported.
    """
    share_threshold = 0.75 * min_share
    top_k = int(1 / share_threshold) + 1
    top_products = F.expr(
        f"approx_top_k(product_id, {top_k}, {top_k * COUNTERS_PER_PLACE})"
    )
    return (
        get_current_lines(staged_orders)
        .groupBy(time_partition(F.col("order_date"), "month").alias("order_month"))
        .agg(F.count("*").alias("month_lines"), top_products.alias("leaders"))
        .select("order_month", "month_lines", F.inline("leaders"))
        .filter(F.col("count") >= F.col("month_lines") * share_threshold)
        .selectExpr(
            "order_month",
            "item AS product_id",
            "month_lines",
            "count AS estimated_lines",
        )
    )
