"""Community-based recommendations of products that a customer has not ordered yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.communities import find_communities
from salesflow.operators.dedup import top_per_key
from salesflow.operators.joins import skew_join
from salesflow.operators.ranking import rank_rows
from salesflow.operators.rows import require_keys
from salesflow.plans.current import get_current_lines
from salesflow.storage import materialize

# Weight of the global popularity prior, equivalent to this many customers in each community.
SHOP_WEIGHT = 20
RANKS_PER_ROW = 4096

_RANKING_KEYS = ["is_shop_wide", "community"]


def recommend_products(
    staged_orders: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products for each customer with orders before ``cutoff``.

    Customers are grouped into communities by purchase history. A product's score is its buyer count in the
    customer's community plus a prior based on its global popularity.

    Customers are never scored against the full catalogue. A customer with n products needs only the top
    ``n + top_k`` entries of their community's ranking and of the global ranking: any product below that in
    both is outranked by ``top_k`` others. The result is exact, and the cost is linear in the number of purchases.
    """
    lines = get_current_lines(staged_orders).filter(
        F.col("order_date").cast("date") < cutoff
    )
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    memberships = find_communities(purchases, "customer_id", "product_id")
    score_order = [F.desc("score"), F.asc("product_id")]
    rankings = rank_rows(
        _score_products(purchases, memberships), _RANKING_KEYS, score_order, "place"
    )
    # Spark underestimates exploded rows and would broadcast the candidate ranks; a left join prevents that.
    candidates = (
        skew_join(
            _candidate_ranks(memberships, top_k),
            rankings,
            [*_RANKING_KEYS, "place"],
            "left",
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    top_products = top_per_key(
        candidates, ["customer_id"], score_order, top_k, "pick_no"
    )
    return require_keys(top_products, ["product_id"]).select(
        "customer_id", "pick_no", "product_id"
    )


def _score_products(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Score each product globally and within each community that purchased it."""
    customer_count = memberships.agg(F.count("*")).scalar()
    popularity = purchases.groupBy("product_id").count()
    popularity = popularity.select(
        "product_id", (SHOP_WEIGHT * F.col("count") / customer_count).alias("score")
    )
    buyer_counts = (
        skew_join(purchases, memberships, ["customer_id"])
        .groupBy("community", "product_id")
        .count()
    )
    community_scores = skew_join(buyer_counts, popularity, ["product_id"]).select(
        F.lit(False).alias("is_shop_wide"),
        "community",
        "product_id",
        (F.col("count") + F.col("score")).alias("score"),
    )
    return community_scores.unionByName(
        popularity.withColumns({"is_shop_wide": F.lit(True), "community": F.lit(0)})
    )


def _candidate_ranks(memberships: DataFrame, top_k: int) -> DataFrame:
    """Generate one row per customer, ranking and rank. Long rank ranges are chunked and repartitioned to avoid skew."""
    max_rank = F.col("degree") + top_k
    chunk_start = F.col("first_place")
    return (
        memberships.withColumn(
            "first_place",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW))),
        )
        .repartition("customer_id", chunk_start)
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
        .withColumn("is_shop_wide", F.explode(F.lit([False, True])))
        .withColumn(
            "community", F.when(F.col("is_shop_wide"), 0).otherwise(F.col("community"))
        )
        .select("customer_id", *_RANKING_KEYS, "place")
    )
