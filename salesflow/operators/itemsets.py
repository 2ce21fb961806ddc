"""Exact frequent pair and itemset mining.

The input has one row per distinct ``basket`` and ``item`` and is read several times, so it should be
materialized. Baskets are never collected in full, dropped or truncated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.dedup import top_per_key
from salesflow.operators.joins import skew_join
from salesflow.operators.rows import union_batches
from salesflow.storage import materialize

# A basket with more items than this is considered large and is split into blocks of about this size.
BLOCK_ITEMS = 32
MAX_DEFERRED_BASKETS = 16

# An item that appears in at most this many large baskets defers all of them.
FEW_BASKETS = 6


def frequent_pairs(
    items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in at least ``min_support`` baskets, with per-item and joint support.

    Generating all pairs in a large basket is quadratic and rarely necessary: a frequent pair shares more than
    ``min_support - 1`` baskets, so each item can defer that many of its largest baskets and every frequent pair
    is still generated from another basket. Two items are not paired in a basket that both have deferred; those
    co-occurrences are added afterwards by intersecting their short deferred lists, which keeps the counts exact.

    An item in only a few large baskets defers all of them. Candidate pairs of such items come instead from
    pairwise basket intersections, which are much smaller than the baskets.
    """
    defer_limit = min(min_support - 1, MAX_DEFERRED_BASKETS)
    defer_all_limit = max(defer_limit, FEW_BASKETS) if defer_limit else 0
    large_baskets = (
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_items)
    )
    with_size = skew_join(items, materialize(large_baskets), ["basket"], "left")
    size_order = [F.desc("size"), F.asc("basket")]
    largest = top_per_key(
        with_size.filter(F.isnotnull("size")),
        ["item"],
        size_order,
        defer_all_limit + 1,
        "place",
    )
    baskets = F.sort_array(F.collect_list(F.struct("place", "basket")))["basket"]
    deferred_baskets = F.when(F.size(baskets) <= defer_all_limit, baskets).otherwise(
        F.slice(baskets, 1, defer_limit)
    )
    frequent_items = materialize(
        items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
        .join(
            largest.groupBy("item").agg(deferred_baskets.alias("set_aside")),
            "item",
            "left",
        )
    )
    basket_items = skew_join(with_size, frequent_items, ["item"]).select(
        "basket",
        "item",
        F.coalesce(F.array_contains("set_aside", F.col("basket")), F.lit(False)).alias(
            "is_aside"
        ),
        F.coalesce(F.array_size("set_aside"), F.lit(0)).alias("aside_count"),
        F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1)).alias("blocks"),
    )
    pairs = (
        _pair_cooccurrences(basket_items, weight=1)
        .union(
            _pair_cooccurrences(
                _build_overlap_baskets(frequent_items, min_support, block_items),
                weight=0,
            )
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("count"), F.min("most_aside").alias("most_aside"))
        .filter(F.col("count") + F.col("most_aside") >= min_support)
    )
    for side in "ab":
        item_stats = frequent_items.toDF(
            *[f"{name}_{side}" for name in frequent_items.columns]
        )
        pairs = skew_join(pairs, item_stats, [f"item_{side}"])
    deferred_count = F.coalesce(
        F.array_size(F.array_intersect("set_aside_a", "set_aside_b")), F.lit(0)
    )
    pair_support = pairs.select(
        "item_a",
        "item_b",
        (F.col("count") + deferred_count).alias("support"),
        "support_a",
        "support_b",
    )
    return pair_support.filter(F.col("support") >= min_support)


def frequent_sets(
    items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return all itemsets of size two or more in at least ``min_support`` baskets, as sorted ``items`` and ``support``.

    Each itemset is grown from its least frequent item, one item per iteration. A branch is an itemset prefix
    plus the items of a basket that can still extend it. Identical branches are merged and weighted, and those
    with an infrequent prefix are pruned, so the data shrinks quickly.
    """
    pairs = materialize(frequent_pairs(items, min_support, block_items))
    itemsets = [pairs.select(F.array("item_a", "item_b").alias("items"), "support")]
    branches = _extend_branches(_initial_branches(items, pairs))
    while True:
        extended = (
            _extend_branches(branches)
            .groupBy("items", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        frequent = (
            extended.groupBy("items")
            .agg(F.sum("weight").alias("support"))
            .filter(F.col("support") >= min_support)
        )
        branches = materialize(skew_join(extended, frequent, ["items"]))
        if branches.isEmpty():
            return union_batches(itemsets)
        itemsets.append(
            branches.select(F.sort_array("items").alias("items"), "support").distinct()
        )


def _build_overlap_baskets(
    frequent_items: DataFrame, min_support: int, block_items: int
) -> DataFrame:
    """Build baskets from pairwise intersections of deferred baskets, for items that may not co-occur elsewhere.

    All deferred lists use the same sort order, so the first two of ``min_support`` shared baskets are never among
    a list's last ``min_support - 2``. Intersections only generate candidate pairs, so hash collisions are harmless.
    """
    overlaps = (
        frequent_items.select(
            "item", "set_aside", F.array_size("set_aside").alias("aside_count")
        )
        .filter(F.col("aside_count") >= min_support)
        .withColumn(
            "leading", F.slice("set_aside", 1, F.col("aside_count") - min_support + 2)
        )
        .select("*", F.posexplode("leading").alias("place", "first"))
        .withColumn(
            "second",
            F.explode(F.slice("leading", F.col("place") + 2, F.col("aside_count"))),
        )
        .select(
            F.xxhash64("first", "second").alias("basket"),
            "item",
            F.lit(False).alias("is_aside"),
            "aside_count",
        )
    )
    sizes = overlaps.groupBy("basket").count().filter("count > 1")
    return skew_join(
        overlaps,
        sizes.select("basket", F.ceil(F.col("count") / block_items).alias("blocks")),
        ["basket"],
    )


def _pair_cooccurrences(basket_items: DataFrame, weight: int) -> DataFrame:
    """Emit one row with the given ``weight`` per item pair and shared basket, unless both items deferred the basket.

    ``most_aside`` is an upper bound on the number of baskets deferred by both items.
    """
    replicated = basket_items.filter(~F.col("is_aside")).selectExpr(
        "basket", "item", "aside_count", "explode(sequence(0L, blocks - 1)) AS block"
    )
    salted = basket_items.selectExpr(
        "basket",
        "item AS host",
        "is_aside",
        "aside_count AS host_aside_count",
        "pmod(xxhash64(item), blocks) AS block",
    )
    return (
        replicated.join(salted, ["basket", "block"])
        .filter(F.col("is_aside") | (F.col("item") < F.col("host")))
        .select(
            F.least("item", "host").alias("item_a"),
            F.greatest("item", "host").alias("item_b"),
            F.lit(weight).alias("weight"),
            F.least("aside_count", "host_aside_count").alias("most_aside"),
        )
    )


def _initial_branches(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each basket and item, collect the basket's more frequent items that form a frequent pair with it.

    Extending only with more frequent items keeps the lists short: a rare item is in few frequent pairs, and
    few items have higher support than a popular one.
    """
    a_is_rarer = F.col("support_a") <= F.col("support_b")
    ordered_pairs = pairs.select(
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("rarest"),
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
    )
    return (
        skew_join(items.withColumnRenamed("item", "rarest"), ordered_pairs, ["rarest"])
        .join(items, ["basket", "item"], "left_semi")
        .groupBy("basket", "rarest")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .groupBy(F.array("rarest").alias("items"), "rest")
        .agg(F.count("*").alias("weight"))
    )


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend each branch with each item in ``rest``, keeping only the subsequent items as the new ``rest``."""
    return branches.select("items", "rest", "weight", F.posexplode("rest")).select(
        F.array_append("items", F.col("col")).alias("items"),
        F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
