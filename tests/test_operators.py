"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from salesflow.operators.components import connected_components
from salesflow.operators.conform import conform_schema
from salesflow.operators.dedup import (
    HOT_KEY_ROWS,
    first_per_key,
    hot_keys,
    descending_nulls_last,
    ascending_nulls_last,
    keep_latest_rows,
)
from salesflow.operators.itemsets import frequent_pairs, frequent_sets
from salesflow.operators.joins import as_of_join, flag_matches, skew_join
from salesflow.operators.profile import profile_columns
from salesflow.operators.ranking import quantile_scores, rank_rows
from salesflow.operators.rows import drop_invalid_dates, union_batches
from salesflow.session import settings
from tests.support import make_df, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left = make_df(spark, "k bigint, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    right = make_df(spark, "k bigint, b int", [(1, 4), (1, 5), (3, 6), (None, 7)])
    assert collect_rows(skew_join(left, right, ["k"], how)) == collect_rows(
        left.join(right, "k", how)
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different type"):
        skew_join(make_df(spark, "k bigint", []), make_df(spark, "k int", []), ["k"])


def test_flag_matches_preserves_row_count(spark):
    left = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    right = make_df(spark, "k int", [(1,), (1,), (None,)])
    assert collect_rows(flag_matches(left, right, ["k"], "known")) == [
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    ]


def test_as_of_join(spark):
    rng, base_date = Random(1), date(1969, 12, 1)
    versions = {
        (rng.randrange(4), base_date + timedelta(rng.randrange(60))): n
        for n in range(25)
    }
    events = [
        (key, base_date + timedelta(offset))
        for key in [*range(5), None]
        for offset in [*range(-3, 64), 5000]
    ]
    joined = as_of_join(
        make_df(spark, "k int, day date", events),
        make_df(
            spark,
            "k int, since date, n int",
            [(*version, n) for version, n in versions.items()],
        ),
        "k",
        F.col("day"),
        "since",
    ).collect()
    assert len(joined) == len(events)
    for key, day, valid_from, n in joined:
        assert valid_from == max(
            (start for k, start in versions if k == key and start <= day), default=None
        )
        assert n == versions.get((key, valid_from))


def test_selects_first_and_latest_rows_per_key(spark):
    rows = [(1, 1, 1), (1, 2, None), (1, 2, 9), (1, 2, 9), (None, 1, 5), (None, 1, 4)]
    df = make_df(spark, "k int, version int, value int", rows).repartition(3)
    assert collect_rows(
        first_per_key(
            df, ["k"], descending_nulls_last("version") + ascending_nulls_last("value")
        )
    ) == [(1, 2, 9), (None, 1, 4)]
    assert collect_rows(
        keep_latest_rows(df.dropna(subset="k"), ["k"], ["version"])
    ) == [(1, 2, 9), (1, 2, 9), (1, 2, None)]


def test_keep_latest_rows_handles_hot_and_regular_keys(spark):
    row_count = 6 * HOT_KEY_ROWS
    df = spark.range(row_count, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, id div 10) AS k", "id % 3 AS v", "id"
    )
    assert collect_rows(hot_keys(df, ["k"])) == [(-1,)]
    assert collect_rows(keep_latest_rows(df, ["k"], ["v"]), "id") == [
        (n,) for n in range(2, row_count, 3)
    ]


def test_connected_components_follow_long_chains(spark):
    nodes = Random(2).sample(range(-500, 500), 260)
    chain = nodes[:200]
    star = nodes[200:258]
    pair = nodes[258:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        tuple(pair),
        tuple(pair),
        (999, 999),
    ]
    result = connected_components(make_df(spark, "a bigint, b bigint", edges), "a", "b")
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert collect_rows(result) == sorted(expected)


def make_basket_items(spark, baskets):
    return make_df(
        spark,
        "basket bigint, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )


@pytest.mark.parametrize("min_support", [1, 3, 20])
def test_frequent_pairs_are_exact_with_large_baskets(spark, min_support):
    rng = Random(3)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 12, 28]))) for _ in range(100)
    ]
    baskets += [list(range(100, 140)), list(range(110, 150)), [5, 110, 111]]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_support
    )
    result = frequent_pairs(
        make_basket_items(spark, baskets), min_support, block_items=4
    )
    assert expected and collect_rows(result, "item_a", "item_b", "support") == expected


@pytest.mark.parametrize("min_support", [2, 4])
def test_frequent_pairs_are_exact_with_mixed_item_frequencies_in_large_baskets(
    spark, min_support
):
    rng, baskets = Random(6), [[] for _ in range(14)]
    for item in range(70):
        for basket in rng.sample(baskets, 1 + item % 12):
            basket.append(item)
    baskets += [sorted(rng.sample(range(70), 3)) for _ in range(80)]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_support
    )
    result = frequent_pairs(
        make_basket_items(spark, baskets), min_support, block_items=4
    )
    assert collect_rows(result, "item_a", "item_b", "support") == expected


def test_frequent_sets_finds_itemsets_of_all_sizes(spark):
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 4, 6]))) for _ in range(60)
    ]
    baskets += [[1, 3, 5, 7, 9]] * 3 + [list(range(14))]
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 8)
        for itemset in combinations(items, size)
    )
    result = frequent_sets(make_basket_items(spark, baskets), 4, block_items=4)
    assert collect_rows(result) == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )


def test_ranks_are_contiguous_across_range_partitions(spark):
    df = spark.range(900).select((F.col("id") < 700).alias("group"), "id")
    with settings(spark, NO_COALESCE_SETTINGS):
        ranked = collect_rows(
            rank_rows(df, ["group"], [F.desc("id")], "place"), "id", "place"
        )
    assert ranked == [(n, 700 - n if n < 700 else 900 - n) for n in range(900)]


def test_quantile_scores_with_skewed_values(spark):
    rng = Random(5)
    values = [7] * 90 + [rng.randrange(40) for _ in range(113)]
    with settings(spark, NO_COALESCE_SETTINGS):
        scored = collect_rows(
            quantile_scores(
                make_df(spark, "v int", zip(values)), {"score": F.col("v")}, grades=5
            )
        )
    assert scored == sorted(
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    )


def test_profile_distinguishes_empty_string_from_null(spark):
    df = make_df(
        spark,
        "`a.b` string, unset int",
        [("", None), ("", None), ("x", None), (None, None)],
    )
    assert collect_rows(profile_columns(df)) == [
        ("a.b", 4, 1, 2, 2),
        ("unset", 4, 4, 0, 0),
    ]


def test_conform_schema_converts_unsupported_types_to_string(spark):
    source = spark.sql(
        "SELECT 1Y AS tiny, 0.5F AS single, array(1, 2) AS list, X'0A' AS raw, INTERVAL 2 DAYS AS span"
    )
    conformed = conform_schema(source)
    assert [sql_type for _, sql_type in conformed.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert collect_rows(conformed) == [(1, 0.5, "[1,2]", "0A", "INTERVAL '2' DAY")]


def test_conform_schema_fills_missing_columns_and_rejects_extra_columns(spark):
    source = make_df(spark, "b int", [(1,)])
    assert collect_rows(conform_schema(source, "a string, b bigint")) == [(None, 1)]
    with pytest.raises(ValueError, match="no column for b"):
        conform_schema(source, "a string")


def test_union_batches_aligns_columns_by_name(spark):
    batches = [
        make_df(spark, "a int, b int", [(1, 2)]),
        make_df(spark, "c int, a int", [(3, 1)]),
    ]
    assert collect_rows(union_batches(batches)) == [(1, 2, None), (1, None, 3)]


def test_drop_invalid_dates_does_not_reparse_timestamp_columns(spark):
    df = make_df(spark, "at timestamp_ntz", [("2025-01-01 10:00:00.500000",), (None,)])
    assert collect_rows(drop_invalid_dates(df, "at")) == [
        ("2025-01-01 10:00:00.500000",)
    ]
