"""Test query plan scalability, with Spark's size thresholds lowered so small tables behave like large ones."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesflow.audits import catalogue, loads
from salesflow.operators.itemsets import frequent_pairs
from salesflow.operators.joins import skew_join
from salesflow.operators.key_sets import within_id_ranges
from salesflow.operators.ranking import rank_rows
from salesflow.plans import feedback, history, orders
from salesflow.plans.current import get_current_lines, current_orders
from salesflow.reports import customers, sales, satisfaction, sketches
from salesflow.session import settings
from salesflow.sinks.state import State, due_loads
from salesflow.sources.extract import read_table, read_tables
from tests.support import get_executed_plan, collect_rows

ROWS = 150_000


@pytest.fixture
def nothing_is_small(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "128k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def lopsided_lines(spark):
    """Skewed staged order lines: one order accounts for a third of the rows, and one product for another third."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS order_id",
        "1L AS customer_id",
        "TIMESTAMP_NTZ '2024-10-05 12:00:00' AS order_date",
        "'PAID' AS status",
        "if(id % 3 = 1, -1, id) AS product_id",
        "id AS quantity",
        "cast(id AS decimal(18, 2)) AS price",
        "DATE '2024-10-05' AS part_dt",
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("nothing_is_small")
class TestHotKeys:
    def test_skew_join_to_aggregate_splits_hot_key_unlike_standard_join(
        self, lopsided_lines
    ):
        counts = lopsided_lines.groupBy("order_id").count()
        assert max_partition_share(lopsided_lines.join(counts, "order_id")) > 0.33
        assert (
            max_partition_share(skew_join(lopsided_lines, counts, ["order_id"])) < 0.1
        )

    def test_current_lines_avoid_skew_for_large_order(self, lopsided_lines):
        assert max_partition_share(get_current_lines(lopsided_lines)) < 0.1

    def test_order_lines_avoid_skew_for_large_order(self, lopsided_lines):
        headers = current_orders(
            lopsided_lines.withColumn("total_amount", F.col("price"))
        )
        assert (
            max_partition_share(orders.build_order_lines(headers, lopsided_lines)) < 0.1
        )

    def test_order_lines_avoid_skew_for_duplicate_order_headers(self, lopsided_lines):
        headers = lopsided_lines.withColumn("total_amount", F.col("price"))
        assert (
            max_partition_share(
                orders.build_order_lines(
                    headers, lopsided_lines.dropDuplicates(["order_id"])
                )
            )
            < 0.1
        )

    def test_price_lookup_avoids_skew_for_hot_product(
        self, spark, shop_extract, lopsided_lines
    ):
        staged_products = read_table(spark, shop_extract, "stg_product")
        assert (
            max_partition_share(
                catalogue.price_at_order_time(lopsided_lines, staged_products)
            )
            < 0.1
        )

    def test_rank_rows_distributes_ties_across_partitions(self, spark):
        ranked = rank_rows(
            spark.range(ROWS, numPartitions=32).withColumn("tie", F.lit(0)),
            [],
            [F.asc("tie")],
            "place",
        )
        assert max_partition_share(ranked) < 0.25
        assert collect_rows(
            ranked.agg(F.count_distinct("place"), F.min("place"), F.max("place"))
        ) == [(ROWS, 1, ROWS)]


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_basket = spark.range(ROWS).selectExpr("0L AS basket", "id AS item")
    small_baskets = spark.range(1, 3).selectExpr(
        "id AS basket", "explode(array(5L, 6L)) AS item"
    )
    assert collect_rows(frequent_pairs(large_basket.union(small_baskets), 3)) == [
        (5, 6, 3, 3, 3)
    ]


def test_frequent_pairs_applies_min_support_to_overlapping_large_baskets(spark):
    # Items are cells of a cube and baskets are its planes. Only item 0 and one extra item share all three baskets.
    basket_ids_expr = "array(id % 40, 100 + id div 40 % 40, 200 + id div 1600 % 40)"
    basket_items = spark.range(40**3 + 1).selectExpr(
        f"explode({basket_ids_expr}) AS basket", "id AS item"
    )
    assert collect_rows(frequent_pairs(basket_items, 3)) == [(0, 40**3, 3, 3, 3)]


@pytest.mark.usefixtures("nothing_is_small")
def test_unskewed_orders_and_items_are_shuffled_once(spark, shop_extract):
    headers, items = read_tables(spark, shop_extract, "src_orders", "src_order_items")
    plan = get_executed_plan(
        orders.build_order_lines(orders.get_valid_orders(headers), items)
    )
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("only_reconciled", [False, True])
def test_order_lines_match_with_and_without_skew_handling(
    spark, extract, monkeypatch, only_reconciled
):
    headers, items = read_tables(spark, extract, "src_orders", "src_order_items")
    headers = orders.get_valid_orders(headers).withColumns(
        {"price": F.lit("own"), "is_total_correct": F.lit("stale")}
    )
    items = items.withColumns(
        {
            name: F.lit("own")
            for name in ("calculated_total", "total_amount", "gift.note")
        }
    )
    baseline = orders.build_order_lines(headers, items, only_reconciled)
    monkeypatch.setattr(orders, "hot_keys", lambda *args: spark.range(1))
    skew_result = orders.build_order_lines(headers, items, only_reconciled)
    assert (baseline.dtypes, collect_rows(baseline)) == (
        skew_result.dtypes,
        collect_rows(skew_result),
    )


def test_incremental_refresh_reads_only_new_partitions(spark, shop_extract, warehouse):
    warehouse.products.append(read_table(spark, shop_extract, "stg_product"))
    state_store = State(spark, warehouse.root, "merged")
    staged = {"products": warehouse.products.read()}
    for end_date in (date(2024, 12, 24), None):
        with due_loads(state_store, staged, end_date) as pending_loads:
            pending_rows = pending_loads["products"].rows
    assert re.search(
        r"PartitionFilters: \[.*part_dt#\d+ = 2024-12-30",
        get_executed_plan(pending_rows),
    )


def test_outlier_id_does_not_widen_id_range_filter(spark):
    ids = spark.range(99_000, 100_000).union(spark.range(5, 6))
    assert spark.range(100_000).filter(within_id_ranges(ids, "id")).count() == 1001


def staged_feedback(files, records):
    return feedback.stage_feedback_per_file(
        feedback.get_archived_records(files, records), F.col("file_date")
    )


@pytest.mark.parametrize(
    ("build", "tables"),
    [
        (staged_feedback, "feedback_files feedback_records"),
        (history.catalogue_changes, "stg_product"),
        (loads.volume_alerts, "stg_orders stg_feedback"),
        (catalogue.price_at_order_time, "stg_orders stg_product"),
        (sales.daily_sales, "stg_orders"),
        (sales.category_rollup, "stg_orders stg_product"),
        (customers.cohort_retention, "stg_orders"),
        (satisfaction.complaint_words, "stg_feedback"),
        (sketches.order_value_quantiles, "stg_orders"),
    ],
)
def test_plan_has_no_python_udf_cross_join_or_global_window(
    spark, empty_extract, capsys, build, tables
):
    build(*read_tables(spark, empty_extract, *tables.split())).explain()
    plan = capsys.readouterr().out
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
