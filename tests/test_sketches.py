"""Tests that sketch estimates stay within their error bounds of the exact results."""

import numpy as np
from pyspark.sql import functions as F

from salesflow.plans.sql import CURRENT_LINES, CURRENT_ORDERS
from salesflow.reports import queries
from salesflow.reports.sketches import BuyerSketches, estimate_best_sellers
from salesflow.sources.extract import read_table
from tests.support import collect_rows, run_sql


def make_order_lines(spark, num_rows, product_id_expr):
    """Build same-day, single-line orders with distinct customers, to test cardinalities far above sketch capacity."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "TIMESTAMP_NTZ '2024-10-05 12:00:00' AS order_date",
        f"{product_id_expr} AS product_id",
        "DATE '2024-10-05' AS part_dt",
    )


def test_distinct_buyers(spark, extract):
    periods_expr = "unnest([strftime(order_date, '%Y-%m-%d'), strftime(order_date, '%Y-%m'), 'all'])"
    orders_by_period_sql = f"SELECT *, {periods_expr} AS period FROM stg_orders"
    counts_sql = f"SELECT period, count(DISTINCT customer_id) FROM ({orders_by_period_sql}) GROUP BY period"
    exact_counts = dict(zip(*run_sql(counts_sql, extract).to_pydict().values()))
    estimates = dict(collect_rows(queries.approx_distinct_buyers(spark, extract)))
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[period] - buyer_count) <= max(2, 0.05 * buyer_count)
        for period, buyer_count in exact_counts.items()
    )


def test_sketch_updates_are_incremental_and_idempotent(spark, shop_extract, tmp_path):
    staged_df = read_table(spark, shop_extract, "stg_orders")
    full_sketches = BuyerSketches(spark, f"{tmp_path}/a")
    incremental_sketches = BuyerSketches(spark, f"{tmp_path}/b")
    full_sketches.add(staged_df)
    for condition in (
        "part_dt < '2024-11-15'",
        "part_dt >= '2024-11-15'",
        "part_dt >= '2024-11-15'",
    ):
        incremental_sketches.add(staged_df.where(condition))
    assert collect_rows(incremental_sketches.buyers()) == collect_rows(
        full_sketches.buyers()
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    sketches = BuyerSketches(spark, str(tmp_path / "sketches"))
    sketches.add(make_order_lines(spark, 500_000, "1L"))
    assert sketches.table.read().agg(F.max(F.length("sketch"))).first()[0] < 17_000
    assert all(
        abs(buyer_count - 500_000) < 25_000
        for _, buyer_count in collect_rows(sketches.buyers())
    )


def test_order_value_quantiles(spark, extract):
    amounts = run_sql(
        f"""SELECT unnest([strftime(order_date, '%Y-%m'), 'all']) AS period, total_amount
        FROM ({CURRENT_ORDERS}) WHERE total_amount IS NOT NULL""",
        extract,
    ).to_pandas()
    estimates = queries.approx_order_value_quantiles(spark, extract).collect()
    assert sorted((row.period, row.percentile) for row in estimates) == [
        (period, percentile)
        for period in sorted(set(amounts.period))
        for percentile in (25, 50, 75, 90, 99)
    ]
    for period, percentile, order_count, value in estimates:
        values = amounts.total_amount[amounts.period == period].to_numpy()
        assert order_count == len(values) and value in values
        assert 100 * np.mean(values <= value) >= percentile - 0.5
        assert 100 * np.mean(values < value) <= percentile + 0.5


def test_best_sellers(spark, extract):
    exact_counts = run_sql(
        f"""SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, count(*) AS n,
            sum(n) OVER (PARTITION BY order_month)::BIGINT AS total
        FROM ({CURRENT_LINES}) GROUP BY order_month, product_id""",
        extract,
    ).to_pylist()
    estimates = {
        (row.order_month, row.product_id): row
        for row in queries.approx_best_sellers(spark, extract).collect()
    }
    for product in exact_counts:
        line_count = product["n"]
        month_total = product["total"]
        if row := estimates.pop((product["order_month"], product["product_id"]), None):
            assert row.month_lines == month_total and line_count >= 0.0025 * month_total
            assert abs(row.estimated_lines - line_count) <= max(1, 0.001 * month_total)
        else:
            assert line_count < 0.005 * month_total
    assert not estimates


def test_best_sellers_with_high_product_cardinality(spark):
    product_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 600 = 5 THEN -3 ELSE id END"
    estimates = dict(
        collect_rows(
            estimate_best_sellers(make_order_lines(spark, 600_000, product_id_expr)),
            "product_id",
            "estimated_lines",
        )
    )
    assert estimates.keys() == {-1, -2}
    assert abs(estimates[-1] - 200_000) <= 600 and abs(estimates[-2] - 3_000) <= 600
