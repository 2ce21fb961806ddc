"""Test the reports against hand-calculated results for a four-order dataset."""

import pytest

from salesflow import schemas
from salesflow.reports import baskets, customers, payments, sales, satisfaction
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def orders(spark):
    """Order history where order 1 has a line removed in its second load and order 3 has a duplicate line."""
    rows = [
        (1, 10, "2025-01-27 09:00:00", "99.00", "PENDING", 7, 2, "5.00", "2025-01-27"),
        (1, 10, "2025-01-27 09:00:00", "99.00", "PENDING", 9, 1, "89.00", "2025-01-27"),
        (1, 10, "2025-01-27 09:00:00", "10.00", "PAID", 7, 2, "5.00", "2025-01-30"),
        (2, 20, "2025-01-31 23:59:59", "25.00", "PENDING", 7, 1, "5.00", "2025-01-31"),
        (2, 20, "2025-01-31 23:59:59", "25.00", "PAID", 7, 1, "5.00", "2025-02-01"),
        (2, 20, "2025-01-31 23:59:59", "25.00", "PAID", 8, 1, "20.00", "2025-02-01"),
        *[
            (
                3,
                10,
                "2025-02-03 00:00:00",
                "40.00",
                "CANCELLED",
                8,
                1,
                "20.00",
                "2025-02-03",
            )
        ]
        * 2,
        (4, 30, "2025-02-03 12:00:00", None, None, 6, 3, None, "2025-02-03"),
    ]
    return make_df(spark, schemas.ORDER_HISTORY, rows)


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        (7, "Mug", "Gifts", "4.00", True, "2025-01-20"),
        (7, "Mug", " Kitchen ", "5.00", False, "2025-01-27"),
        (8, "Lamp", "HOME", "20.00", True, "2025-01-27"),
    ]
    return make_df(spark, schemas.PRODUCT_HISTORY, rows)


@pytest.fixture(scope="module")
def feedback(spark):
    # The texts are synthetic. The feedback on order 3 is not from the customer who placed it.
    rows = [
        (1, 10, "fine", 3.0, None, "a.csv", "2025-01-28"),
        (1, 10, "late late parcel", 1.0, None, "b.csv", "2025-02-01"),
        (2, 20, "good parcel", 5.0, None, "b.csv", "2025-02-01"),
        (3, 99, "good", 4.0, None, "c.csv", "2025-02-04"),
        (4, 30, "unrated", None, None, "c.csv", "2025-02-04"),
    ]
    return make_df(spark, schemas.STAGED_FEEDBACK, rows)


def test_rolling_week_spans_month_boundary_and_month_to_date_resets(orders):
    assert collect_rows(sales.daily_sales(orders)) == [
        ("2025-01-27", 1, 1, "10.00", "10.00", "10.00"),
        ("2025-01-31", 1, 1, "25.00", "35.00", "35.00"),
        ("2025-02-03", 2, 2, "40.00", "65.00", "40.00"),
    ]


def test_multi_category_order_counts_once_in_subtotals(orders, products):
    assert collect_rows(sales.category_rollup(orders, products)) == [
        ("category", None, "home", 2, 3, "60.00"),
        ("category", None, "kitchen", 2, 3, "15.00"),
        ("category", None, "unknown", 1, 3, "0.00"),
        ("month", "2025-01-01", None, 2, 4, "35.00"),
        ("month", "2025-02-01", None, 2, 5, "40.00"),
        ("month_category", "2025-01-01", "home", 1, 1, "20.00"),
        ("month_category", "2025-01-01", "kitchen", 2, 3, "15.00"),
        ("month_category", "2025-02-01", "home", 1, 2, "40.00"),
        ("month_category", "2025-02-01", "unknown", 1, 3, "0.00"),
        ("total", None, None, 4, 9, "75.00"),
    ]


def test_region_defaults_to_unknown_when_account_or_region_is_missing(spark, orders):
    accounts = make_df(
        spark, "customer_id bigint, sales_region string", [(10, "North"), (20, None)]
    )
    assert collect_rows(sales.summarize_regional_sales(orders, accounts)) == [
        ("2025-01-01", "North", 1, 1, 0, "10.00"),
        ("2025-01-01", "unknown", 1, 1, 0, "25.00"),
        ("2025-02-01", "North", 1, 1, 1, "40.00"),
        ("2025-02-01", "unknown", 1, 1, 0, "0.00"),
    ]


def test_top_products_rank_within_current_category(orders, products):
    assert collect_rows(sales.get_top_products(orders, products)) == [
        ("home", 1, 8, "Lamp", True, 3, "60.00"),
        ("kitchen", 1, 7, "Mug", False, 3, "15.00"),
        ("unknown", 1, 6, None, None, 3, "0.00"),
    ]
    assert collect_rows(
        sales.get_top_products(orders, products.limit(0), 2), "sales_rank", "product_id"
    ) == [(1, 8), (2, 7)]


def test_status_transition_counts_once_regardless_of_line_count(orders):
    assert collect_rows(sales.summarize_status_transitions(orders)) == [
        ("PENDING", "PAID", 2, 2, 2.0, 3)
    ]


def test_tied_customers_get_the_same_score(orders):
    score_cols = "customer_id", "recency_score", "frequency_score", "revenue_score"
    assert collect_rows(customers.compute_rfm_scores(orders), *score_cols) == [
        (10, 2, 4, 4),
        (20, 1, 1, 2),
        (30, 2, 1, 1),
    ]


def test_cohort_week_starts_on_monday(orders):
    assert collect_rows(customers.cohort_retention(orders)) == [
        ("2025-01-27", 0, 2, 2, 1.0, "35.00"),
        ("2025-01-27", 1, 2, 1, 0.5, "40.00"),
        ("2025-02-03", 0, 1, 1, 1.0, "0.00"),
    ]


def test_product_pairs_exclude_removed_order_lines(orders):
    assert collect_rows(baskets.find_product_pairs(orders, min_orders=1)) == [
        (7, 8, 1, 2, 2, 0.5, 0.5, 1.0)
    ]


def test_product_ratings_use_latest_feedback_from_buyer(orders, feedback):
    assert collect_rows(satisfaction.summarize_product_ratings(orders, feedback)) == [
        (6, 1, 1, 0, 0, None),
        (7, 2, 2, 2, 1, 3.0),
        (8, 2, 1, 1, 0, 5.0),
    ]


def test_complaint_words_count_once_per_rated_text(feedback):
    assert collect_rows(satisfaction.complaint_words(feedback, min_mentions=1)) == [
        ("good", 2, 0, 4.5, 0.0),
        ("late", 1, 1, 1.0, 3.0),
        ("parcel", 2, 1, 3.0, 1.5),
    ]


def test_payment_summary_excludes_refunds_from_attempts_and_keeps_null_dates(spark):
    rows = [
        (1, 1, "10.00", "Card", "FAILED", "2025-01-27 09:00:00"),
        (2, 1, "10.00", "card", "captured", "2025-01-27 09:05:00"),
        (3, 1, "4.00", "card", "refunded", "2025-01-30 09:00:00"),
        (4, 2, "3.00", None, "refunded", None),
    ]
    assert collect_rows(
        payments.summarize_payment_methods(make_df(spark, schemas.PAYMENTS, rows))
    ) == [
        ("2025-01-01", "card", 2, 1, "10.00", "4.00", 0.5),
        (None, "unknown", 0, 0, "0.00", "3.00", None),
    ]
