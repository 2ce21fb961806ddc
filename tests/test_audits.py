"""Tests for the audits, using hand-calculated results and totals that must reconcile on any dataset."""

from datetime import date

import pytest

from salesflow import schemas
from salesflow.audits import catalogue, feedback, loads, orders, queries
from salesflow.sources.extract import read_table
from tests.support import make_df, collect_rows


def make_order_line(order_id, ordered, load_date, product_id=7):
    return (
        order_id,
        1,
        f"{ordered} 10:00:00",
        "1.00",
        "PAID",
        product_id,
        1,
        "1.00",
        load_date,
    )


def order(
    order_id,
    total="1.00",
    ordered="2025-01-10",
    status="paid",
    changed="2025-01-10",
    customer_id=1,
):
    return (
        order_id,
        customer_id,
        f"{ordered} 10:00:00",
        total,
        status,
        f"{changed} 12:00:00",
    )


def make_feedback_row(order_id, customer_id, load_date, rating=None):
    return order_id, customer_id, "text", rating, None, "a.csv", load_date


@pytest.fixture
def source(spark):
    """Return the source database's orders and order items."""
    order_rows = [
        order(1, "7.00"),
        order(1, "6.00"),
        order(2),
        order(3, ordered="2025-02-30"),
        order(None),
    ]
    order_rows += [order(4, customer_id=None), order(5, None)]
    item_rows = [
        (1, 7, 2, "3.00"),
        (1, 8, None, "9.00"),
        (2, None, 1, "1.00"),
        (3, 7, 1, "1.00"),
        (5, 7, -1, "2.50"),
    ]
    item_rows += [(6, 7, 1, "1.00"), (None, None, 1, "1.00")]
    return make_df(spark, schemas.ORDERS, order_rows), make_df(
        spark, schemas.ORDER_ITEMS, item_rows
    )


@pytest.fixture
def listings(spark):
    rows = [
        (7, "Mug", "kitchen", "0.80", True, "2025-01-06"),
        (8, "Lamp", "home", "2.00", True, "2025-01-06"),
        (7, "Mug", "kitchen", "1.50", False, "2025-01-13"),
    ]
    return make_df(spark, schemas.PRODUCT_HISTORY, rows)


@pytest.fixture
def archive(spark):
    """Return two feedback files (the late one is empty) and their synthetic records, some deliberately malformed."""
    header = ",".join(schemas.FEEDBACK_CSV_COLUMNS)
    first_file = "feedback_2025_01_02.csv"
    files = [
        (first_file, "2025-01-02 23:59:59", header),
        ("feedback_2025_01_03.csv", "2025-01-04 00:00:00", header),
    ]
    csv_lines = [
        "1,1,good,5,2025-01-02",
        "1,1,bad #1,9,2025-01-02",
        "2,,,3,2025-02-30",
        "3,1,cut off",
        "",
    ]
    records = [
        (line_number, first_file, line) for line_number, line in enumerate(csv_lines)
    ]
    return make_df(spark, schemas.FEEDBACK_FILES, files), make_df(
        spark, schemas.FEEDBACK_RECORDS, records
    )


def test_rejected_orders_and_items_report_first_matching_reason(source):
    assert collect_rows(orders.order_rejects(*source), "order_id", "reason") == [
        (2, "no_items"),
        (3, "bad_order_date"),
        (4, "missing_customer_id"),
        (None, "missing_order_id"),
    ]
    assert collect_rows(orders.item_rejects(*source), "order_id", "reason") == [
        (2, "missing_product_id"),
        (3, "rejected_order"),
        (6, "unknown_order"),
        (None, "missing_order_id"),
    ]


def test_total_mismatches_checks_each_stated_total_separately(source):
    assert collect_rows(orders.total_mismatches(*source)) == [
        (1, "7.00", "6.00", "1.00", 2, 1),
        (5, None, "-2.50", None, 1, 0),
    ]


def test_reconciles_payments_against_latest_order_total(spark):
    order_rows = [
        order(1, "5.00"),
        order(1, "2.00", changed="2025-01-11"),
        *map(order, range(2, 6)),
        order(6, None),
    ]
    payment_rows = [
        (1, "1.50", "captured"),
        (1, "0.50", "Captured"),
        (2, "1.00", "failed"),
        (3, "0.99", "captured"),
    ]
    payment_rows += [
        (4, "1.01", "captured"),
        (5, "1.00", "captured"),
        (5, "0.10", "refunded"),
        (7, "1.00", "captured"),
    ]
    payments_df = make_df(
        spark, f"order_id bigint, amount {schemas.MONEY}, status string", payment_rows
    )
    assert collect_rows(
        orders.payment_reconciliation(
            make_df(spark, schemas.ORDERS, order_rows), payments_df
        )
    ) == [
        (1, "2.00", "2.00", "0.00", "settled"),
        (2, "1.00", "0.00", "0.00", "unpaid"),
        (3, "1.00", "0.99", "0.00", "underpaid"),
        (4, "1.00", "1.01", "0.00", "overpaid"),
        (5, "1.00", "1.00", "0.10", "refunded"),
        (6, None, "0.00", "0.00", "no_total"),
        (7, None, "1.00", "0.00", "unknown_order"),
    ]


def test_unstaged_order_is_flagged_missed_if_its_date_was_loaded(spark):
    source_orders = [
        order(1),
        order(2),
        order(2, status="shipped", changed="2025-01-12"),
        order(3),
    ]
    source_orders = make_df(
        spark, schemas.ORDERS, [*source_orders, order(4, ordered="2025-01-11")]
    )
    staged_df = make_df(
        spark,
        schemas.ORDER_HISTORY,
        [make_order_line(order_id, "2025-01-10", "2025-01-10") for order_id in (1, 2)],
    )
    findings = collect_rows(
        orders.source_warehouse_diff(source_orders, staged_df), "order_id", "finding"
    )
    assert findings == [(1, "same"), (2, "changed"), (3, "missed"), (4, "new")]


def test_stale_products_reports_only_ordered_products_missing_from_latest_load(
    spark, listings
):
    staged_rows = [
        make_order_line(1, "2025-01-10", "2025-01-10", product_id)
        for product_id in (7, 8, 8, 9)
    ]
    assert collect_rows(
        catalogue.stale_products(
            make_df(spark, schemas.ORDER_HISTORY, staged_rows), listings
        )
    ) == [
        (8, "stale", "2025-01-06", 2, "2.00", "2025-01-10 10:00:00"),
        (9, "never_listed", None, 1, "1.00", "2025-01-10 10:00:00"),
    ]


def test_catalogue_price_is_effective_from_load_date(spark, listings):
    staged_rows = [
        make_order_line(day, f"2025-01-{day:02}", "2025-01-31")
        for day in (5, 12, 13, 31)
    ]
    priced_df = catalogue.price_at_order_time(
        make_df(spark, schemas.ORDER_HISTORY, staged_rows), listings
    )
    assert collect_rows(
        priced_df, "order_id", "catalogue_dt", "in_stock", "price_gap"
    ) == [
        (5, None, None, None),
        (12, "2025-01-06", True, "0.20"),
        (13, "2025-01-13", False, "-0.50"),
        (31, "2025-01-13", False, "-0.50"),
    ]


def test_file_gaps_expects_one_file_per_day_after_watermark(archive):
    gaps_df = feedback.file_gaps(
        *archive, watermark=date(2025, 1, 1), load_date=date(2025, 1, 10)
    )
    assert collect_rows(
        gaps_df, "file_date", "in_lookback", "file_state", "record_count"
    ) == [
        ("2025-01-02", False, "on_time", 4),
        ("2025-01-03", True, "late", 0),
        *[(f"2025-01-{day:02}", True, "missing", 0) for day in range(4, 11)],
    ]


def test_quality_report_counts_record_under_each_failed_check(archive):
    assert collect_rows(feedback.quality_report(*archive)) == [
        ("feedback_2025_01_02.csv", 4, *[1] * 7),
        ("feedback_2025_01_03.csv", *[0] * 8),
    ]


def test_unmatched_feedback_is_reported_and_excluded_from_coverage(spark, listings):
    staged_orders = [
        make_order_line(1, "2025-01-10", "2025-01-10"),
        make_order_line(1, "2025-01-10", "2025-01-12"),
    ]
    staged_orders += [
        make_order_line(2, "2025-01-10", "2025-01-11", product_id=9),
        make_order_line(3, "2025-01-10", "2025-01-10"),
    ]
    staged_feedback = [
        make_feedback_row(1, 1, "2025-01-12", 4.0),
        make_feedback_row(2, 1, "2025-01-12"),
        make_feedback_row(3, 2, "2025-01-12", 1.0),
    ]
    staged_feedback += [
        make_feedback_row(4, 1, "2025-01-12"),
        make_feedback_row(None, 1, "2025-01-12"),
    ]
    staged_orders = make_df(spark, schemas.ORDER_HISTORY, staged_orders)
    staged_feedback = make_df(spark, schemas.STAGED_FEEDBACK, staged_feedback)
    unmatched = collect_rows(
        feedback.unmatched_feedback(staged_orders, staged_feedback),
        "order_id",
        "reason",
    )
    assert unmatched == [
        (3, "other_customer"),
        (4, "unknown_order"),
        (None, "missing_id"),
    ]
    assert collect_rows(
        loads.fact_coverage(staged_orders, listings, staged_feedback)
    ) == [("2025-01-10", 3, 2, 2, 1, 1)]


def test_watermark_must_match_max_staged_date_of_its_load(spark):
    staged_rows = [
        make_order_line(1, "2025-01-09", "2025-01-10"),
        make_order_line(2, "2025-01-11", "2025-01-11"),
    ]
    watermark_rows = [
        ("orders", f"2025-01-{day}", "2025-01-09") for day in (10, 11, 12)
    ]
    audit_df = loads.watermark_audit(
        make_df(spark, schemas.ORDER_HISTORY, staged_rows),
        make_df(
            spark, schemas.STAGED_FEEDBACK, [make_feedback_row(1, 1, "2025-01-10")]
        ),
        make_df(spark, schemas.LOAD_STATE, watermark_rows),
    )
    assert collect_rows(audit_df, "table_name", "load_date", "finding") == [
        ("feedback", "2025-01-10", "not_saved"),
        ("orders", "2025-01-10", "ok"),
        ("orders", "2025-01-11", "wrong"),
        ("orders", "2025-01-12", "no_data"),
    ]


def test_volume_alerts_use_trailing_week_median_as_baseline(spark):
    daily_counts = [4] * 7 + [0, 1, 7, 2, 6]
    staged_rows = [
        make_order_line(1, "2025-01-01", f"2025-01-{day:02}")
        for day, row_count in enumerate(daily_counts, 1)
        for _ in range(row_count)
    ]
    alerts_df = loads.volume_alerts(
        make_df(spark, schemas.ORDER_HISTORY, staged_rows),
        make_df(spark, schemas.STAGED_FEEDBACK, []),
    )
    assert [
        row[1:] for row in collect_rows(alerts_df, "load_date", "baseline", "alert")
    ] == [
        *[(None, "ok")] * 7,
        *[(4, alert) for alert in ("missing", "low", "high", "ok", "ok")],
    ]


def test_load_lag_uses_order_date_from_first_load(spark):
    staged_rows = [
        make_order_line(1, "2025-01-31", "2025-01-31"),
        make_order_line(1, "2025-02-01", "2025-02-03"),
        make_order_line(2, "2025-01-10", "2025-01-13"),
        make_order_line(2, "2025-01-05", "2025-01-14"),
        *[make_order_line(3, "2025-01-20", "2025-01-20")] * 2,
        make_order_line(4, "2025-01-21", "2025-01-21"),
    ]
    lag_df = loads.load_lag(make_df(spark, schemas.ORDER_HISTORY, staged_rows))
    assert collect_rows(lag_df) == [
        ("2025-01-01", 0, 3, 0.75),
        ("2025-01-01", 3, 1, 1.0),
    ]


def test_control_totals_match_source_row_counts(spark, extract):
    tables = {
        "orders": "src_orders",
        "order_items": "src_order_items",
        "product_calls": "product_responses",
        "feedback": "feedback_records",
    }
    totals = dict(
        queries.load_control_totals(spark, extract)
        .groupBy("source")
        .sum("row_count")
        .collect()
    )
    assert [totals.get(source, 0) for source in tables] == [
        read_table(spark, extract, name).count() for name in tables.values()
    ]
