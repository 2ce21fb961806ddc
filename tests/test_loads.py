"""Tests for incremental loads across runs: watermarks, reruns, failures and the resulting fact table."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.plans.feedback import catch_up_feedback, load_feedback
from salesflow.plans.orders import load_changed_orders, load_order_changes, load_orders
from salesflow.plans.refresh import refresh_order_fact
from salesflow.plans.upserts import (
    backfill_feedback,
    get_feedback_table,
    merge_products,
    get_product_table,
)
from salesflow.sinks.watermarks import Watermarks
from tests.support import (
    list_data_files,
    failing,
    make_df,
    collect_rows,
    stopping,
    write_feedback,
)

MONDAY = date(2025, 2, 17)
TUESDAY = date(2025, 2, 18)


def make_daily_orders(spark, *days):
    """Build one order per given day of February 2025, placed and last updated that day, with the day as its ID."""
    timestamps = {day: f"2025-02-{day:02d} 23:59:59" for day in days}
    return make_df(
        spark,
        schemas.ORDERS,
        [(day, 1, ts, "1.00", "paid", ts) for day, ts in timestamps.items()],
    )


@pytest.fixture
def items(spark):
    return make_df(
        spark, schemas.ORDER_ITEMS, [(day, 7, 1, "1.00") for day in range(1, 29)]
    )


def read_saved_watermarks(warehouse):
    return collect_rows(warehouse.watermarks.read(), "load_date", "watermark")


class TestOrders:
    def test_same_day_rerun_overwrites_partition(self, spark, items, warehouse):
        load_orders(make_daily_orders(spark, 15), items, warehouse, MONDAY)
        load_orders(make_daily_orders(spark, 15, 16), items, warehouse, TUESDAY)
        load_orders(make_daily_orders(spark, 14, 15, 16, 17), items, warehouse, TUESDAY)
        staged_rows = collect_rows(warehouse.orders.read(), "order_id", "part_dt")
        assert staged_rows == [
            (15, "2025-02-17"),
            (16, "2025-02-18"),
            (17, "2025-02-18"),
        ]
        assert read_saved_watermarks(warehouse) == [
            ("2025-02-17", "2025-02-15"),
            ("2025-02-18", "2025-02-17"),
        ]

    def test_overlap_window_loads_late_arriving_order(self, spark, items, warehouse):
        warehouse.watermarks.commit("orders", MONDAY, date(2025, 2, 15))
        staged_df = load_orders(
            make_daily_orders(spark, 13, 14, 16),
            items,
            warehouse,
            TUESDAY,
            overlap_days=2,
        )
        assert collect_rows(staged_df, "order_id") == [(14,), (16,)]

    def test_overlap_window_does_not_rewind_watermark(self, spark, items, warehouse):
        warehouse.watermarks.commit("orders", MONDAY, date(2025, 2, 15))
        load_orders(
            make_daily_orders(spark, 14), items, warehouse, TUESDAY, overlap_days=2
        )
        assert read_saved_watermarks(warehouse)[-1] == ("2025-02-18", "2025-02-15")

    def test_undeclared_columns_are_staged_without_overwriting_declared_columns(
        self, spark, items, warehouse
    ):
        orders_df = make_daily_orders(spark, 15).withColumns(
            {"tags": F.array(F.lit("gift")), "price": F.lit("list")}
        )
        staged_df = load_orders(
            orders_df, items.withColumn("status", F.lit("picked")), warehouse, MONDAY
        )
        staged_rows = collect_rows(
            staged_df, "tags", "status", "status_y", "price", "price_x"
        )
        assert staged_rows == [('["gift"]', "PAID", "picked", "1.00", "list")]

    def test_empty_and_failed_loads_do_not_advance_watermark(
        self, spark, items, warehouse
    ):
        warehouse.watermarks.commit("orders", MONDAY, date(2025, 2, 15))
        assert load_orders(
            make_daily_orders(spark, 15), items, warehouse, TUESDAY
        ).isEmpty()
        with pytest.raises(PySparkException, match="made to fail"):
            load_orders(
                failing(make_daily_orders(spark, 16), "status"),
                items,
                warehouse,
                TUESDAY,
            )
        assert not list_data_files(warehouse.orders.path) and read_saved_watermarks(
            warehouse
        ) == [("2025-02-17", "2025-02-15")]

    def test_load_can_be_retried_after_crash_before_watermark_commit(
        self, spark, items, warehouse
    ):
        with stopping(Watermarks, "commit"):
            load_orders(make_daily_orders(spark, 15), items, warehouse, MONDAY)
        assert read_saved_watermarks(warehouse) == []
        load_orders(make_daily_orders(spark, 15), items, warehouse, MONDAY)
        assert warehouse.orders.read().count() == 1 and read_saved_watermarks(
            warehouse
        ) == [("2025-02-17", "2025-02-15")]

    def test_load_by_last_updated_captures_update_to_old_order(self, spark, warehouse):
        load_order_changes(make_daily_orders(spark, 3, 15), warehouse, MONDAY)
        returned_order_df = make_df(
            spark,
            schemas.ORDERS,
            [(3, 1, "2025-02-03 23:59:59", "1.00", "returned", "2025-02-16")],
        )
        staged_df = load_order_changes(
            make_daily_orders(spark, 15, 17).union(returned_order_df),
            warehouse,
            TUESDAY,
        )
        assert collect_rows(staged_df, "order_id", "missed_by_date") == [
            (3, True),
            (17, False),
        ]
        assert read_saved_watermarks(warehouse)[-1] == (
            "2025-02-18",
            "2025-02-17 23:59:59",
        )

    def test_corrected_records_are_removed_from_quarantine(self, spark, warehouse):
        counts = [
            warehouse.quarantine(
                "orders", make_daily_orders(spark, *days), MONDAY
            ).count()
            for days in ([1], [1], [])
        ]
        assert counts == [1, 1, 0]


class TestFeedback:
    def test_dedup_keeps_first_record_in_load_window_regardless_of_quality(
        self, warehouse, inbox
    ):
        write_feedback(inbox, "2025-02-09", "1,1,too old,1,")
        write_feedback(inbox, "2025-02-10", "1,1,N/A,9,soon", "1,1,second,4,")
        write_feedback(inbox, "2025-02-17", "1,1,third,5,", "2,1,Good!,4.5,2/16/2025")
        write_feedback(inbox, "2025-02-18", "3,1,not due yet,1,")
        assert collect_rows(
            load_feedback(inbox, warehouse, MONDAY).drop("customer_id", "part_dt")
        ) == [
            (1, "No feedback provided", None, None, "feedback_2025_02_10.csv"),
            (2, "Good", 4.5, "2025-02-16", "feedback_2025_02_17.csv"),
        ]
        assert collect_rows(load_feedback(inbox, warehouse, TUESDAY), "order_id") == [
            (3,)
        ]

    def test_load_without_files_fails_unless_allow_empty(self, warehouse, inbox):
        with pytest.raises(FileNotFoundError, match="none of the files"):
            load_feedback(inbox, warehouse, MONDAY)
        assert (
            load_feedback(inbox, warehouse, MONDAY, allow_empty=True).isEmpty()
            and read_saved_watermarks(warehouse) == []
        )

    def test_backfill_upserts_without_overwriting_newer_rows(
        self, spark, warehouse, inbox
    ):
        table = get_feedback_table(spark, warehouse.path("current"))
        existing_rows = [
            (n, 1, "stored", 3.0, None, "old.csv", f"2024-06-0{n}") for n in (1, 2)
        ]
        table.upsert(make_df(spark, schemas.STAGED_FEEDBACK, existing_rows))
        write_feedback(
            inbox, "2024-06-01", "1,1,new,,", "2,1,new,,", "3,1,new,,", ",1,no order,,"
        )
        assert collect_rows(
            backfill_feedback(inbox, table),
            "order_id",
            "feedback_text",
            "rating",
            "change_type",
        ) == [
            (1, "new", None, "replaced"),
            (2, "stored", 3.0, "kept"),
            (3, "new", None, "inserted"),
        ]


def test_product_merge_is_independent_of_load_order(spark, warehouse):
    older_batch = [
        (1, "Cup", "Kitchen", "1.00", True, "2025-01-06"),
        (2, "Kite", "Toys", "2.00", True, "2025-01-06"),
    ]
    newer_batch = [(1, "Cup", None, "1.50", True, "2025-01-13")]
    table = get_product_table(spark, warehouse.path("current"))
    for batch in (newer_batch, older_batch, newer_batch):
        merged_df = merge_products(
            make_df(spark, schemas.PRODUCT_HISTORY, batch), table
        )
    assert collect_rows(merged_df) == [
        (*newer_batch[0], "unchanged"),
        (*older_batch[1], "unchanged"),
    ]
