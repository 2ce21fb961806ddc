"""Streaming tests for late-arriving data and recovery from a failure between a micro-batch's writes and its checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from salesflow import schemas
from salesflow.streaming.fact import StreamedFact
from salesflow.streaming.feedback import (
    FirstFeedback,
    StagedFeedbackFiles,
    arriving_feedback,
)
from salesflow.streaming.orders import CurrentOrders, HourlySales, OrderPayments
from salesflow.streaming.runner import Progress, parquet_stream
from salesflow.streaming.service import ServiceAlerts
from tests.support import make_df, collect_rows, write_feedback


class StreamHarness:
    """Run a streaming query repeatedly, sharing only on-disk state between runs."""

    def __init__(self, spark, base_dir, table_type, *input_schemas):
        self.spark = spark
        self.folder = base_dir
        self.table_type = table_type
        self.schemas = input_schemas

    def deliver(self, *batches):
        """Append one batch of rows to each input directory and return a streaming DataFrame for each."""
        streams = []
        for index, (schema, rows) in enumerate(zip(self.schemas, batches, strict=True)):
            make_df(self.spark, schema, rows).coalesce(1).write.mode("append").parquet(
                f"{self.folder}/input{index}"
            )
            streams.append(
                parquet_stream(self.spark, f"{self.folder}/input{index}", schema)
            )
        return streams

    def run(self, streams, table_type=None):
        table = (table_type or self.table_type)(self.spark, f"{self.folder}/table")
        table.follow(*streams, Progress(f"{self.folder}/progress")).awaitTermination()
        return table

    def run_with_a_replay(self, streams):
        class FailAfterWriteTable(self.table_type):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise RuntimeError("stopped after writing")

        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            self.run(streams, FailAfterWriteTable)
        return self.run(streams)


def make_order(order_id, order_time, total="1.00", status="paid", changed=None):
    return order_id, 1, f"2025-01-05 {order_time}", total, status, changed


def test_late_update_does_not_overwrite_newer_version(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CurrentOrders, schemas.ORDERS)
    harness.run(
        harness.deliver(
            [make_order(n, "10:00:00", changed="2025-01-06") for n in (1, 2, 3)]
        )
    )
    updates = [
        make_order(1, "10:00:00", status="pending", changed="2025-01-05"),
        make_order(2, "10:00:00", total=None, status="returned", changed="2025-01-07"),
        make_order(3, "no time", status="lost", changed="2025-01-07"),
    ]
    stored_rows = collect_rows(
        harness.run_with_a_replay(harness.deliver(updates)).read(),
        "order_id",
        "total_amount",
        "status",
    )
    assert stored_rows == [
        (1, "1.00", "PAID"),
        (2, None, "RETURNED"),
        (3, "1.00", "PAID"),
    ]


def test_corrected_timestamp_moves_order_to_another_hour(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlySales, schemas.ORDERS)
    harness.run(
        harness.deliver(
            [make_order(1, "09:59:59"), make_order(2**40, "11:00:00", "2.00")]
        )
    )
    table = harness.run_with_a_replay(
        harness.deliver(
            [make_order(1, "11:59:59", "4.00"), make_order(3, "12:00:00", None)]
        )
    )
    assert collect_rows(table.read()) == [
        ("2025-01-05 11:00:00", 2, "6.00"),
        ("2025-01-05 12:00:00", 1, "0.00"),
    ]


def test_joins_payments_arriving_before_or_after_their_order(spark, tmp_path):
    def make_payment(order_id, paid_at):
        return order_id * 10, order_id, "1.00", "card", " Captured", paid_at

    harness = StreamHarness(
        spark, tmp_path, OrderPayments, schemas.ORDERS, schemas.PAYMENTS
    )
    table = harness.run(
        harness.deliver(
            [make_order(1, "10:00:00"), make_order(3, "10:00:00")],
            [make_payment(2, "2025-01-05 10:00:00")],
        )
    )
    assert collect_rows(table.read(), "order_id", "payment_id") == [
        (1, None),
        (3, None),
    ]
    payments = [
        make_payment(1, "2025-01-06 10:00:00"),
        make_payment(3, "2025-01-06 10:00:00.000001"),
    ]
    table = harness.run_with_a_replay(
        harness.deliver([make_order(2, "10:00:00")], payments)
    )
    assert collect_rows(table.read(), "order_id", "payment_id") == [
        (1, 10),
        (2, 20),
        (3, None),
    ]


def test_joins_products_and_feedback_regardless_of_arrival_order(spark, tmp_path):
    def make_order_line(n):
        return n, 1, "2025-01-05 10:00:00", "1.00", "PAID", n, 1, "1.00", "2025-01-05"

    def make_product(n):
        return n, f"product {n}", None, "1.00", True, "2025-01-05"

    def make_feedback(n):
        return n, 1, f"text {n}", None, None, "day.csv", "2025-01-05"

    harness = StreamHarness(
        spark,
        tmp_path,
        StreamedFact,
        schemas.ORDER_HISTORY,
        schemas.PRODUCT_HISTORY,
        schemas.STAGED_FEEDBACK,
    )
    harness.run(
        harness.deliver([make_order_line(1)], [make_product(2)], [make_feedback(2)])
    )
    fact_df = harness.run_with_a_replay(
        harness.deliver([make_order_line(2)], [make_product(1)], [make_feedback(1)])
    ).read()
    expected = [(n, f"product {n}", f"text {n}") for n in (1, 2)]
    assert (
        collect_rows(fact_df, "order_id", "product_name", "feedback_text") == expected
    )


def test_late_successful_responses_clear_alert(spark, tmp_path):
    def make_response(n, status):
        return n, f"2025-01-06 02:{14 - n}:00", "page", status, "[]", None

    harness = StreamHarness(spark, tmp_path, ServiceAlerts, schemas.RESPONSES)
    assert harness.run(harness.deliver([make_response(0, 503)])).alerts().count() == 1
    table = harness.run_with_a_replay(
        harness.deliver([make_response(n, 200) for n in range(1, 5)])
    )
    assert collect_rows(table.read()) == [
        ("2025-01-06 02:00:00", 5, 1, False, "2025-01-06 02:14:00")
    ]
    assert table.alerts().isEmpty()


def test_late_arriving_file_is_loaded_exactly_once(spark, tmp_path, inbox):
    harness = StreamHarness(spark, tmp_path, StagedFeedbackFiles)
    write_feedback(
        inbox,
        "2025-02-16",
        "1,1,first!,5,",
        "1,1,second,4,",
        arrived="2025-02-16 23:59:59",
    )
    harness.run([arriving_feedback(spark, inbox)])
    write_feedback(inbox, "2025-01-02", "1,1,late,3,", arrived="2025-02-16 12:00:00")
    write_feedback(
        inbox,
        "2025-01-01",
        "1,1,copied with its time,3,",
        arrived="2025-01-01 12:00:00",
    )
    write_feedback(inbox, "2025-02-30", "1,1,no such day,3,")
    table = harness.run_with_a_replay(
        [arriving_feedback(spark, inbox, max_bytes_per_batch=1)]
    )
    assert collect_rows(table.read(), "feedback_text", "part_dt") == [
        ("copied with its time", "2025-01-01"),
        ("first", "2025-02-16"),
        ("late", "2025-02-16"),
    ]


def test_counts_duplicates_once_and_keeps_feedback_from_earliest_file(
    spark, tmp_path, inbox
):
    harness = StreamHarness(spark, tmp_path, FirstFeedback)
    write_feedback(
        inbox, "2025-02-16", "1,1,a,5,", "1,1,a,5,", "2,2,b,4,", ",3,no order,1,"
    )
    harness.run([arriving_feedback(spark, inbox)])
    write_feedback(inbox, "2025-01-02", "1,7,c,9,", "1,1,d,3,")
    assert collect_rows(
        harness.run_with_a_replay([arriving_feedback(spark, inbox)]).read()
    ) == [
        (1, 7, None, "feedback_2025_01_02.csv", 3, "2025-02-16"),
        (2, 2, 4.0, "feedback_2025_02_16.csv", 0, "2025-02-16"),
    ]
