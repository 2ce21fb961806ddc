"""End-to-end CLI tests covering warehouse loads, audits, reports and streams."""

import json
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from salesflow.cli import JOBS, main
from salesflow.jobs import QUERIES
from tests.support import write_extract, write_feedback

SOURCES = {
    "src_orders": [
        (1, 10, "2025-02-16 09:00:00", "4.00", "paid", "2025-02-16 09:00:00"),
        (2, 11, "2025-02-16 10:00:00", "9.00", "paid", "2025-02-16 10:00:00"),
        (3, None, "2025-02-16 11:00:00", "1.00", "paid", None),
    ],
    "src_order_items": [(1, 1, 2, "2.00"), (2, 2, 1, "3.00")],
    "src_payments": [(1, 1, "4.00", "card", "captured", "2025-02-16 09:01:00")],
}


class CliHarness:
    """Creates sample data for all three sources and runs CLI commands against a test warehouse."""

    def __init__(self, base_dir: Path):
        self.root = base_dir / "warehouse"
        self.extract = f"--extract {write_extract(base_dir, SOURCES)}"
        self.feedback = f"--feedback-folder {base_dir}"
        self.service = f"--url file://{base_dir}/page{{page}}.json --empty-page-ends"
        # The second record is synthetic and deliberately corrupt.
        write_feedback(
            str(base_dir),
            "2025-02-16",
            "1,10,Fine!,5,2025-02-16",
            "cut,short",
            arrived="2025-02-17 01:00:00",
        )
        write_feedback(str(base_dir), "2025-02-17", arrived="2025-02-17 02:00:00")
        for page in (1, 2, 3):
            product = {
                "product_id": page,
                "name": f"Item {page}",
                "category": "Toys",
                "price": 2,
                "in_stock": True,
            }
            (base_dir / f"page{page}.json").write_text(json.dumps([product]))
        (base_dir / "page4.json").write_text("[]")

    def run(self, command: str) -> None:
        main([*command.split(), "--warehouse", str(self.root)])

    def select(self, columns: str, table: str) -> list[tuple]:
        """Query a warehouse table with DuckDB, as an external consumer would."""
        return duckdb.sql(
            f"SELECT {columns} FROM '{self.root}/{table}/*/*.parquet' ORDER BY ALL"
        ).fetchall()


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    harness = CliHarness(tmp_path_factory.mktemp("shop"))
    harness.run(
        f"nightly --load-date 2025-02-17 {harness.extract} {harness.service} {harness.feedback}"
    )
    harness.run(f"mirror-sources {harness.extract} {harness.feedback}")
    return harness


def test_nightly_run_builds_fact_table(shop):
    assert shop.select("order_id, product_name, feedback_text", "facts/orders") == [
        (1, "Item 1", "Fine"),
        (2, "Item 2", None),
    ]


def test_nightly_run_logs_and_counts_rejected_records(shop):
    rejects = shop.select("source, reason, origin, raw[:13]", "rejects/log")
    assert rejects == [
        ("feedback", "corrupt", "feedback_2025_02_16.csv", "cut,short"),
        ("orders", "missing_customer_id", "3", '{"order_id":3'),
    ]
    assert shop.select("source, staged_rows, dropped_rows", "audits/load_counts") == [
        ("feedback", 1, 1),
        ("order_items", 0, 0),
        ("orders", 2, 1),
        ("product_calls", 0, 0),
        ("products", 3, 0),
    ]


def test_landing_keeps_undeclared_columns(spark, tmp_path):
    harness = CliHarness(tmp_path)
    payments_path = tmp_path / "src_payments.parquet"
    pq.write_table(
        pq.read_table(payments_path).append_column("terminal", [["till 2"]]),
        payments_path,
    )
    harness.run(f"land payments {harness.extract}")
    assert harness.select("payment_id, terminal", "raw/payments") == [(1, "till 2")]


def test_load_jobs_can_run_individually(spark, tmp_path):
    harness = CliHarness(tmp_path)
    harness.run(f"load-orders --load-date 2025-02-17 {harness.extract}")
    harness.run(
        f"load-products --load-date 2025-02-17 --only-ordered {harness.extract} {harness.service}"
    )
    harness.run(f"load-feedback --load-date 2025-02-17 {harness.feedback}")
    harness.run("build-fact --source-zone Asia/Tokyo")
    assert harness.select("hour(order_date), category, rating", "facts/orders") == [
        (0, "toys", 5),
        (1, "toys", None),
    ]
    assert harness.select("product_id", "rejects/unordered_products") == [(3,)]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("load-order-changes {shop.extract}", "staging/order_changes", 2),
        ("load-reconciled-orders {shop.extract}", "staging/reconciled_orders", 1),
        ("land payments {shop.extract}", "raw/payments", 1),
        ("build-item-fact", "facts/order_items", 2),
        ("refresh-fact", "facts/refreshed/facts", 2),
        ("merge-products", "current/products", 3),
        ("backfill-feedback {shop.feedback}", "staging/caught_up_feedback", 1),
        ("merge-feedback {shop.feedback}", "current/feedback", 1),
        (
            "load-orders-by last_updated {shop.extract}",
            "staging/orders_by_last_updated",
            2,
        ),
        ("compact-orders --load-date 2025-03-01", "compacted/2025-03-01", 2),
        ("check-volumes", "audits/load_volumes", 2),
        ("query daily_sales", "results/daily_sales", 1),
        ("query payment_reconciliation", "results/payment_reconciliation", 3),
    ],
)
def test_job_writes_output_table(shop, command, table, rows):
    shop.run(command.format(shop=shop))
    assert shop.select("count(*)", table) == [(rows,)]


def test_audits_read_load_outputs(shop):
    shop.run("query watermark_audit")
    assert shop.select("table_name, finding", "results/watermark_audit") == [
        ("feedback", "ok"),
        ("orders", "ok"),
    ]
    shop.run("query feedback_file_gaps --as-of 2025-02-17")
    states = shop.select(
        "DISTINCT file_state, record_count", "results/feedback_file_gaps"
    )
    assert states == [("late", 2), ("missing", 0), ("on_time", 0)]


def test_query_dates_are_derived_from_data_unless_as_of_is_set(
    spark, shop, monkeypatch
):
    captured_dates = []

    def record_dates(spark, folder, cutoff, since):
        captured_dates.append((str(cutoff), str(since)))
        return spark.range(1)

    monkeypatch.setitem(QUERIES, "order_cancellation_risk", record_dates)
    shop.run("query order_cancellation_risk")
    shop.run("query order_cancellation_risk --as-of 2025-02-01")
    assert captured_dates == [
        ("2025-01-18", "2025-02-17 00:00:00"),
        ("2025-02-01", "2025-02-01 00:00:00"),
    ]


def test_quarantine_is_idempotent(shop):
    for _ in range(2):
        shop.run("quarantine --load-date 2025-02-17")
    reasons = [
        shop.select("reason", f"rejects/{name}")
        for name in ("orders", "feedback_records")
    ]
    assert reasons == [[("missing_customer_id",)], [("too_few_fields",)]]


def test_streaming_fact_table_matches_batch(shop):
    staging_paths = " ".join(
        f"{shop.root}/{name}.parquet"
        for name in ("stg_orders", "stg_product", "stg_feedback")
    )
    shop.run(f"stream order_fact {staging_paths}")
    columns = "order_id, product_name, feedback_text"
    assert shop.select(columns, "streams/order_fact/table/facts") == shop.select(
        columns, "facts/orders"
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "--warehouse" in capsys.readouterr().out
