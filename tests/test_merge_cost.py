"""Tests for the shuffle volume of merges and reads when no table is small enough to broadcast automatically."""

from datetime import date

import pytest

from salesflow.operators import key_sets
from salesflow.operators.dedup import descending_nulls_last
from salesflow.operators.key_sets import KeySet
from salesflow.plans.queries import changed_orders_to_fact
from salesflow.session import settings
from salesflow.sinks.keyed import KeyedTable
from tests.support import collect_rows, count_shuffled_rows, write_extract

ROWS = 20_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def every(spark, step, version):
    return spark.range(0, ROWS, step).selectExpr(
        "id AS k", f"{version} AS version", "string(id) AS value"
    )


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k bigint, version int, value string", ["k"]
    )
    table.overwrite(every(spark, 1, 1))
    return table


def test_sparse_key_lookup_does_not_shuffle_unmatched_rows(spark, table):
    matched_df = table.lookup(KeySet(every(spark, 100, 1).select("k")))
    assert count_shuffled_rows(matched_df, "value") < ROWS / 50
    assert collect_rows(matched_df) == collect_rows(every(spark, 100, 1))


@pytest.mark.parametrize("words", [1, 2**20], ids=["crowded sieve", "roomy sieve"])
def test_changed_orders_to_fact_shuffles_each_fact_table_at_most_once(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(key_sets, "SIEVE_WORDS", words, raising=False)
    tables = {
        "stg_orders": [
            (n, 1, "2024-12-01 10:00:00", "1.00", "PAID", 1, 1, "1.00", "2024-12-01")
            for n in range(500)
        ],
        "stg_product": [(1, "Cup", None, "1.00", True, "2024-12-01")],
        "src_orders": [
            (n, 1, "2024-12-01 10:00:00", "1.00", "shipped", "2025-01-02")
            for n in (7, 500)
        ],
        "src_order_items": [(n, 1, 1, "1.00") for n in (7, 500)],
    }
    result_df = changed_orders_to_fact(
        spark, write_extract(tmp_path, tables), [date(2025, 1, 15)]
    )
    assert count_shuffled_rows(result_df, "status") <= 500 + 502
    expected = {n: ("PAID", "2024-12-01", "unchanged") for n in range(500)}
    expected |= {
        7: ("SHIPPED", "2025-01-15", "updated"),
        500: ("SHIPPED", "2025-01-15", "inserted"),
    }
    assert collect_rows(result_df, "order_id", "status", "part_dt", "change_type") == [
        (n, *row) for n, row in expected.items()
    ]


def test_batch_and_matching_existing_rows_are_shuffled_at_most_once(spark, table):
    table.upsert(every(spark, 4, 3))
    updates_df = table.winners(every(spark, 2, 2), descending_nulls_last("version"))
    assert count_shuffled_rows(updates_df, "value") <= ROWS / 2 + ROWS / 2 + ROWS / 4
    assert collect_rows(updates_df) == [(k, 2, str(k)) for k in range(2, ROWS, 4)]


def test_read_does_not_shuffle_unchanged_rows(spark, table):
    table.upsert(every(spark, 100, 2))
    result_df = table.read()
    assert count_shuffled_rows(result_df, "value") < ROWS / 50
    assert collect_rows(result_df) == [
        (k, 1 if k % 100 else 2, str(k)) for k in range(ROWS)
    ]
