"""Tests for table sinks: overwrite scope, upserts, failure handling and watermarks."""

from datetime import date, datetime
from os.path import getsize
from random import Random

import pytest
from pyspark.errors import PySparkException

from salesflow import schemas
from salesflow.operators.dedup import descending_nulls_last
from salesflow.operators.key_sets import KeySet
from salesflow.sinks.keyed import DELETED_COLUMN, KeyedTable
from salesflow.sinks.parquet import read_snapshot, replace_table
from salesflow.sinks.partitioned import PartitionedTable
from salesflow.sinks.state import State
from salesflow.sinks.watermarks import MalformedWatermarkError, parse_time_strict
from tests.support import list_data_files, failing, make_df, collect_rows, stopping

DATED_SCHEMA = "n bigint, part_dt date"
INITIAL_ROWS = [(1, "2025-01-31"), (2, "2025-02-16"), (3, "2025-02-17")]


@pytest.fixture(params=["day", "MONTH"])
def table(spark, tmp_path, request):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), DATED_SCHEMA, request.param
    )
    partitioned_table.append(make_df(spark, DATED_SCHEMA, INITIAL_ROWS))
    return partitioned_table


def content(table):
    return collect_rows(table.read(), "n", "part_dt")


class TestPartitionedTable:
    def test_replace_days_overwrites_only_days_in_batch(self, spark, table):
        january_files = list_data_files(table.path, "*=2025-01-*")
        batch = [(4, "2025-02-17"), (4, "2025-02-17"), (5, "2025-03-01")]
        for _ in range(2):
            table.replace_days(make_df(spark, DATED_SCHEMA, batch))
        assert content(table) == INITIAL_ROWS[:2] + batch
        assert (
            january_files
            and list_data_files(table.path, "*=2025-01-*") == january_files
        )

    def test_replace_day_sets_partition_date_and_returns_written_rows(
        self, spark, table
    ):
        written_df = table.replace_day(
            make_df(spark, "n int", [(9,)]), date(2025, 2, 16)
        )
        assert collect_rows(written_df, "n", "part_dt") == [(9, "2025-02-16")]
        assert content(table) == [INITIAL_ROWS[0], INITIAL_ROWS[2], (9, "2025-02-16")]

    def test_replace_days_clears_loaded_days_without_rows(self, spark, table):
        table.replace_days(
            make_df(spark, DATED_SCHEMA, [(4, "2025-03-01")]),
            loaded=make_df(spark, DATED_SCHEMA, INITIAL_ROWS[:2]),
        )
        assert content(table) == [INITIAL_ROWS[2], (4, "2025-03-01")]

    def test_append_preserves_existing_data(self, spark, table):
        files_before = list_data_files(table.path)
        table.append(make_df(spark, DATED_SCHEMA, INITIAL_ROWS[2:]))
        assert content(table) == INITIAL_ROWS + INITIAL_ROWS[
            2:
        ] and files_before < list_data_files(table.path)

    def test_empty_and_failed_loads_leave_files_unchanged(self, spark, table):
        files_before = list_data_files(table.path)
        table.replace_days(make_df(spark, DATED_SCHEMA, []))
        with pytest.raises(PySparkException, match="made to fail"):
            table.replace_day(
                failing(make_df(spark, "n bigint", [(9,)]), "n"), date(2025, 2, 17)
            )
        with pytest.raises(PySparkException, match="has no part_dt"):
            table.replace_days(
                make_df(spark, DATED_SCHEMA, [(9, "2025-02-17"), (9, None)])
            )
        assert list_data_files(table.path) == files_before

    def test_published_table_is_queryable_with_sql(self, spark, table):
        table.publish(f"loads_by_{table.grain}")
        assert (
            collect_rows(spark.sql(f"SELECT n, part_dt FROM loads_by_{table.grain}"))
            == INITIAL_ROWS
        )

    def test_rejects_unknown_partition_grain(self, spark, tmp_path):
        with pytest.raises(ValueError, match="unknown partition grain"):
            PartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "week")


class TestReplacedTable:
    def test_failed_write_preserves_previous_snapshot(self, spark, tmp_path):
        replace_table(spark.range(2), str(tmp_path))
        with pytest.raises(PySparkException, match="made to fail"):
            replace_table(failing(spark.range(5), "id"), str(tmp_path))
        assert collect_rows(read_snapshot(spark, "id bigint", str(tmp_path))) == [
            (0,),
            (1,),
        ]

    def test_empty_input_replaces_table_and_preserves_unrelated_files(
        self, spark, tmp_path
    ):
        (tmp_path / "notes.txt").write_text("not part of the table")
        assert [
            replace_table(spark.range(size), str(tmp_path)).count()
            for size in (0, 3, 0, 0, 1)
        ] == [0, 3, 0, 0, 1]
        assert (tmp_path / "notes.txt").exists()


class TestKeyedTable:
    SCHEMA = "k bigint, version int, value string"

    @pytest.fixture
    def keyed(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), self.SCHEMA, ["k"])
        keyed_table.upsert(
            make_df(
                spark,
                self.SCHEMA,
                [(-1, 2, "a"), (1, 2, "b"), (2, 2, "c"), (11, 2, "d")],
            )
        )
        return keyed_table

    def test_merge_keeps_latest_version_and_prefers_incoming_row_on_tie(
        self, spark, keyed
    ):
        rows = [
            (1, 1, "older"),
            (2, 3, None),
            (11, 2, "tied"),
            (25, 1, "x"),
            (25, 2, "y"),
        ]
        for _ in range(2):
            keyed.merge(
                make_df(spark, self.SCHEMA, rows), descending_nulls_last("version")
            )
        assert collect_rows(keyed.read()) == [
            (-1, 2, "a"),
            (1, 2, "b"),
            (2, 3, None),
            (11, 2, "tied"),
            (25, 2, "y"),
        ]

    def test_uncommitted_upsert_is_not_visible(self, spark, keyed):
        rows_before = collect_rows(keyed.read())
        with stopping(State, "write"):
            keyed.upsert(make_df(spark, self.SCHEMA, [(11, 0, "lost")]))
        keyed.upsert(make_df(spark, self.SCHEMA, []))
        assert collect_rows(keyed.read()) == rows_before

    def test_compaction_preserves_upserts_and_deletes(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("salesflow.sinks.keyed.MAX_LAYERS", 2)
        table, expected, rng = (
            KeyedTable(spark, str(tmp_path), self.SCHEMA, ["k"]),
            {},
            Random(1),
        )
        for version, size in enumerate([3000, 30, 30, 30, 3000, 30]):
            keys = rng.sample(range(size * 2), size)
            rows = [
                (key, version, str(rng.random()), rng.random() < 0.3) for key in keys
            ]
            table.upsert(
                make_df(
                    spark, f"{self.SCHEMA}, {DELETED_COLUMN} boolean", rows
                ).coalesce(1)
            )
            expected |= {row[0]: row for row in rows}
            assert collect_rows(table.read()) == sorted(
                row[:3] for row in expected.values() if not row[3]
            )
        lookup_keys = KeySet(spark.range(60).toDF("k"))
        assert collect_rows(table.lookup(lookup_keys)) == collect_rows(
            table.read().filter("k < 60")
        )
        assert len(list(tmp_path.glob("layer=*"))) <= 4

    @pytest.mark.parametrize("key", ["id", "xxhash64(id)"], ids=["dense", "random"])
    def test_small_merge_does_not_rewrite_large_table(self, spark, tmp_path, key):
        def make_batch(step, version):
            columns = (
                f"{key} AS k",
                f"{version} AS version",
                "string(hash(id)) AS value",
            )
            return spark.range(0, 10**6, step).selectExpr(*columns)

        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["k"])
        table.overwrite(make_batch(1, 1))
        files_before = list_data_files(table.path)
        table.merge(make_batch(10**4, 2), descending_nulls_last("version"))
        assert sum(
            map(getsize, list_data_files(table.path) - files_before)
        ) < 0.01 * sum(map(getsize, files_before))
        assert collect_rows(table.read().groupBy("version").count()) == [
            (1, 10**6 - 100),
            (2, 100),
        ]


def test_partitions_by_custom_timestamp_column(spark, tmp_path):
    schema = "n bigint, at timestamp_ntz"
    table = PartitionedTable(spark, str(tmp_path), schema, by="at")
    table.replace_days(
        make_df(
            spark,
            schema,
            [(1, "2025-02-16 10:00:00"), (2, "2025-02-17 10:00:00"), (3, None)],
        )
    )
    table.replace_days(make_df(spark, schema, [(4, "2025-02-17 23:00:00"), (5, None)]))
    assert collect_rows(table.read(), "n", "part_day") == [
        (1, "2025-02-16"),
        (4, "2025-02-17"),
        (5, None),
    ]


class TestWatermarks:
    def test_reads_only_watermarks_committed_by_earlier_loads(self, warehouse):
        watermarks = warehouse.watermarks
        assert watermarks.before("orders", date(2025, 1, 9)) is None
        watermarks.commit("orders", date(2025, 1, 5), date(2025, 1, 4))
        watermarks.commit("orders", date(2025, 1, 9), date(2025, 1, 9))
        watermarks.commit("orders", date(2025, 1, 9), date(2025, 1, 8))
        watermarks.commit("changes", date(2025, 1, 5), datetime(2025, 1, 5, 1, 2, 3, 4))
        assert [
            watermarks.before("orders", date(2025, 1, day)).day for day in (9, 10)
        ] == [4, 8]
        assert watermarks.before("changes", date.max, parse_time_strict) == datetime(
            2025, 1, 5, 1, 2, 3, 4
        )
        assert watermarks.read().count() == 3

    @pytest.mark.parametrize(
        "text", ["2025-2-1", "2025-02-30", "20250201", "yesterday"]
    )
    def test_malformed_watermark_raises(self, spark, warehouse, text):
        state_rows = [
            ("orders", "2025-02-01", text),
            ("orders", "2025-02-02", "2025-02-02"),
            ("feedback", "2025-02-01", ""),
        ]
        warehouse.watermarks.restore(make_df(spark, schemas.LOAD_STATE, state_rows))
        with pytest.raises(MalformedWatermarkError):
            warehouse.watermarks.before("orders", date.max)
        assert warehouse.watermarks.before("feedback", date.max) is None
