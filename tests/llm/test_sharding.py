"""Tests for rendezvous sharding: balance, stability and slot assignment."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesflow.llm.sharding import (
    assign_shards,
    moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import get_executed_plan


def test_distributes_rows_by_weight_without_python_udfs(spark):
    counts = (
        spark.range(40_000).groupBy(rendezvous_shard(F.col("id"), [1, 0, 2, 5])).count()
    )
    assert dict(counts.collect()) == pytest.approx(
        {0: 5000, 2: 10_000, 3: 25_000}, rel=0.05
    )
    assert "Python" not in get_executed_plan(counts)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1] * 5, "new_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "old_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "new_shard", 2, 1 / 4),
    ],
)
def test_rebalancing_only_moves_rows_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moved_df = moved_records(spark.range(20_000), "id", [1] * 4, after)
    assert dict(moved_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: 20_000 * share}, rel=0.06
    )


def test_slots_are_contiguous_with_edge_cases_and_hot_key(spark, tmp_path):
    rows = (
        [(doc_id, "text", "web") for doc_id in range(400)]
        + [(7, "hot", "web")] * 200
        + make_edge_case_rows(1000)
    )
    documents_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(documents_df, "doc_id", [1] * 5)
    assert sharded_df.columns == documents_df.columns
    write_shards(sharded_df, str(tmp_path / "shards"))

    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in (
        spark.read.parquet(str(tmp_path / "shards"))
        .orderBy(F.asc_nulls_last("doc_id"), "slot")
        .collect()
    ):
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_doc.values())


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)
