"""Test the shared checkpoint folder and concurrent step execution."""

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from salesflow.concurrency import ensure_min_partitions, run_concurrently
from salesflow.storage import materialized, get_checkpoint_folder


def test_materialized_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert (
            file.is_relative_to(get_checkpoint_folder(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_folder():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///scratch/"})
    mock_spark.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    assert get_checkpoint_folder(mock_spark) == "hdfs:///scratch"
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def fail():
        start_barrier.wait()
        raise LookupError("first step")

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(LookupError, match="first step"):
        run_concurrently(spark, fail, count_rows)
    assert counts == [5]


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
