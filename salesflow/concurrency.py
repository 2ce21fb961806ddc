"""Concurrency and partitioning helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run ``steps`` concurrently so that straggler tasks in one step do not leave the cluster idle.

    Waits for all steps to finish, then raises the first exception in step order, if any. The steps
    inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core, for CPU-bound per-row processing.

    A DataFrame that already has enough partitions is returned without a shuffle.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )
