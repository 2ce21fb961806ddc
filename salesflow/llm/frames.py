"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.arrays import iter_chunks
from salesflow.operators.joins import skew_join
from salesflow.operators.ranking import rank_rows
from salesflow.session import settings

# Maximum number of ids to broadcast. Broadcasting avoids shuffling the document texts.
BROADCAST_IDS = 2_000_000

# Number of slices an array is split into for summing. Each slice is reduced by one task.
SUM_SLICES = 64


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded chunks of texts in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Mark the UDF as nondeterministic so that Spark does not duplicate the call in every filter on its result.
    return map_chunks.asNondeterministic()(sanitize_text(text))


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield size-bounded chunks of texts from a task's single-column record batches."""
    for batch in batches:
        yield from iter_chunks(batch.column(0))


def sum_over_partitions(
    documents: DataFrame,
    partition_func: Callable[[Iterator[pa.Array]], np.ndarray],
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Apply ``partition_func`` to each partition's texts and sum the resulting arrays of the given ``shape``.

    Only non-zero rows are shuffled. Executors sum them incrementally, so the driver collects at most one
    array's worth of data regardless of the number of partitions.
    """
    schema = "slice int, rows binary, values binary"
    slice_size = -(-shape[0] // SUM_SLICES)

    def serialize_slices(array: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, shape[0], slice_size):
            indices = (
                start + np.flatnonzero(array[start : start + slice_size].any(axis=1))
            ).astype(np.int32)
            if len(indices):
                columns = [
                    pa.array([start], pa.int32()),
                    [indices.tobytes()],
                    [array[indices].astype(dtype).tobytes()],
                ]
                yield pa.record_batch(columns, ["slice", "rows", "values"])

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for indices, values in zip(batch["rows"], batch["values"]):
                update = np.frombuffer(values.as_py(), dtype).reshape(-1, shape[1])
                total[np.frombuffer(indices.as_py(), np.int32)] += update
        return total

    def make_mapper(
        aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    ) -> Callable:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                yield from serialize_slices(aggregate(chain([first], batches)))

        return map_partition

    partial_sums = documents.select(sanitize_text("text").alias("text")).mapInArrow(
        make_mapper(lambda batches: partition_func(text_chunks(batches))), schema
    )
    return sum_slices(
        partial_sums.repartition("slice")
        .mapInArrow(make_mapper(sum_slices), schema)
        .toArrow()
        .to_batches()
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that deletes each query's shuffle files as soon as the query finishes.

    Intended for steps that each materialize their result.
    """
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def filter_by_ids(
    df: DataFrame, materialized_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Triggers a count of the ids and broadcasts them if within `BROADCAST_IDS`."""
    ids = materialized_ids.select(F.col("doc_id").cast(df.schema["doc_id"].dataType))
    if ids.count() <= BROADCAST_IDS:
        return df.join(
            F.broadcast(ids.toDF("_listed_id")),
            F.col("doc_id") == F.col("_listed_id"),
            how,
        )
    wrapped = df.select("doc_id", F.struct("*").alias("row"))
    return skew_join(wrapped, ids, ["doc_id"], how).select("row.*")


def add_row_numbers(
    df: DataFrame, group_key: Column, order: list[Column], name: str
) -> DataFrame:
    """Add zero-based row numbers within each non-null ``group_key``, sorted by ``order``.

    Groups can be arbitrarily large. Tied rows get consecutive numbers.
    """
    sort_keys = [key.alias(f"key{i}") for i, key in enumerate(order)]
    wrapped = df.select(group_key.alias("grp"), *sort_keys, F.struct("*").alias("row"))
    ranked = rank_rows(
        wrapped,
        ["grp"],
        [F.asc_nulls_last(f"key{i}") for i in range(len(sort_keys))],
        "rank",
    )
    return ranked.select(
        F.col("row").withField(name, F.col("rank") - 1).alias("row")
    ).select("row.*")


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
