"""Streaming jobs over the feedback folder. Unlike the batch load, they also ingest late-arriving files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.dates import to_utc_ntz
from salesflow.operators.conform import as_struct_type
from salesflow.operators.key_sets import KeySet
from salesflow.operators.rows import require_keys
from salesflow.plans.feedback import (
    FEEDBACK_SERIES,
    filter_daily_files,
    stage_feedback_per_file,
    parse_valid_feedback,
    parse_rating,
)
from salesflow.schemas import STAGED_FEEDBACK
from salesflow.sinks.keyed import KeyedTable
from salesflow.sinks.parquet import read_or_empty, replace_partitions
from salesflow.sources.csv_files import read_records
from salesflow.storage import materialized
from salesflow.streaming.runner import (
    Progress,
    stream_file_listing,
    list_batch_files,
    start,
)


def arriving_feedback(
    spark: SparkSession, folder: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming listing of the daily feedback files in ``folder``, in arrival order."""
    return stream_file_listing(spark, folder, FEEDBACK_SERIES.glob, max_bytes_per_batch)


class StagedFeedbackFiles:
    """A staging table with one cleaned row per file and order, partitioned by the file's UTC arrival date.

    Each date is subpartitioned by filename, so reloading a file overwrites only that file's rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def follow(self, files_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that loads each file from `arriving_feedback` once."""
        return start(files_df, self.store, config)

    def store(self, files_df: DataFrame, batch_id: int) -> None:
        """Stage the files in one micro-batch."""
        staged_df = stage_feedback_per_file(
            _read_file_records(files_df), to_utc_ntz(F.col("modified_at")).cast("date")
        )
        replace_partitions(
            staged_df.hint("rebalance", "filename"), self.path, "part_dt", "filename"
        )

    def read(self) -> DataFrame:
        """Return all staged rows."""
        schema = as_struct_type(STAGED_FEEDBACK)
        return read_or_empty(self.spark, schema, self.path).select(*schema.names)


class FirstFeedback:
    """Deduplicates feedback across all files, keeping the earliest record per order and counting ``duplicates``.

    A late-arriving file with an earlier date replaces the stored record. Adding counts is not idempotent,
    so each row tracks the last batch ID applied to it, and a replayed batch skips the rows it already updated.
    """

    _SCHEMA = (
        "order_id bigint, "
        "first struct<file_date: date, row_seq: bigint, customer_id: bigint, rating: double, filename: string>, "
        "records bigint, last_file_date date, batch_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["order_id"])

    def follow(self, files_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates the table from `arriving_feedback`. Keep the table and its checkpoint paired."""
        return start(files_df, self.store, config)

    def store(self, files_df: DataFrame, batch_id: int) -> None:
        """Aggregate one micro-batch of files by order and upsert the result."""
        valid_df = require_keys(
            parse_valid_feedback(_read_file_records(files_df)), ["order_id"]
        )
        rating = parse_rating(F.col("rating")).alias("rating")
        partial_aggregates_df = valid_df.select(
            "order_id",
            F.struct("file_date", "row_seq", "customer_id", rating, "filename").alias(
                "first"
            ),
            F.lit(1).alias("records"),
            F.col("file_date").alias("last_file_date"),
            F.lit(batch_id).alias("batch_id"),
        )
        with materialized(
            _merge_feedback_aggregates(partial_aggregates_df)
        ) as incoming_df:
            existing_df = self.table.lookup(KeySet(incoming_df.select("order_id")))
            unapplied_df = incoming_df.join(
                existing_df.filter(F.col("batch_id") >= batch_id),
                "order_id",
                "left_anti",
            )
            self.table.upsert(
                _merge_feedback_aggregates(existing_df.unionByName(unapplied_df))
            )

    def read(self) -> DataFrame:
        """Return the earliest feedback and the duplicate count for each order."""
        duplicate_count = (F.col("records") - 1).alias("duplicates")
        return self.table.read().select(
            "order_id",
            "first.customer_id",
            "first.rating",
            "first.filename",
            duplicate_count,
            "last_file_date",
        )


def _read_file_records(files_df: DataFrame) -> DataFrame:
    return filter_daily_files(
        read_records(files_df.sparkSession, list_batch_files(files_df))
    )


def _merge_feedback_aggregates(partial_aggregates_df: DataFrame) -> DataFrame:
    return partial_aggregates_df.groupBy("order_id").agg(
        F.min("first").alias("first"),
        F.sum("records").alias("records"),
        F.max("last_file_date").alias("last_file_date"),
        F.max("batch_id").alias("batch_id"),
    )
