"""Helpers for creating file streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from salesflow.storage import StoredFile

# By default a file source silently skips files a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    Without ``every``, the query processes all available data and stops, which suits a scheduled job. With a
    trigger interval such as ``"1 minute"``, it keeps running.
    """

    checkpoint: str
    every: str | None = None


def build_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file in a folder, regardless of file age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    return (
        build_file_stream_reader(spark, max_bytes_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def stream_file_listing(
    spark: SparkSession, folder: str, glob: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Return a stream with one row per new file in ``folder`` that matches ``glob``.

    The stream tracks new files without reading their contents. Use it for formats whose parsing needs
    window functions or line order, which are only available in batch queries.
    """
    listing_df = build_file_stream_reader(spark, max_bytes_per_batch).load(
        folder, "binaryFile", _FILE_LISTING_SCHEMA, pathGlobFilter=glob
    )
    return listing_df.select("path", "length")


def list_batch_files(batch_df: DataFrame) -> list[StoredFile]:
    """List the files in one micro-batch of `stream_file_listing`."""
    return sorted(
        StoredFile(path.rpartition("/")[2], path, size)
        for path, size in batch_df.collect()
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    config: Progress,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its batch ID."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", config.checkpoint)
    )
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
