"""Load customer feedback from daily CSV files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.concurrency import ensure_min_partitions
from salesflow.functions.dates import normalize_date
from salesflow.functions.numbers import null_outside_range, parse_id, parse_number
from salesflow.functions.quoting import header_names
from salesflow.functions.text import clean_text, default_text
from salesflow.operators.dedup import first_per_key, ascending_nulls_last
from salesflow.operators.joins import skew_join
from salesflow.operators.rows import require_keys, with_column_once
from salesflow.plans.warehouse import Warehouse
from salesflow.schemas import FEEDBACK_CSV_COLUMNS
from salesflow.sinks.state import State
from salesflow.sources.csv_files import parse_records, read_records
from salesflow.sources.daily_files import LOOKBACK_DAYS, DailyFiles

log = logging.getLogger(__name__)

FEEDBACK = "feedback"
FEEDBACK_SERIES = DailyFiles(FEEDBACK)
NO_FEEDBACK = "No feedback provided"
LOWEST_RATING, HIGHEST_RATING = 1, 5


def filter_daily_files(df: DataFrame) -> DataFrame:
    """Derive ``file_date`` from ``filename`` and drop rows from files that do not match the daily naming pattern."""
    return require_keys(
        df.withColumn("file_date", FEEDBACK_SERIES.date_of(F.col("filename"))),
        ["file_date"],
    )


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of all daily files in ``folder``."""
    return filter_daily_files(
        read_records(spark, FEEDBACK_SERIES.present(spark, folder))
    )


def get_archived_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Reconstruct the raw records of the daily files from the archived file listing and contents."""
    headers = filter_daily_files(files).withColumn(
        "header", header_names(F.col("header_line"))
    )
    non_empty_records = ensure_min_partitions(
        records.filter(F.col("record_text") != "")
    )
    return skew_join(
        non_empty_records,
        headers.select("filename", "file_date", "header"),
        ["filename"],
    )


def parse_feedback(records: DataFrame) -> DataFrame:
    """Parse raw records into feedback columns, casting only the ids. Corrupt records get a ``reason``."""
    parsed = parse_records(records, FEEDBACK_CSV_COLUMNS)
    for name in ("order_id", "customer_id"):
        parsed = with_column_once(parsed, name, parse_id(F.col(name)))
    return parsed


def parse_valid_feedback(records: DataFrame) -> DataFrame:
    """Apply `parse_feedback` and drop corrupt records."""
    return (
        parse_feedback(records).filter(F.isnull("reason")).drop("reason", "record_text")
    )


def read_feedback_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the parseable rows of all daily files, without cleaning, along with each row's file name and date."""
    return parse_valid_feedback(read_folder_records(spark, folder)).select(
        *FEEDBACK_CSV_COLUMNS, "filename", "file_date"
    )


def first_feedback(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Deduplicate to each key's first record in its earliest file. Runs before cleaning and ignores data quality."""
    return first_per_key(df, keys, ascending_nulls_last("file_date", "row_seq"))


def parse_rating(text: Column) -> Column:
    """Parse a rating, allowing fractional values. Return null if it is invalid or out of range."""
    return null_outside_range(parse_number(text), LOWEST_RATING, HIGHEST_RATING)


def clean_feedback(df: DataFrame) -> DataFrame:
    """Strip symbols from the text and parse the rating and date. Invalid values become null; no rows are dropped."""
    return df.withColumns(
        {
            "feedback_text": default_text(
                clean_text(F.col("feedback_text")), NO_FEEDBACK
            ),
            "rating": parse_rating(F.col("rating")),
            "feedback_date": normalize_date(F.col("feedback_date")),
        }
    )


def stage_feedback_per_file(records: DataFrame, part_dt: Column) -> DataFrame:
    """Convert raw records to staging rows, treating each file as a separate load dated ``part_dt``."""
    cleaned = clean_feedback(
        first_feedback(parse_valid_feedback(records), ["filename", "order_id"])
    )
    return cleaned.select(*FEEDBACK_CSV_COLUMNS, "filename", part_dt.alias("part_dt"))


def read_incremental_records(
    folder: str,
    warehouse: Warehouse,
    load_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    allow_empty: bool = True,
) -> DataFrame:
    """Read the raw records of the files expected since the watermark."""
    watermark = warehouse.watermarks.before(FEEDBACK, load_date)
    expected_files = FEEDBACK_SERIES.lookback_manifest(
        watermark, load_date, lookback_days
    )
    files = FEEDBACK_SERIES.present(warehouse.spark, folder, expected_files)
    log.info(
        "Feedback for %s: %d of %d due files are present",
        load_date,
        len(files),
        len(expected_files),
    )
    if expected_files and not files and not allow_empty:
        raise FileNotFoundError(
            f"none of the files from {expected_files[0]} to {expected_files[-1]} is in {folder}"
        )
    return filter_daily_files(read_records(warehouse.spark, files))


def load_feedback(
    folder: str,
    warehouse: Warehouse,
    load_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    allow_empty: bool = False,
) -> DataFrame:
    """Stage one cleaned row per order from the files expected since the watermark, and return the load's partition.

    Missing files are skipped. If all are missing, the feed is probably broken and the load fails unless
    ``allow_empty`` is set. The watermark advances to the load date once rows have been written, so files that
    arrive later must be picked up by `catch_up_feedback` or the streaming job.
    """
    records = read_incremental_records(
        folder, warehouse, load_date, lookback_days, allow_empty
    )
    batch = clean_feedback(first_feedback(parse_valid_feedback(records)))
    staged = warehouse.feedback.replace_day(
        batch.select(*FEEDBACK_CSV_COLUMNS, "filename"), load_date
    )
    if not staged.isEmpty():
        warehouse.watermarks.commit(FEEDBACK, load_date, load_date)
    return staged


def catch_up_feedback(folder: str, warehouse: Warehouse) -> None:
    """Backfill daily files of any age into staging, where fact table refreshes and rebuilds can read them.

    Each file is staged under its own date, so a late-arriving file never overrides newer feedback. Files that
    are unchanged since an earlier backfill processed them are skipped.
    """
    table = warehouse.caught_up_feedback
    state = State(warehouse.spark, table.path, "files")
    processed_files = state.read()
    available_files = FEEDBACK_SERIES.present(warehouse.spark, folder)
    if files := [
        file
        for file in available_files
        if processed_files.get(file.name) != [file.size, file.modified]
    ]:
        filenames = warehouse.spark.range(1).select(
            F.explode(F.lit([file.name for file in files])).alias("filename")
        )
        table.replace_days(
            stage_feedback_per_file(
                filter_daily_files(read_records(warehouse.spark, files)),
                F.col("file_date"),
            ),
            loaded=filter_daily_files(filenames).withColumnRenamed(
                "file_date", "part_dt"
            ),
        )
        state.write(
            processed_files | {file.name: [file.size, file.modified] for file in files}
        )
