"""Watermarks that track the incremental load progress of each source."""

import logging
import re
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.conform import as_struct_type
from salesflow.schemas import LOAD_STATE
from salesflow.sinks.parquet import read_or_empty, replace_partitions

log = logging.getLogger(__name__)


class MalformedWatermarkError(ValueError):
    """Raised when a stored watermark cannot be parsed, since continuing would skip or reprocess data."""


def parse_date_strict(text: str) -> date:
    """Parse a date watermark in ``yyyy-MM-dd`` format."""
    return _parse(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def parse_time_strict(text: str) -> datetime:
    """Parse a timestamp watermark in ``yyyy-MM-dd HH:mm:ss`` format, with optional fractional seconds."""
    return _parse(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", datetime.fromisoformat
    )


def read_watermark[T](
    state_df: DataFrame,
    table: str,
    load_date: date,
    parser: Callable[[str], T] = parse_date_strict,
) -> T | None:
    """Return the highest watermark committed for ``table`` before ``load_date``, or None.

    The watermark for ``load_date`` itself is excluded so that a rerun rebuilds its entire partition.
    The state has only one row per load, so every value is collected and validated.
    """
    prior_loads_df = state_df.filter(
        (F.col("table_name") == table) & (F.col("load_date") < load_date)
    )
    return max(
        (
            parser(text)
            for (text,) in prior_loads_df.select("watermark").collect()
            if text
        ),
        default=None,
    )


class Watermarks:
    """Persisted load state with one watermark per table and load date, partitioned by table name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema = as_struct_type(LOAD_STATE)

    def read(self) -> DataFrame:
        """Return the load state of all tables."""
        return read_or_empty(self.spark, self.schema, self.path).select(
            *self.schema.names
        )

    def before[T](
        self,
        table: str,
        load_date: date,
        parser: Callable[[str], T] = parse_date_strict,
    ) -> T | None:
        """Return the starting watermark for the ``load_date`` load; see `read_watermark`."""
        return read_watermark(self._state_of(table), table, load_date, parser)

    def commit(self, table: str, load_date: date, watermark: date | datetime) -> None:
        """Commit a load's watermark after its data has been written. Other tables' state is unaffected."""
        watermark_df = self.spark.range(1, numPartitions=1).select(
            F.lit(table).alias("table_name"),
            F.lit(load_date).alias("load_date"),
            F.lit(str(watermark)).alias("watermark"),
        )
        self.restore(
            self._state_of(table)
            .filter(F.col("load_date") != load_date)
            .unionByName(watermark_df)
        )
        log.info(
            "Saved watermark %s for the %s load of %s", watermark, table, load_date
        )

    def restore(self, state_df: DataFrame) -> None:
        """Overwrite the load state of every table present in ``state_df``."""
        replace_partitions(state_df.coalesce(1), self.path, "table_name")

    def _state_of(self, table: str) -> DataFrame:
        if not re.fullmatch(r"[\w.-]+", table):
            raise ValueError(f"{table!r} cannot name a table")
        return read_or_empty(self.spark, self.schema, self.path, f"table_name={table}")


def _parse[T](text: str, pattern: str, convert: Callable[[str], T]) -> T:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise MalformedWatermarkError(f"malformed watermark {text!r}")
    try:
        return convert(text)
    except ValueError as error:
        raise MalformedWatermarkError(
            f"malformed watermark {text!r}: {error}"
        ) from error
