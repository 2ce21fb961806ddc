"""Date-partitioned tables populated by daily loads."""

from collections.abc import Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salesflow.functions.dates import validate_grain, time_partition
from salesflow.operators.conform import (
    as_struct_type,
    conform_schema,
    empty_frame,
    warehouse_schema,
)
from salesflow.operators.rows import stamp_load_date
from salesflow.sinks.parquet import (
    clearing_unwritten,
    publish_folder,
    read_or_empty,
    replace_partitions,
)
from salesflow.storage import list_folders, make_folder

DAY_COLUMN = "part_dt"
CUSTOM_DAY_COLUMN = "part_day"
MONTH = "part_month"


class PartitionedTable:
    """A date-partitioned table that is loaded one full day at a time.

    By default a row's day is ``part_dt``, which must not be null. ``by`` may name any other date or timestamp
    column, whose date is stored in an extra ``part_day`` column; nulls then share one partition. With
    ``grain="month"`` the table is partitioned by ``part_month``, but loads still overwrite individual days.
    ``schema`` does not need to include these columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        grain: str = "day",
        by: str = DAY_COLUMN,
    ):
        self.spark = spark
        self.path = path
        self.grain = validate_grain(grain)
        self.by = by
        self.day_column = DAY_COLUMN if by == DAY_COLUMN else CUSTOM_DAY_COLUMN
        self.partition_column = self.day_column if self.grain == "day" else MONTH
        date_columns = list(dict.fromkeys([self.day_column, self.partition_column]))
        data_fields = [
            field for field in as_struct_type(schema) if field.name not in date_columns
        ]
        self.schema = StructType(
            data_fields + [StructField(name, DateType()) for name in date_columns]
        )

    def widened(self, batch_df: DataFrame) -> Self:
        """Return this table with its schema evolved to include the new columns in ``batch_df``.

        The new columns read as null for days written without them.
        """
        new_fields = [
            field
            for field in warehouse_schema(batch_df.schema)
            if field.name not in self.schema.names
        ]
        return type(self)(
            self.spark,
            self.path,
            StructType([*self.schema, *new_fields]),
            self.grain,
            self.by,
        )

    def create(self) -> None:
        """Create the table if it does not exist. Called before every load."""
        make_folder(self.spark, self.path)

    def publish(self, view_name: str, columns: Sequence[str] | None = None) -> None:
        """Publish the table as a SQL view that always reflects its current contents."""
        if not list_folders(self.spark, self.path):
            # Spark SQL infers the schema from the files, so an empty table needs an empty partition.
            empty_frame(self.spark, self.schema[:-1]).write.parquet(
                self._folder_of(date(1970, 1, 1))
            )
        publish_folder(self.spark, view_name, self.path, columns or self.schema.names)

    def read(self) -> DataFrame:
        """Read all rows."""
        return read_or_empty(self.spark, self.schema, self.path)

    def read_day(self, day: date) -> DataFrame:
        """Read the rows for ``day`` without listing other partitions."""
        partition = f"{self.partition_column}={self._partition_of(day)}"
        return read_or_empty(self.spark, self.schema, self.path, partition).filter(
            F.col(self.day_column) == day
        )

    def append(self, batch_df: DataFrame) -> None:
        """Append ``batch_df``. Not idempotent: loading the same batch again duplicates its rows."""
        self.create()
        output_df = self._laid_out(batch_df).hint("rebalance", self.day_column)
        output_df.write.mode("append").partitionBy(self.partition_column).parquet(
            self.path
        )

    def replace_days(
        self, batch_df: DataFrame, loaded: DataFrame | None = None
    ) -> None:
        """Overwrite the days present in ``batch_df``, leaving other days unchanged.

        Days in ``loaded``, typically the batch before filtering, are also overwritten, so a day with no
        remaining rows is cleared. Rebalancing colocates each day's rows and splits days too large for
        one task, which keeps the file count proportional to the data volume.
        """
        self._replace(
            batch_df, [] if loaded is None else self._stored_days_among(loaded)
        )

    def replace_day(self, batch_df: DataFrame, day: date) -> DataFrame:
        """Overwrite ``day`` with ``batch_df`` and return that day's stored rows.

        Tables partitioned by day are written without a shuffle. An empty batch leaves the data unchanged.
        """
        if self.by != DAY_COLUMN:
            raise ValueError(f"the rows of this table take their day from {self.by}")
        dated_df = stamp_load_date(batch_df, day)
        if self.grain == "month":
            self.replace_days(dated_df)
        else:
            self.create()
            replace_partitions(self._laid_out(dated_df), self.path, DAY_COLUMN)
        return self.read_day(day)

    def clear_day(self, day: date) -> None:
        """Delete all rows for ``day``."""
        self._replace(empty_frame(self.spark, self.schema), [day])

    def _replace(self, batch_df: DataFrame, extra_days: list[date]) -> None:
        self.create()
        output_df = self._laid_out(batch_df)
        if self.grain == "month":
            output_df = output_df.unionByName(
                self._rest_of_months([*self._days_of(output_df), *extra_days])
            )
        with clearing_unwritten(
            self.spark, self.schema[:-1], map(self._folder_of, extra_days)
        ):
            replace_partitions(
                output_df.hint("rebalance", self.day_column),
                self.path,
                self.partition_column,
            )

    def _partition_of(self, day: date) -> date:
        return day if self.grain == "day" else day.replace(day=1)

    def _folder_of(self, day: date) -> str:
        return f"{self.path}/{self.partition_column}={self._partition_of(day)}"

    def _laid_out(self, batch_df: DataFrame) -> DataFrame:
        time_column = (
            F.coalesce(
                DAY_COLUMN, F.raise_error(f"a row to be loaded has no {DAY_COLUMN}")
            )
            if self.by == DAY_COLUMN
            else F.col(self.by)
        )
        date_columns = {
            self.day_column: time_partition(time_column, "day"),
            self.partition_column: time_partition(time_column, self.grain),
        }
        return conform_schema(batch_df.withColumns(date_columns), self.schema)

    def _days_of(self, df: DataFrame) -> list[date]:
        return [
            day
            for (day,) in df.select(time_partition(F.col(self.by), "day"))
            .distinct()
            .collect()
            if day
        ]

    def _stored_days_among(self, df: DataFrame) -> list[date]:
        """Return the days in ``df`` whose partition exists. Rows for other days are not computed."""
        existing_partitions = [
            folder.partition("=")[2] for folder in list_folders(self.spark, self.path)
        ]
        partition_value = time_partition(F.col(self.by), self.grain).cast("string")
        return (
            self._days_of(df.filter(partition_value.isin(existing_partitions)))
            if existing_partitions
            else []
        )

    def _rest_of_months(self, days: list[date]) -> DataFrame:
        """Read the month partitions that contain ``days``, excluding the rows for those days."""
        months = sorted({self._partition_of(day) for day in days})
        return self.read().filter(
            F.col(MONTH).isin(months) & ~F.col(self.day_column).isin(days)
        )
