"""Helpers for building test data and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.schemas import FEEDBACK_CSV_COLUMNS
from salesflow.session import settings
from salesflow.sources.extract import TABLES


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. Dates, timestamps and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_extract(extract_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            extract_dir / f"{name}.parquet",
        )
    return str(extract_dir)


def write_feedback(
    feedback_dir: str, file_date: str, *records: str, arrived: str | None = None
) -> None:
    """Write the feedback CSV for ``file_date``, setting its modification time to ``arrived`` (UTC) if given."""
    path = Path(feedback_dir, f"feedback_{file_date.replace('-', '_')}.csv")
    path.write_text("\n".join([",".join(FEEDBACK_CSV_COLUMNS), *records, ""]))
    if arrived:
        arrival_ts = datetime.fromisoformat(arrived).replace(tzinfo=UTC).timestamp()
        os.utime(path, (arrival_ts, arrival_ts))


def list_data_files(table_dir: str, partition_glob: str = "*") -> set[Path]:
    """Return the Parquet files in a table's matching partitions. Every write generates new file names."""
    return set(Path(table_dir).glob(f"{partition_glob}/**/*.parquet"))


def failing(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with an injected error that fails any task evaluating ``column``."""
    return df.withColumn(
        column,
        F.when(F.rand() < 0, F.col(column)).otherwise(F.raise_error("made to fail")),
    )


@contextmanager
def stopping(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Simulate a crash by aborting the block at the first call to ``method`` that matches ``when``."""
    original = getattr(owner, method)

    def interrupt_or_call(*args):
        if when(*args):
            raise InterruptedError
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, interrupt_or_call)
        yield


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with dates, timestamps and decimals as strings."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(map(_to_plain_value, row)) for row in selected_df.collect()),
        key=_nulls_last,
    )


def run_sql(sql: str, extract_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables of an extract."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{extract_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, extract_dir: str) -> None:
    """Assert that columns, types and rows match DuckDB's, ignoring row order and rounding floats to about nine digits."""
    actual = df.toArrow()
    expected = run_sql(sql, extract_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node_type == "ShuffleExchangeExec"
            and f'"name":"{column}"' in node.schema().json()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if not isinstance(value, str):
        return value
    if pa.types.is_decimal(data_type):
        return Decimal(value)
    if pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return datetime.fromisoformat(value) if pa.types.is_timestamp(data_type) else value


def _to_plain_value(value: object) -> object:
    return str(value) if isinstance(value, (Decimal, date)) else value


def _nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *[
                map(_normalize_for_comparison, column.to_pylist())
                for column in table.columns
            ]
        )
    )


def _normalize_for_comparison(value: object) -> object:
    """Round floats for comparison. Scaling by pi first moves simple fractions away from rounding boundaries."""
    return f"{value * math.pi:.8e}" if isinstance(value, float) else value
