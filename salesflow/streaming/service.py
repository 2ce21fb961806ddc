"""Health monitoring and alerting for calls to the product service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.session import settings
from salesflow.sinks.keyed import KeyedTable
from salesflow.sinks.parquet import read_snapshot, replace_table
from salesflow.sources.responses import with_failure_reason
from salesflow.streaming.runner import Progress, start

WINDOW = "15 minutes"

# Alert when the failure rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5

# Spark keeps one state store per shuffle partition, and a few are enough for one row per 15-minute window.
STATE_PARTITIONS = 4


def compute_call_health(responses_df: DataFrame) -> DataFrame:
    """Compute call and failure counts and an ``alert`` flag per 15-minute window, for batch or streaming input."""
    is_failure = F.isnotnull("reason")
    return (
        with_failure_reason(responses_df)
        .groupBy(F.window("fetched_at", WINDOW))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_failure).alias("failures"),
            F.min(F.when(is_failure, F.col("fetched_at"))).alias("first_failure_at"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "calls",
            "failures",
            (F.col("failures") * ALERT_RATE_DENOMINATOR > F.col("calls")).alias(
                "alert"
            ),
            "first_failure_at",
        )
    )


class ServiceAlerts:
    """Maintains `compute_call_health` metrics per window, and an alerts table of windows over the failure threshold.

    The counts are kept in Spark's state store. State grows with elapsed time rather than call volume, so no
    watermark is needed. Late-arriving successful calls can clear an alert.
    """

    _SCHEMA = "window_start timestamp_ntz, calls bigint, failures bigint, alert boolean, first_failure_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.alerts_path = f"{path}/alerts"
        self.windows = KeyedTable(
            spark, f"{path}/windows", self._SCHEMA, ["window_start"]
        )

    def follow(self, responses_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates both tables from the call log stream."""
        with settings(
            responses_df.sparkSession,
            {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)},
        ):
            return start(
                compute_call_health(responses_df), self.store, config, mode="update"
            )

    def store(self, windows_df: DataFrame, batch_id: int) -> None:
        """Upsert the window totals updated by one micro-batch, and rebuild the alerts table."""
        self.windows.upsert(windows_df)
        replace_table(self.read().filter("alert"), self.alerts_path)

    def read(self) -> DataFrame:
        """Return one row for each 15-minute window with at least one call."""
        return self.windows.read()

    def alerts(self) -> DataFrame:
        """Return one row for each 15-minute window whose failure rate exceeds the threshold."""
        return read_snapshot(self.spark, self._SCHEMA, self.alerts_path)
