"""Streaming jobs for order changes and payments.

Corrections can arrive arbitrarily late, so no watermark could safely evict an order from Spark's state store.
These jobs keep their state in the stored tables instead, and look up only the orders in each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow import schemas
from salesflow.functions.dates import start_of_hour
from salesflow.functions.numbers import money_sum
from salesflow.functions.text import fold_label
from salesflow.operators.dedup import (
    first_per_key,
    descending_nulls_last,
    ascending_nulls_last,
)
from salesflow.operators.joins import skew_join
from salesflow.operators.key_sets import KeySet
from salesflow.operators.rows import require_keys, union_batches
from salesflow.plans.current import change_dedup_ordering
from salesflow.plans.orders import get_valid_orders
from salesflow.sinks.keyed import KeyedTable
from salesflow.storage import materialized
from salesflow.streaming.runner import Progress, start


class CurrentOrders:
    """Maintains the latest state of each order. An out-of-order change never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, f"{schemas.ORDER}, last_updated timestamp_ntz", ["order_id"]
        )

    def follow(self, changes_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates the table from a stream of source order rows, ignoring invalid rows."""
        return start(get_valid_orders(changes_df), self.store, config)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of valid changes."""
        self.table.merge(changes_df, change_dedup_ordering())

    def read(self) -> DataFrame:
        """Return the latest record for each order."""
        return self.table.read()


class HourlySales:
    """Maintains hourly order counts and revenue, counting each order once, at its latest order time.

    A corrected timestamp can move an order to another hour, so each micro-batch subtracts the superseded records
    and adds the new ones. The hourly table is written first, tagged with the orders table version used to compute
    the deltas. This makes replays idempotent: either the tag matches or the orders have already been merged.
    """

    _HOURS = (
        f"hour_start timestamp_ntz, order_count bigint, revenue {schemas.MONEY_SUM}"
    )
    _ORDERS = f"order_id bigint, order_date timestamp_ntz, total_amount {schemas.MONEY}"

    def __init__(self, spark: SparkSession, path: str):
        self.orders = KeyedTable(spark, f"{path}/orders", self._ORDERS, ["order_id"])
        self.hours = KeyedTable(spark, f"{path}/hours", self._HOURS, ["hour_start"])

    def follow(self, orders_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that updates the hourly table from a stream of source order rows."""
        return start(
            get_valid_orders(orders_df).select(*self.orders.schema.names),
            self.store,
            config,
        )

    def store(self, orders_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of valid orders."""
        ordering = descending_nulls_last("order_date") + ascending_nulls_last(
            "total_amount"
        )
        version = self.orders.version()
        with (
            materialized(
                first_per_key(orders_df, ["order_id"], ordering)
            ) as deduped_df,
            materialized(self.orders.winners(deduped_df, ordering)) as updates_df,
        ):
            if self.hours.mark() != version:
                superseded_df = self.orders.lookup(
                    KeySet(updates_df.select("order_id"))
                )
                with materialized(
                    _sum_by_hour(
                        _to_hourly_deltas(updates_df, 1),
                        _to_hourly_deltas(superseded_df, -1),
                    )
                ) as deltas_df:
                    existing_df = self.hours.lookup(
                        KeySet(deltas_df.select("hour_start"))
                    )
                    self.hours.upsert(
                        _sum_by_hour(existing_df, deltas_df), mark=version
                    )
            self.orders.upsert(updates_df)

    def read(self) -> DataFrame:
        """Return one row for each hour with at least one order."""
        return self.hours.read().filter("order_count > 0")


class OrderPayments:
    """Left joins each order placement to the payments captured in the following 24 hours.

    Placements and payments are stored in a single events table alongside the result. A late-arriving payment
    replaces the row that showed its order as unpaid.
    """

    _SCHEMA = f"order_id bigint, order_date timestamp_ntz, payment_id bigint, amount {schemas.MONEY}, paid_at timestamp_ntz"
    _KEYS = ("order_id", "order_date", "payment_id")

    def __init__(self, spark: SparkSession, path: str):
        self.events = KeyedTable(spark, f"{path}/events", self._SCHEMA, self._KEYS)
        self.matches = KeyedTable(spark, f"{path}/matches", self._SCHEMA, self._KEYS)

    def follow(
        self, orders_df: DataFrame, payments_df: DataFrame, config: Progress
    ) -> StreamingQuery:
        """Start a query that updates the matches from streams of source order rows and payments."""
        placements_df = get_valid_orders(orders_df).select("order_id", "order_date")
        captured_df = require_keys(payments_df, ["order_id", "paid_at"]).filter(
            fold_label(F.col("status")) == "captured"
        )
        events_df = union_batches(
            [
                placements_df,
                captured_df.select("order_id", "payment_id", "amount", "paid_at"),
            ]
        )
        return start(events_df, self.store, config)

    def store(self, events_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of placements and payments, and recompute the matches for the affected orders."""
        with materialized(events_df.dropDuplicates(list(self._KEYS))) as deduped_df:
            self.events.upsert(deduped_df)
            affected_keys = KeySet(deduped_df.select("order_id"))
            order_events_df = self.events.lookup(affected_keys)
            placements_df = require_keys(order_events_df, ["order_date"]).select(
                "order_id", "order_date"
            )
            payments_df = require_keys(order_events_df, ["paid_at"]).drop("order_date")
            self.matches.replace(
                affected_keys, join_payments_within_day(placements_df, payments_df)
            )

    def read(self) -> DataFrame:
        """Return one row per placement and matching payment, with null payment columns if there is no match."""
        return self.matches.read()


def join_payments_within_day(
    placements_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Left join placements to their order's payments made from ``order_date`` through 24 hours later.

    A matching placement falls on the payment date or the day before. Adding that date to the join key avoids a
    per-order Cartesian product for orders with many placements and payments.
    """
    payment_date = F.col("paid_at").cast("date")
    within_24_hours = F.col("paid_at").between(
        F.col("order_date"), F.expr("order_date + INTERVAL 24 HOURS")
    )
    return skew_join(
        placements_df.withColumn("order_day", F.col("order_date").cast("date")),
        payments_df.withColumn(
            "order_day", F.explode(F.array(payment_date, F.date_sub(payment_date, 1)))
        ),
        ["order_id", "order_day"],
        "left",
        within_24_hours,
    ).drop("order_day")


def _to_hourly_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.select(
        start_of_hour(F.col("order_date")).alias("hour_start"),
        F.lit(sign).alias("order_count"),
        (sign * F.col("total_amount")).alias("revenue"),
    )


def _sum_by_hour(*dfs: DataFrame) -> DataFrame:
    agg_exprs = F.sum("order_count").alias("order_count"), money_sum(
        F.col("revenue")
    ).alias("revenue")
    return union_batches(dfs).groupBy("hour_start").agg(*agg_exprs)
