"""Incremental refresh of the order fact table."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.concurrency import run_concurrently
from salesflow.operators.conform import empty_frame
from salesflow.operators.dedup import first_per_key, descending_nulls_last
from salesflow.operators.joins import skew_join
from salesflow.operators.key_sets import KeySet
from salesflow.operators.rows import require_keys, union_batches
from salesflow.plans.current import (
    PRODUCT_VALUES,
    order_dedup_ordering,
    product_dedup_ordering,
)
from salesflow.plans.fact import (
    FACT_COLUMNS,
    enrich_feedback,
    enrich_product,
    fact_rows,
)
from salesflow.plans.upserts import (
    get_feedback_table,
    get_product_table,
    with_change_type,
)
from salesflow.plans.warehouse import Warehouse
from salesflow.sinks.keyed import DELETED_COLUMN, KeyedTable
from salesflow.sinks.parquet import read_snapshot, replace_table
from salesflow.sinks.state import LoadBatch, State, due_loads
from salesflow.storage import materialized

SOURCES = ("orders", "products", "feedback")

_ORDER_IDS_SCHEMA = "order_id bigint"
_ORDER_STATE_SCHEMA = f"{schemas.ORDER}, product_id bigint, part_dt date"

type _Store = Callable[[DataFrame], DataFrame]


class IncrementalOrderFact:
    """An order fact table that merges loads idempotently and in any order.

    The current orders, products and feedback are stored alongside the fact table, so late-arriving data from one
    source can be joined to the others. A merge recomputes only the orders with a new row, new feedback or changed
    product attributes, and writes only the rows that differ.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.orders = KeyedTable(
            spark, f"{path}/orders", _ORDER_STATE_SCHEMA, ["order_id"]
        )
        self.products = get_product_table(spark, f"{path}/products")
        self.feedback = get_feedback_table(spark, f"{path}/feedback")
        self.facts = KeyedTable(
            spark, f"{path}/facts", schemas.ORDER_FACT, ["order_id"]
        )
        self._tables = dict(zip(SOURCES, (self.orders, self.products, self.feedback)))
        self._preferences = dict(
            zip(
                SOURCES,
                (
                    order_dedup_ordering(),
                    product_dedup_ordering(),
                    descending_nulls_last("part_dt"),
                ),
            )
        )
        self._progress = State(spark, path, "progress")

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self.facts.read()

    def merge(self, loads: Mapping[str, LoadBatch]) -> DataFrame:
        """Merge loads for any subset of `SOURCES`, and return the changed rows with their ``change_type``.

        The affected order IDs are persisted before any table is modified, and stay pending until the fact table
        is updated, so an interrupted merge can be recovered by rerunning it.
        """
        if not self.facts.version():
            return self._build(loads)
        with ExitStack() as stack:

            def materialize_temp(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(df))

            tasks = [
                partial(self._edits, source, loads[source], materialize_temp)
                for source in loads
            ]
            upserts = dict(zip(loads, run_concurrently(self.spark, *tasks)))
            pending_ids = replace_table(
                self._affected_orders(upserts, materialize_temp), f"{self.path}/due"
            )
            self._progress.write({"orders_are_due": True})
            run_concurrently(
                self.spark,
                *[
                    partial(self._tables[source].upsert, upserts[source])
                    for source in upserts
                ],
            )
            changes = replace_table(
                self._changes(KeySet(pending_ids), materialize_temp),
                f"{self.path}/changes",
            )
        self.facts.upsert(
            changes.select(
                *FACT_COLUMNS, (F.col("change_type") == "deleted").alias(DELETED_COLUMN)
            )
        )
        self._progress.write({"orders_are_due": False})
        return changes

    def _build(self, loads: Mapping[str, LoadBatch]) -> DataFrame:
        tasks = [
            partial(
                self._tables[source].overwrite, self._best(source, loads[source].rows)
            )
            for source in loads
        ]
        run_concurrently(self.spark, *tasks)
        self.facts.overwrite(
            fact_rows(self.orders.read(), self.products.read(), self.feedback.read())
        )
        return self.read().withColumn("change_type", F.lit("inserted"))

    def _keyed(self, source: str, staged: DataFrame) -> DataFrame:
        table = self._tables[source]
        return require_keys(staged, table.keys).select(*table.schema.names)

    def _best(self, source: str, staged: DataFrame) -> DataFrame:
        return first_per_key(
            self._keyed(source, staged),
            self._tables[source].keys,
            self._preferences[source],
        )

    def _edits(
        self, source: str, batch: LoadBatch, materialize_temp: _Store
    ) -> DataFrame:
        """Return the rows to upsert into one table. History is searched only for keys from replaced partitions."""
        table = self._tables[source]
        ordering = self._preferences[source]
        if not batch.replaced:
            return materialize_temp(
                table.winners(self._keyed(source, batch.rows), ordering)
            )
        is_stale = F.col("part_dt").isin(*batch.replaced)
        stale_keys = materialize_temp(table.read().filter(is_stale).select(*table.keys))
        candidates = materialize_temp(
            self._best(
                source, batch.rows.unionByName(KeySet(stale_keys).pick(batch.history))
            )
        )
        tombstones = stale_keys.join(candidates, table.keys, "left_anti").withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        return materialize_temp(
            union_batches([table.winners(candidates, ordering, ~is_stale), tombstones])
        )

    def _affected_orders(
        self, upserts: Mapping[str, DataFrame], materialize_temp: _Store
    ) -> DataFrame:
        affected = [
            empty_frame(self.spark, _ORDER_IDS_SCHEMA),
            *(upserts[source] for source in upserts if source != "products"),
        ]
        if self._progress.read().get("orders_are_due"):
            affected.append(
                read_snapshot(self.spark, _ORDER_IDS_SCHEMA, f"{self.path}/due")
            )
        if "products" in upserts:
            product_columns = "product_id", *PRODUCT_VALUES
            changed_products = materialize_temp(
                upserts["products"]
                .select(*product_columns)
                .subtract(self.products.read().select(*product_columns))
            )
            if not changed_products.isEmpty():
                affected.append(
                    skew_join(
                        self.orders.read(),
                        changed_products,
                        ["product_id"],
                        "left_semi",
                    )
                )
        return union_batches(df.select("order_id") for df in affected).distinct()

    def _changes(self, pending_keys: KeySet, materialize_temp: _Store) -> DataFrame:
        """Recompute pending orders and return the changed fact rows. Any other orders read compare as unchanged.

        Products are joined first, so the feedback join and the comparison share one shuffle on ``order_id``.
        """
        orders = materialize_temp(self.orders.read_for_join(pending_keys))
        products = self.products.read_for_join(KeySet(orders.select("product_id")))
        recomputed = enrich_feedback(
            enrich_product(orders, products), self.feedback.read_for_join(pending_keys)
        ).select(*FACT_COLUMNS)
        return compare_facts(self.facts.read_for_join(pending_keys), recomputed).filter(
            F.col("change_type") != "unchanged"
        )


def get_incremental_fact(warehouse: Warehouse) -> IncrementalOrderFact:
    """Return the fact table maintained by `refresh_order_fact`."""
    return IncrementalOrderFact(warehouse.spark, warehouse.path("facts/refreshed"))


def refresh_order_fact(warehouse: Warehouse, through: date | None = None) -> DataFrame:
    """Refresh the fact table from the staging tables, and return it with each row's ``change_type``.

    Detects the partitions up to ``through`` that were added, reloaded or cleared since the last refresh, regardless
    of age, and marks them as merged only after the merge. The first refresh builds the table. An order with no
    remaining staged rows is deleted, and appears in this refresh's result with its previous values.
    """
    fact = get_incremental_fact(warehouse)
    staged = dict(zip(SOURCES, warehouse.staged()))
    with due_loads(
        State(warehouse.spark, fact.path, "merged_days"), staged, through
    ) as loads:
        if not loads:
            return fact.read().withColumn("change_type", F.lit("unchanged"))
        changes = fact.merge(loads)
    deleted = changes.filter(F.col("change_type") == "deleted")
    return with_change_type(
        fact.read(), changes, ["order_id"], "unchanged"
    ).unionByName(deleted)


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact snapshots, labelling each order ``inserted``, ``deleted``, ``updated`` or ``unchanged``.

    Each order has its latest known values. Extra columns in ``after`` are passed through without being compared.
    """
    value_struct = F.struct(*[name for name in FACT_COLUMNS if name != "order_id"])
    extra_columns = [
        name for name in after.columns if name not in (*FACT_COLUMNS, "change_type")
    ]
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        before.select("order_id", value_struct.alias("old"))
        .join(
            after.select("order_id", value_struct.alias("new"), *extra_columns),
            "order_id",
            "full",
        )
        .withColumns({"last": F.coalesce("new", "old"), "change_type": change_type})
        .select("order_id", "last.*", *extra_columns, "change_type")
    )
