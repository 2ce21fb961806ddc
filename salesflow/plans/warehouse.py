"""Storage layout of the warehouse tables."""

from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow import schemas
from salesflow.concurrency import run_concurrently
from salesflow.sinks.parquet import replace_partition
from salesflow.sinks.partitioned import DAY_COLUMN, PartitionedTable
from salesflow.sinks.watermarks import Watermarks
from salesflow.sources.extract import table_path
from salesflow.storage import exists, make_scratch_folder


class Warehouse:
    """Access to the tables under a root directory. Holds only paths; all state is persisted in the tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders = PartitionedTable(
            spark, table_path(self.root, "stg_orders"), schemas.STAGED_ORDERS
        )
        self.products = PartitionedTable(
            spark, table_path(self.root, "stg_product"), schemas.STAGED_PRODUCTS
        )
        self.feedback = PartitionedTable(
            spark, table_path(self.root, "stg_feedback"), schemas.STAGED_FEEDBACK
        )
        self.responses = PartitionedTable(
            spark, table_path(self.root, "product_responses"), schemas.LOGGED_CALLS
        )
        self.calls_past_end = self.table("raw/calls_past_end", schemas.LOGGED_CALLS)
        self.caught_up_feedback = self.table(
            "staging/caught_up_feedback", schemas.STAGED_FEEDBACK
        )
        self.fact_path = self.path("facts/orders")
        self.watermarks = Watermarks(spark, table_path(self.root, "load_state"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, which lasts for the application's lifetime."""
        return cls(spark, make_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str) -> PartitionedTable:
        """Return the date-partitioned table ``name``."""
        return PartitionedTable(self.spark, self.path(name), schema)

    def staged(self) -> list[DataFrame]:
        """Read all staged orders, products and feedback. Catch-up feedback overrides rows with the same key and date."""
        feedback = self.feedback.read()
        if exists(self.spark, self.caught_up_feedback.path):
            catch_up_df = self.caught_up_feedback.read()
            feedback = catch_up_df.unionByName(
                feedback.join(
                    catch_up_df, ["order_id", "customer_id", DAY_COLUMN], "left_anti"
                )
            )
        return [self.orders.read(), self.products.read(), feedback]

    def import_history(
        self, orders: DataFrame, products: DataFrame, feedback: DataFrame
    ) -> None:
        """Append historical loads from an external source to the staging tables."""
        table_loads = (
            (self.orders, orders),
            (self.products, products),
            (self.feedback, feedback),
        )
        run_concurrently(
            self.spark, *[partial(table.append, df) for table, df in table_loads]
        )

    def quarantine(
        self, name: str, rejects: DataFrame, load: date | DataFrame
    ) -> DataFrame:
        """Overwrite the load's partitions in ``rejects/<name>`` with ``rejects``, even if it is empty.

        If ``load`` is a date, that partition is replaced and returned. If it is the DataFrame that was
        validated, the rejects are partitioned by their own ``part_dt`` and the whole table is returned.
        """
        if isinstance(load, date):
            return replace_partition(
                rejects, self.path(f"rejects/{name}"), DAY_COLUMN, str(load)
            )
        table = self.table(f"rejects/{name}", rejects.schema)
        table.replace_days(rejects, load)
        return table.read()
