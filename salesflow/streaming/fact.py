"""Streaming updates to the order fact table from staged loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.rows import union_batches
from salesflow.plans.refresh import SOURCES, IncrementalOrderFact
from salesflow.sinks.state import LoadBatch
from salesflow.streaming.runner import Progress, start


class StreamedFact(IncrementalOrderFact):
    """An `IncrementalOrderFact` updated by one query over all three streams, so its tables have a single writer."""

    def follow(
        self,
        orders_df: DataFrame,
        products_df: DataFrame,
        feedback_df: DataFrame,
        config: Progress,
    ) -> StreamingQuery:
        """Start a query that merges staged rows. Products and feedback are joined regardless of arrival order."""
        tagged_dfs = [
            df.select(F.struct("*").alias(source))
            for source, df in zip(SOURCES, (orders_df, products_df, feedback_df))
        ]
        return start(union_batches(tagged_dfs), self.store, config)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, in which each staged row is nested in a struct column named after its source."""
        self.merge(
            {
                source: LoadBatch(
                    batch_df.filter(F.isnotnull(source)).select(f"{source}.*")
                )
                for source in SOURCES
            }
        )
