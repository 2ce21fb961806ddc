"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the key
goes to the shard with the lowest score. Shards therefore fill in proportion to their weights. Adding a shard or
raising its weight moves rows only into it; setting its weight to 0 moves only its own rows. Everything here runs
in the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.frames import add_row_numbers, hash_uniform


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard assigned to ``key``, as an index into ``weights``.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    scores = F.transform(
        F.lit(list(map(float, weights))),
        lambda weight, shard: F.when(
            weight > 0,
            F.struct(
                (-F.log(hash_uniform(key.cast("string"), shard)) / weight).alias(
                    "wait"
                ),
                shard.alias("shard"),
            ),
        ),
    )
    return F.array_min(scores)["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the zero-based row number within the shard, ordered by ``key``.

    Rows with equal keys share a shard and get consecutive slots; null keys sort last. Even very large shards
    are not funnelled through a single task. Other columns are preserved.
    """
    sharded = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    return add_row_numbers(sharded, F.col("shard"), [F.col(key)], "slot")


def moved_records(
    records: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
) -> DataFrame:
    """Return the rows reassigned by a change of weights, with their ``old_shard`` and ``new_shard``."""
    shards = {
        "old_shard": rendezvous_shard(F.col(key), old_weights),
        "new_shard": rendezvous_shard(F.col(key), new_weights),
    }
    return records.withColumns(shards).filter("old_shard != new_shard")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
