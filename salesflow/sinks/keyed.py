"""Tables with one row per key that support inserts, updates and deletes."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from salesflow.operators.conform import as_struct_type, conform_schema, empty_frame
from salesflow.operators.dedup import first_per_key
from salesflow.operators.key_sets import KeySet, KeyBitmapFilter
from salesflow.operators.rows import union_batches
from salesflow.sinks.parquet import replace_partition
from salesflow.sinks.state import State
from salesflow.storage import get_folder_size, materialized

LAYER_COLUMN = "layer"
DELETED_COLUMN = "_deleted"

# Exceeding this layer count triggers compaction of the newest layers.
MAX_LAYERS = 8


class KeyedTable:
    """A merge-on-read table where each write adds a layer of changed rows that supersede older rows by key.

    Each layer is a folder of Parquet files sorted by key. A small manifest lists the layers and is written last,
    which makes commits atomic. Layers of similar size are compacted together, so each row is rewritten only a
    few times. Folders that the manifest no longer references are reused for later layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct_type(schema)
        self.keys = list(keys)
        self._stored_schema = StructType(
            [*self.schema, StructField(DELETED_COLUMN, BooleanType())]
        )
        self._state = State(spark, path, "layers")

    def version(self) -> int:
        """Return the number of committed changes."""
        return self._state.read().get("version", 0)

    def mark(self) -> int | None:
        """Return the marker committed with the last change, if any."""
        return self._state.read().get("mark")

    def read(self) -> DataFrame:
        """Read all current rows.

        The base layer is usually by far the largest, so only its potentially superseded rows are shuffled.
        """
        base_layer, *delta_layers = self._layers()
        if not delta_layers:
            return self._visible([base_layer])
        delta_keys_df = union_batches(delta_layers).select(*self.keys)
        key_filter = KeyBitmapFilter(delta_keys_df)
        key_structs_df = delta_keys_df.select(F.struct(*self.keys).alias("_hidden"))
        join_condition = [
            F.col(key).eqNullSafe(F.col("_hidden")[key]) for key in self.keys
        ]
        unchanged_df = key_filter.failing(base_layer).unionByName(
            key_filter.passing(base_layer).join(
                key_structs_df, join_condition, "left_anti"
            )
        )
        return self._visible([unchanged_df]).unionByName(self._visible(delta_layers))

    def read_for_join(self, key_set: KeySet | None = None) -> DataFrame:
        """Read current rows, optionally prefiltered to a superset of those matching ``key_set``.

        A downstream join on the key can reuse the shuffle that merges the layers.
        """
        layers = self._layers()
        return self._visible(
            layers if key_set is None else [key_set.narrow(layer) for layer in layers]
        )

    def lookup(self, key_set: KeySet) -> DataFrame:
        """Return the rows matching ``key_set``, which may cover the full key or only its leading columns."""
        return self._visible(self._layers(), key_set)

    def winners(
        self,
        batch_df: DataFrame,
        ordering: Sequence[Column],
        existing_filter: Column | None = None,
    ) -> DataFrame:
        """Return the batch rows that rank first for their key by ``ordering``, among batch and existing rows.

        ``batch_df`` should be materialized. Ties favor the batch. If ``existing_filter`` is given, only existing
        rows that satisfy it are compared. The batch may contain duplicate keys: a single shuffle both
        deduplicates it and joins it to the existing rows.
        """
        batch_df = conform_schema(batch_df, self.schema)
        existing_df = self.read_for_join(KeySet(batch_df.select(*self.keys)))
        existing_df = (
            existing_df
            if existing_filter is None
            else existing_df.filter(existing_filter)
        )
        value_columns = [name for name in self.schema.names if name not in self.keys]

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(
                *self.keys,
                F.struct(
                    *value_columns, F.lit(struct_name == "_new").alias("_is_new")
                ).alias(struct_name),
            )

        joined_df = pack_values(
            first_per_key(batch_df, self.keys, ordering), "_new"
        ).join(pack_values(existing_df, "_old"), self.keys, "left")
        candidates_df = joined_df.select(
            *self.keys, F.inline(F.array("_new", "_old"))
        ).filter(F.isnotnull("_is_new"))
        return (
            first_per_key(candidates_df, self.keys, [*ordering, F.desc("_is_new")])
            .filter("_is_new")
            .select(*self.schema.names)
        )

    def merge(self, source_df: DataFrame, ordering: Sequence[Column]) -> None:
        """Merge ``source_df`` into the table, keeping the first row per key by ``ordering``.

        Keys must not be null. The merge is idempotent, and ``source_df`` is evaluated once.
        """
        deduped_df = first_per_key(
            source_df.select(*self.schema.names), self.keys, ordering
        )
        if not self.version():
            self.overwrite(deduped_df)
        else:
            with materialized(deduped_df) as batch_df:
                self.upsert(self.winners(batch_df, ordering))

    def upsert(self, df: DataFrame, mark: int | None = None) -> None:
        """Insert or update the rows in ``df``, which must have one row per key.

        A row with `DELETED_COLUMN` set to true deletes its key. ``mark`` is committed atomically with the rows.
        """
        self._commit([*self._listed(), self._write_layer(df)], self.version() + 1, mark)
        if len(self._listed()) > MAX_LAYERS:
            self._compact()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit([self._write_layer(df)], self.version() + 1, None)

    def replace(self, key_set: KeySet, df: DataFrame) -> None:
        """Replace all rows matching ``key_set`` with ``df``, deleting those that are absent from ``df``."""
        changes_df = (
            self.lookup(key_set)
            .withColumn(DELETED_COLUMN, F.lit(True))
            .unionByName(df.withColumn(DELETED_COLUMN, F.lit(False)))
        )
        self.upsert(first_per_key(changes_df, self.keys, [F.asc(DELETED_COLUMN)]))

    def _listed(self) -> list[dict[str, int]]:
        """Return each layer's manifest entry (``number`` and ``bytes``), oldest first."""
        return self._state.read().get("layers", [])

    def _layers(self) -> list[DataFrame]:
        folders = [self._folder(layer["number"]) for layer in self._listed()]
        layers = [
            self.spark.read.schema(self._stored_schema).parquet(folder)
            for folder in folders
        ]
        return layers or [empty_frame(self.spark, self._stored_schema)]

    def _topmost(
        self, layers: list[DataFrame], key_set: KeySet | None = None
    ) -> DataFrame:
        df = union_batches(
            layer.withColumn("_height", F.lit(layer_index))
            for layer_index, layer in enumerate(layers)
        )
        df = df if key_set is None else key_set.pick(df)
        return (
            first_per_key(df, self.keys, [F.desc("_height")]) if len(layers) > 1 else df
        ).drop("_height")

    def _visible(
        self, layers: list[DataFrame], key_set: KeySet | None = None
    ) -> DataFrame:
        return (
            self._topmost(layers, key_set)
            .filter(f"{DELETED_COLUMN} IS NOT TRUE")
            .drop(DELETED_COLUMN)
        )

    def _compact(self) -> None:
        """Compact the newest layers, stopping before a layer that is more than twice their combined size."""
        layers = self._listed()
        start_index = len(layers) - 2
        while start_index and layers[start_index - 1]["bytes"] <= 2 * sum(
            layer["bytes"] for layer in layers[start_index:]
        ):
            start_index -= 1
        compacted_df = (
            self._topmost(self._layers()[start_index:]) if start_index else self.read()
        )
        self._commit(
            [*layers[:start_index], self._write_layer(compacted_df)],
            self.version(),
            self.mark(),
        )

    def _write_layer(self, df: DataFrame) -> dict[str, int]:
        used_numbers = {layer["number"] for layer in self._listed()}
        layer_number = next(number for number in count() if number not in used_numbers)
        sorted_df = conform_schema(df, self._stored_schema).sortWithinPartitions(
            *self.keys
        )
        replace_partition(sorted_df, self.path, LAYER_COLUMN, str(layer_number))
        return {
            "number": layer_number,
            "bytes": get_folder_size(self.spark, self._folder(layer_number)),
        }

    def _commit(
        self, layers: list[dict[str, int]], version: int, mark: int | None
    ) -> None:
        self._state.write(
            {
                "layers": [layer for layer in layers if layer["bytes"]],
                "version": version,
                "mark": mark,
            }
        )

    def _folder(self, layer_number: int) -> str:
        return f"{self.path}/{LAYER_COLUMN}={layer_number}"
