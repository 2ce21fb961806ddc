"""Near-duplicate detection for documents, using an exact Jaccard self-join on word shingles.

The join uses prefix filtering with multiple global orderings (Rong et al., TKDE 2013). Documents are bucketed by
their prefix tokens under the first ordering. A candidate pair must also share a prefix token under every other
ordering before its full shingle sets are fetched and compared.

To keep large duplicate clusters cheap, identical sets are deduplicated before the join. Bucket members are first
compared with a pivot only, and then just the pairs that are still unconnected are enumerated. No edge that could
change a cluster is skipped. Shingles are compared by 64-bit keys.
"""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.arrays import to_binary_array, to_list_array
from salesflow.llm.frames import (
    shuffle_cleanup,
    filter_by_ids,
    map_texts,
    sum_over_partitions,
)
from salesflow.llm.shingles import (
    LAST_RARE_KEY,
    SKETCH_CELLS,
    ShingleSets,
    count_repeats,
    frequency_tiers,
)
from salesflow.operators.components import connected_components
from salesflow.operators.joins import skew_join
from salesflow.storage import materialize, materialized

# More pivots are tried while the average number of unconnected candidates per bucket member exceeds this.
PARTNERS_PER_MEMBER = 512

# Target number of members per sub-bucket when enumerating pairs.
PART_MEMBERS = 128


def jaccard_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Two documents are linked if the Jaccard similarity of their `ShingleSets` is at least ``percent`` percent.
    ``component_id`` is the lowest id in the connected component, or the row's own id if it has no links.

    Texts that are null or have no words are never linked. Neither are rows with a null id, whose component is
    null. Rows that share an id form a single node with all of their links. Other columns are ignored.
    """
    if width < 1 or orders < 2 or not 0 < percent <= 100:
        raise ValueError(
            "the join needs a positive width, two orders or more, and a percentage up to 100"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    repeat_counts = sum_over_partitions(
        texts,
        lambda chunks: count_repeats(chunks, width),
        (SKETCH_CELLS, 1),
        np.float32,
    )
    tiers_bc = texts.sparkSession.sparkContext.broadcast(frequency_tiers(repeat_counts))
    with shuffle_cleanup(texts.sparkSession), ExitStack() as stack:
        join = _SimilarityJoin(
            texts,
            width,
            percent,
            orders,
            tiers_bc,
            lambda df: stack.enter_context(materialized(df)),
        )
        return materialize(join.groups())


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_groups` cluster, with its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    id_counts = (
        jaccard_groups(documents, width, percent)
        .groupBy("doc_id", "component_id")
        .count()
        .dropna()
    )
    duplicate_ids = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    unique_rows = filter_by_ids(documents, duplicate_ids, "left_anti")
    tied_ids = duplicate_ids.filter("doc_id = component_id")
    tied_rows = filter_by_ids(documents, tied_ids).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    return unique_rows.union(
        tied_rows.groupBy("doc_id")
        .agg(F.min_by("row", F.struct("text")).alias("row"))
        .select("row.*")
    )


class _SimilarityJoin:
    """A single run of the Jaccard self-join.

    Each distinct shingle set is identified by a numeric ``node`` id. ``materialize_func`` materializes the
    intermediate results that are read more than once.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        percent: int,
        orders: int,
        tiers_bc: Broadcast,
        materialize_func: Callable[[DataFrame], DataFrame],
    ):
        self._texts = texts
        self._percent = percent
        self._orders = orders
        self._store = materialize_func
        self._details = _details(width, percent, orders, tiers_bc)
        self._rows = materialize_func(
            texts.withColumn("set", _shingle_summary(width, percent, tiers_bc)).select(
                "doc_id", "set.*"
            )
        )
        distinct_sets = (
            self._rows.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"))
            .dropna()
        )
        self._sets = materialize_func(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

    def groups(self) -> DataFrame:
        node_edges = self._links()
        for side in ("left", "right"):
            ids = self._sets.select(
                F.col("node").alias(side), F.col("doc_id").alias(f"{side}_id")
            )
            node_edges = skew_join(node_edges, ids, [side])
        canonical_ids = self._sets.select(
            "fingerprint", F.col("doc_id").alias("first_id")
        )
        exact_matches = skew_join(
            self._rows.select("fingerprint", "doc_id"), canonical_ids, ["fingerprint"]
        )
        edges = node_edges.select("left_id", "right_id").union(
            exact_matches.select("doc_id", "first_id")
        )
        components = connected_components(
            self._store(edges.filter("left_id != right_id")), "left_id", "right_id"
        )
        return skew_join(
            self._rows.select("doc_id", "size"),
            components.toDF("doc_id", "root"),
            ["doc_id"],
            "left",
        ).select(
            "doc_id",
            F.col("size").cast("long").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )

    def _links(self) -> DataFrame:
        """Return ``left``/``right`` node pairs with the same connected components as the full similarity graph."""
        members = self._shared_postings().withColumn("root", F.col("node"))
        components = None
        prev_n_candidates = None
        for attempt in count():
            matches = self._verified(self._pivot_pairs(members, attempt))
            components = connected_components(
                matches if components is None else matches.union(components),
                "left",
                "right",
            )
            members = self._store(self._unconnected(members, components))
            n_members, n_candidates = members.agg(
                F.count("*"), F.sum(F.when(F.col("outside"), F.col("members")))
            ).first()
            if not n_members:
                return components.toDF("left", "right")
            if n_candidates <= PARTNERS_PER_MEMBER * n_members or (
                attempt and 2 * n_candidates > prev_n_candidates
            ):
                return self._verified(self._remaining_pairs(members)).union(components)
            prev_n_candidates = n_candidates

    def _shared_postings(self) -> DataFrame:
        """Return ``token``, ``node``, ``size`` and ``place`` for prefix tokens that may occur in multiple sets.

        Only rare tokens are partitioned by token to drop singletons, so hot keys cannot skew a task.
        """
        distinct_sets = self._rows.select(
            "fingerprint", "size", "prefix"
        ).dropDuplicates(["fingerprint"])
        postings = distinct_sets.join(self._sets, "fingerprint").select(
            "node", "size", F.posexplode("prefix").alias("place", "token")
        )
        is_rare = F.col("token").between(0, LAST_RARE_KEY)
        window = Window.partitionBy(
            F.when(is_rare, F.col("token")).otherwise(F.xxhash64("token", "node"))
        )
        with_counts = postings.withColumn("sharers", F.count("*").over(window))
        return self._store(
            with_counts.filter(~is_rare | (F.col("sharers") > 1)).drop("sharers")
        )

    def _pivot_pairs(self, members: DataFrame, attempt: int) -> DataFrame:
        """Pair each member with its bucket's pivot.

        The first attempt picks the set with the smallest fraction of rarer tokens; later attempts pick by hash.
        """
        sort_key = (
            F.xxhash64("node", F.lit(attempt))
            if attempt
            else (F.col("place") * 1e6 / F.col("size")).cast("long")
        )
        pivot = F.min(
            F.struct(sort_key.alias("choice"), "node", "root", "size", "place")
        ).alias("other")
        pivots = (
            members.groupBy("token")
            .agg(pivot, F.count("*").alias("sharers"))
            .filter("sharers > 1")
        )
        return self._pairs(skew_join(members, pivots, ["token"]))

    def _unconnected(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the postings of buckets that span multiple components.

        ``members`` is the bucket size, and ``outside`` flags nodes outside the bucket's largest component.
        """
        labelled = skew_join(
            members.select("token", "node", "size", "place"),
            components,
            ["node"],
            "left",
        )
        labelled = labelled.withColumn("root", F.coalesce("root", "node"))
        buckets = (
            labelled.groupBy("token", "root")
            .count()
            .groupBy("token")
            .agg(
                F.sum("count").alias("members"),
                F.max(F.struct("count", "root")).alias("largest"),
            )
            .filter("members > largest.count")
        )
        unresolved = skew_join(labelled, buckets, ["token"])
        return unresolved.withColumn("outside", F.expr("root != largest.root")).drop(
            "largest"
        )

    def _remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each member outside its bucket's largest component with the members of other components.

        Pairs that also share the preceding token are skipped, because that token's bucket already covers them.
        """
        members = members.withColumns(
            {
                "before": F.lag("token").over(
                    Window.partitionBy("node").orderBy("place")
                ),
                "parts": F.ceil(F.col("members") / PART_MEMBERS),
            }
        )
        replicated = members.filter("outside").withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        salted = members.select(
            "token",
            F.pmod(F.xxhash64("node"), "parts").alias("part"),
            F.struct("node", "root", "size", "place", "before", "outside").alias(
                "other"
            ),
        )
        is_first_occurrence = F.expr(
            "(node < other.node OR NOT other.outside) AND coalesce(before != other.before, true)"
        )
        return self._pairs(
            skew_join(
                replicated, salted, ["token", "part"], condition=is_first_occurrence
            )
        )

    def _pairs(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct unconnected pairs that pass the positional filter.

        The upper bound on the overlap assumes that this is the pair's first common token.
        """
        max_overlap = F.least(
            F.col("size") - F.col("place"), F.col("other.size") - F.col("other.place")
        )
        can_match = self._enough(max_overlap, F.col("size"), F.col("other.size"))
        endpoints = F.least("node", "other.node").alias("left"), F.greatest(
            "node", "other.node"
        ).alias("right")
        return (
            candidates.filter((F.col("root") != F.col("other.root")) & can_match)
            .select(*endpoints)
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the other orderings' prefix filters and meet the Jaccard threshold."""
        candidates = self._store(candidates)
        nodes = candidates.select(
            F.explode(F.array("left", "right")).alias("node")
        ).distinct()
        candidate_sets = self._store(self._sets.join(nodes, "node"))
        details = self._store(
            filter_by_ids(self._texts, candidate_sets)
            .select(self._details.alias("set"))
            .select("set.*")
            .dropDuplicates(["fingerprint"])
            .join(candidate_sets.select("fingerprint", "node"), "fingerprint")
        )
        pairs = _join_pair_details(candidates, details, "prefixes")
        for order in range(self._orders - 1):
            # Unlike arrays_overlap, array_intersect runs in linear time on numeric arrays.
            pairs = pairs.filter(
                f"size(array_intersect(left_prefixes[{order}], right_prefixes[{order}])) > 0"
            )
        left = F.col("left_shingles")
        right = F.col("right_shingles")
        is_similar = self._enough(
            F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
        )
        return self._store(
            _join_pair_details(pairs, details, "shingles")
            .filter(is_similar)
            .select("left", "right")
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self._percent)
            >= (size.cast("long") + other_size) * self._percent
        )


def _join_pair_details(pairs: DataFrame, details: DataFrame, column: str) -> DataFrame:
    pairs = pairs.select("left", "right")
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, details.select("node", column).toDF(side, f"{side}_{column}"), [side]
        )
    return pairs


def _shingle_summary(width: int, percent: int, tiers_bc: Broadcast) -> Column:
    """Compute each shingle set's size, fingerprint and prefix under the first ordering."""

    def compute_summary(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, width)
        keys, offsets = sets.prefixes(0, tiers_bc.value, percent)
        columns = (
            sets.sizes.astype(np.int32),
            _fingerprints(sets),
            to_list_array(keys.view(np.int64), offsets),
        )
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "prefix"])

    return map_texts(
        "text",
        compute_summary,
        "struct<size: int, fingerprint: binary, prefix: array<long>>",
    )


def _details(width: int, percent: int, orders: int, tiers_bc: Broadcast) -> Column:
    """Compute each text's fingerprint, full shingle set and prefixes under the remaining orderings.

    The prefixes are only used for filtering, so their keys can be truncated to 32 bits.
    """

    def compute_details(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, width)
        prefixes_by_order = [
            sets.prefixes(order, tiers_bc.value, percent) for order in range(1, orders)
        ]
        prefixes = pa.concat_arrays(
            [
                to_list_array((keys >> np.uint64(16)).astype(np.int32), offsets)
                for keys, offsets in prefixes_by_order
            ]
        )
        indices_by_text = np.arange(len(prefixes)).reshape(orders - 1, -1).T.ravel()
        prefixes_by_text = to_list_array(
            prefixes.take(indices_by_text), np.arange(len(texts) + 1) * (orders - 1)
        )
        columns = (
            _fingerprints(sets),
            prefixes_by_text,
            to_list_array(sets.values.view(np.int64), sets.offsets),
        )
        return pa.StructArray.from_arrays(
            columns, ["fingerprint", "prefixes", "shingles"]
        )

    return map_texts(
        "text",
        compute_details,
        "struct<fingerprint: binary, prefixes: array<array<int>>, shingles: array<long>>",
    )


def _fingerprints(sets: ShingleSets) -> pa.Array:
    return to_binary_array(
        sets.fingerprints().ravel(), np.arange(len(sets.sizes) + 1) * 2
    )
