"""Near-duplicate detection for embeddings, using a self-join over a product-quantised inverted index (IVF-PQ).

Each distinct vector is indexed as a member of its nearest inverted list and probes its few nearest lists as a query.
Within a list, lookup tables give the distance from each query to each member's PQ code. Candidates are verified by
exact cosine similarity unless that distance, minus the member's quantisation error, rules them out. False negatives
can therefore only come from the choice of probed lists.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
)
from salesflow.llm.frames import hash_uniform
from salesflow.llm.quantizer import (
    CALIBRATION_ROWS,
    TILE_SIZE,
    Quantizer,
    fit_quantizer,
    padded_width,
    estimate_probe_count,
)
from salesflow.operators.components import connected_components
from salesflow.operators.joins import skew_join
from salesflow.storage import materialize

# Number of queries searched per tile, and the ratio of queries to members in a block.
QUERY_TILE, QUERIES_PER_MEMBER = 256, 4

# Minimum number of sampled vectors per inverted list.
SAMPLES_PER_LIST = 8


def embedding_groups(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 65_536,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster rows by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if the search finds them with a similarity of at least ``cosine`` in double precision.
    The probe count is calibrated to achieve ``recall`` at exactly that threshold; recall is higher for closer
    pairs. ``component_id`` is the lowest id in the row's connected component, and the row with that id is kept.

    The index is trained on at most ``sample_rows`` vectors but covers all of them. The number of inverted lists
    is the square root of the vector count, capped by the sample size; increase ``sample_rows`` beyond roughly a
    hundred million vectors. Long lists are searched in blocks of about ``block_rows`` members. Tasks count links
    and emit only enough edges to preserve connectivity, so a large cluster costs time but needs no per-pair
    memory or shuffle.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. A row with a null id has no links, has a null component and is kept.
    Duplicate rows are linked to each other. Other columns are ignored.
    """
    if not 0 < cosine <= 1:
        raise ValueError("the cosine must lie above 0 and not above 1")
    rows = _prepare_vectors(embeddings)
    deduplicated = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    vectors = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(
        _search_neighbours(vectors, cosine, recall, sample_rows, block_rows)
    )
    link_counts = vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"
    with_links = materialize(
        skew_join(rows, link_counts, ["vector"], "left").selectExpr(
            "vec_id", "first_id", n_links
        )
    )
    edges = matches.select("first_id", "root").union(
        with_links.select("vec_id", "first_id")
    )
    components = connected_components(edges, "first_id", "root").toDF("vec_id", "root")
    return skew_join(with_links, components, ["vec_id"], "left").select(
        "vec_id",
        "n_links",
        F.coalesce("root", "vec_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector``, setting the vector to null if it is invalid or the id is null."""
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark sorts NaN above infinity.
    low = F.array_min(vector)
    high = F.array_max(vector)
    is_valid = (
        (-math.inf < low)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
        & ~F.exists(vector, F.isnull)
    )
    vec_id = F.col("vec_id").cast("long")
    return embeddings.select(
        vec_id, F.when(is_valid & vec_id.isNotNull(), vector).alias("vector")
    )


def _search_neighbours(
    vectors: DataFrame, cosine: float, recall: float, sample_rows: int, block_rows: int
) -> DataFrame:
    """Return one row per block and matched vector, with its linked row count and component root in that block."""
    spark = vectors.sparkSession
    schema = "node long, first_id long, links long, root long"
    n_vectors, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return spark.createDataFrame([], schema)
    width = padded_width(dimensions)
    sample_key = hash_uniform("vector")
    sample_df = (
        vectors.select("vector")
        .filter(sample_key * n_vectors <= 2 * sample_rows + 64)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    batches = sample_df.toArrow().to_batches(max(1, TILE_SIZE // width))
    sample = np.concatenate(
        [
            _normalize_vectors(batch["vector"], width).astype(np.float32)
            for batch in batches
        ]
    )
    # Training vectors are biased towards their centroids, so calibrate the probe count on a holdout set.
    n_holdout = min(len(sample) // 4, CALIBRATION_ROWS)
    quantizer = fit_quantizer(
        sample[n_holdout:],
        max(1, min(math.isqrt(n_vectors), len(sample) // SAMPLES_PER_LIST)),
    )
    quantizer_bc = spark.sparkContext.broadcast(tuple(quantizer))
    index = materialize(
        _build_index(
            vectors,
            quantizer_bc,
            estimate_probe_count(quantizer, sample[: n_holdout + 1], cosine, recall),
        )
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _search_block(block, Quantizer(*quantizer_bc.value), cosine)

    return (
        _partition_into_blocks(index, block_rows)
        .groupBy("list", "member_block", "query_block")
        .applyInArrow(search_block, schema)
    )


def _build_index(
    vectors: DataFrame, quantizer_bc: Broadcast, n_probes: int
) -> DataFrame:
    """Add ``probes`` (the lists to search, own list first), the PQ ``code`` and its quantisation ``error``."""

    def encode_tiles(batch: pa.Array) -> Iterator[pa.Array]:
        quantizer = Quantizer(*quantizer_bc.value)
        width = quantizer.centres.shape[1]
        for start in range(0, len(batch), step := max(1, TILE_SIZE // width)):
            unit_vectors = _normalize_vectors(
                batch[start : start + step], width
            ).astype(np.float32)
            list_ids = quantizer.nearest_lists(unit_vectors, n_probes).astype(np.int32)
            offsets = np.arange(len(unit_vectors) + 1)
            codes, errors = quantizer.encode(unit_vectors, list_ids[:, 0])
            columns = (
                to_list_array(list_ids.ravel(), offsets * n_probes),
                to_binary_array(codes.ravel(), offsets * codes.shape[1]),
                errors,
            )
            yield pa.StructArray.from_arrays(columns, ["probes", "code", "error"])

    @F.arrow_udf("struct<probes: array<int>, code: binary, error: float>")
    def encode_vectors(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(encode_tiles(batch)))

    return vectors.withColumn(
        "entry", encode_vectors.asNondeterministic()("vector")
    ).select(*vectors.columns, "entry.*")


def _partition_into_blocks(index: DataFrame, block_rows: int) -> DataFrame:
    """Partition each inverted list so that every query-member pair falls in exactly one block."""
    probes = index.select("*", F.posexplode("probes").alias("rank", "list"))
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    block_counts = probes.groupBy("list").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / block_rows).alias("member_blocks"),
        F.ceil(F.count("*") / (block_rows * QUERIES_PER_MEMBER)).alias("query_blocks"),
    )
    assignments = probes.join(
        F.broadcast(block_counts.filter("member_blocks > 0")), "list"
    ).withColumn(
        "is_member", F.expr("explode(IF(rank = 0, array(true, false), array(false)))")
    )
    for side, is_own_side in (
        ("member", F.col("is_member")),
        ("query", ~F.col("is_member")),
    ):
        n_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        assignments = assignments.withColumn(
            f"{side}_block",
            F.explode(F.when(is_own_side, hashed_block).otherwise(all_blocks)),
        )
    return assignments.drop("rank", "member_blocks", "query_blocks")


class _BlockVectors:
    """The member or query vectors of a block, as NumPy arrays."""

    def __init__(self, rows: pa.Table, width: int):
        self.nodes = rows["node"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        self.units = _normalize_vectors(vectors, width)
        self.lengths = vectors.value_lengths().to_numpy()
        self.probes = flatten_lists(rows["probes"].combine_chunks())[0].reshape(
            len(rows), -1
        )


def _search_block(block: pa.Table, quantizer: Quantizer, cosine: float) -> pa.Table:
    nodes, first_rows = np.unique(block["node"].to_numpy(), return_index=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    copy_counts, ids = (
        block[name].to_numpy()[first_rows] for name in ("copies", "first_id")
    )
    for pairs in _iter_similar_pairs(block, quantizer, cosine):
        left, right = np.searchsorted(nodes, pairs)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = _union_components(roots, left, right)
    return pa.table(
        {"node": nodes, "first_id": ids, "links": link_counts, "root": ids[roots]}
    ).filter(link_counts > 0)


def _iter_similar_pairs(
    block: pa.Table, quantizer: Quantizer, cosine: float
) -> Iterator[np.ndarray]:
    """Yield the similar node pairs owned by this block, one query tile at a time."""
    is_member = block["is_member"].to_numpy()
    width = quantizer.centres.shape[1]
    member_rows = block.filter(is_member)
    query_rows = block.filter(~is_member)
    if not len(member_rows):
        return
    members = _BlockVectors(member_rows, width)
    codes = flatten_bytes(member_rows["code"].combine_chunks())[0].reshape(
        len(member_rows), -1
    )
    # Pruning bound from the triangle inequality, with a tolerance for float32 rounding.
    max_sq_distance = (
        math.sqrt(2 - 2 * cosine) + member_rows["error"].to_numpy()[:, None]
    ) ** 2 + 1e-4
    for start in range(0, len(query_rows), QUERY_TILE):
        queries = _BlockVectors(query_rows.slice(start, QUERY_TILE), width)
        is_candidate = (
            quantizer.squared_distances(codes, block["list"][0].as_py(), queries.units)
            <= max_sq_distance
        )
        candidates = np.flatnonzero(is_candidate.any(axis=1))
        member_idx, query_idx = np.nonzero(
            is_candidate[candidates]
            & (members.units[candidates] @ queries.units.T >= cosine)
        )
        member_idx = candidates[member_idx]
        # Deduplicate pairs found in both directions by keeping the one whose query has the lower node id.
        is_mutual = (members.probes[member_idx] == queries.probes[query_idx, :1]).any(
            axis=1
        )
        pairs = np.stack((queries.nodes[query_idx], members.nodes[member_idx]))
        yield pairs[
            :,
            (~is_mutual | (pairs[0] < pairs[1]))
            & (queries.lengths[query_idx] == members.lengths[member_idx]),
        ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with a vectorised union-find and return the updated roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return valid vectors as L2-normalised float64 rows, rescaling first to avoid overflow and underflow."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
