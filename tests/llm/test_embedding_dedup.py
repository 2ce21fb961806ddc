"""Test the quantised similarity self-join against brute-force cosine similarity."""

import math

import numpy as np

from salesflow.llm.embedding_dedup import embedding_groups
from salesflow.llm.quantizer import fit_quantizer
from tests.llm.corpora import find_connected_components, with_clashing_columns
from tests.support import make_df, collect_rows


def make_vectors_df(spark, rows, element_type="float"):
    return with_clashing_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_adjacency(vectors):
    similarities = units(vectors.astype(float)) @ units(vectors.astype(float)).T
    return (similarities >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        (originals, 3 * (originals + rng.normal(0, 0.32, originals.shape)))
    ).astype(np.float32)
    expected_degrees = brute_force_adjacency(vectors).sum(axis=1)
    actual = np.array(
        collect_rows(
            embedding_groups(
                make_vectors_df(spark, enumerate(vectors.tolist())), sample_rows=1000
            )
        )
    )
    assert 1000 < expected_degrees.sum() < 2500
    assert (actual[:, 1] <= expected_degrees).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected_degrees.sum()
    assert (
        actual[:, 2] == np.where(actual[:, 1] > 0, actual[:, 0] % 1500, actual[:, 0])
    ).all()


def test_large_cluster_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=30)
    background = rng.normal(size=(300, 30))
    groups = (
        centroid + rng.normal(0, 0.03, (150, 30)),
        [centroid] * 40,
        background,
        background[:20],
    )
    vectors = rng.permutation(np.vstack(groups)).astype(np.float32)
    adjacency = brute_force_adjacency(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    assert collect_rows(embedding_groups(vectors_df, recall=1.0, block_rows=16)) == [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [-1.0, 0.0])] * 2,
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    assert collect_rows(embedding_groups(make_vectors_df(spark, rows, "double"))) == [
        *[(node, 0, node, True) for node in range(len(invalid_vectors))],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
        (None, 0, None, True),
    ]


def test_empty_input(spark):
    assert embedding_groups(make_vectors_df(spark, [])).collect() == []


def test_approximate_distances_are_within_quantization_error():
    vectors = units(np.random.default_rng(3).normal(size=(2000, 32))).astype(np.float32)
    quantizer = fit_quantizer(vectors, 8)
    members = vectors[quantizer.nearest_lists(vectors, 1)[:, 0] == 5]
    codes, errors = quantizer.encode(members, np.full(len(members), 5))
    approx_distances = np.sqrt(
        np.maximum(quantizer.squared_distances(codes, 5, vectors[:100]), 0)
    )
    exact_distances = np.linalg.norm(members[:, None] - vectors[:100], axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3
    ).all() and errors.mean() < 0.35
