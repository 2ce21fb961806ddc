"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesflow.llm import frames, jaccard
from salesflow.llm.jaccard import drop_near_duplicates, jaccard_groups
from salesflow.llm.shingles import SKETCH_CELLS, ShingleSets
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import collect_rows


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, _ in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if 100 * (overlap := len(left_set & right_set))
        >= threshold_pct * (len(left_set) + len(right_set) - overlap)
    ]
    roots = find_connected_components([doc_id for doc_id, _ in candidates], edges)
    return Counter(
        (doc_id, len(shingle_set), roots.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )


def make_near_duplicates(seed):
    """Generate near-threshold clusters, a transitive chain, exact duplicates and texts sharing a long passage."""
    rng, texts = random.Random(seed), []
    for size in (2, 3, 8, 25, 160):
        original = prose(rng, rng.randint(80, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(size)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(40)]
    texts += [prose(rng, 50)] * 120 + [
        "Two words",
        "two  WORDS\n",
        "two words more",
        "ÀB",
        "àb",
    ]
    rng.shuffle(texts)
    return [(doc_id - 5, text, "web") for doc_id, text in enumerate(texts)]


def test_groups_are_exact_with_edge_case_rows(spark):
    base_text = " ".join(f"w{index}" for index in range(23))
    boundary_rows = [
        (900, base_text, "web"),
        (901, base_text.rsplit(" ", 3)[0], "web"),
        (902, base_text[12:], "web"),
    ]
    rows = make_near_duplicates(1) + make_edge_case_rows(1000) + boundary_rows
    expected = brute_force_clusters(rows, 4, 85)
    assert {(901, 17, 900), (902, 16, 902)} <= set(expected)
    assert (
        Counter(collect_rows(jaccard_groups(make_documents_df(spark, rows), 4, 85)))
        == expected
    )


def test_groups_are_exact_with_extra_pivots_and_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PARTNERS_PER_MEMBER", 0)
    monkeypatch.setattr(jaccard, "PART_MEMBERS", 8)
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    rows = make_near_duplicates(2)
    assert Counter(
        collect_rows(jaccard_groups(make_documents_df(spark, rows)))
    ) == brute_force_clusters(rows, 5, 80)


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    text_a, text_b = prose(rng, 200), prose(rng, 200)
    rows = [
        (4, text_a, "a"),
        (2, f"{text_a} more", "b"),
        (7, text_b, "a"),
        (7, text_b, "a"),
        (8, text_b, "b"),
    ]
    documents_df = make_documents_df(
        spark, [*rows, (9, None, "a"), (10, "", "a"), (None, text_a, "a")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(2,), (7,), (9,), (10,), (None,)]


@pytest.mark.parametrize("order", range(3))
def test_similar_sets_share_a_prefix_token_for_any_tier_assignment(order):
    rng = random.Random(order)
    original = prose(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(60)]
    tiers = np.random.default_rng(order).integers(16, size=SKETCH_CELLS, dtype=np.uint8)
    keys, offsets = ShingleSets(pa.array(texts), 4).prefixes(order, tiers, 85)
    sets_with_prefixes = [
        (shingles(text, 4), set(prefix))
        for text, prefix in zip(texts, np.split(keys, offsets[1:-1]))
    ]
    for (left_set, left_prefix), (right_set, right_prefix) in combinations(
        sets_with_prefixes, 2
    ):
        assert left_prefix & right_prefix or 100 * len(left_set & right_set) < 85 * len(
            left_set | right_set
        )
