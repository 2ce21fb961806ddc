"""Test mixing targets against hand-computed values and verify the systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest

from salesflow.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose, split_words
from tests.support import make_df, collect_rows


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "🙂", "B", "", "ａ", "b"]
    weights_df = cyclic_weights(
        make_documents_df(spark, [(1, "x", source) for source in sources]), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "ａ": 5,
        "🙂": 2,
        None: 1,
    }


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    doc_counts = {"tiny": 1, "small": 11, "large": 78, None: 5, "unweighted": 5}
    rows = [
        (None, "ten words " * 5, source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    weight_rows = [
        ("tiny", 5),
        ("small", 2),
        ("large", 2),
        (None, 0.5),
        ("wordless", 9),
        ("absent", 9),
    ]
    documents_df = make_documents_df(spark, [*rows, (1, " ", "wordless")])
    plan_df = plan_mix(
        documents_df, make_df(spark, "source string, weight double", weight_rows)
    )
    # Capping "tiny" and "wordless" pushes "small" over its cap, leaving 640 words to split in a 4:1 ratio.
    expected_targets = {
        "tiny": 30,
        "small": 330,
        "large": 512,
        None: 128,
        "unweighted": 0,
        "wordless": 0,
    }
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        expected_targets
    )


def test_plan_meets_targets_and_output_matches_plan(spark):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "b", "c", None]
    rows = [
        (doc_id, prose(rng, int(rng.lognormvariate(4, 1)) + 1), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += make_edge_case_rows(1000) + [(2000, "again", "repeated")] * 700
    documents_df = make_documents_df(spark, rows)
    weights_df = cyclic_weights(documents_df, (5, 2, 1))
    plan_df = plan_mix(documents_df, weights_df, total_share=0.25)

    plan_by_source = defaultdict(list)
    copies = Counter()
    for row in plan_df.collect():
        plan_by_source[row.source].append(row)
        copies[row.doc_id, row.size] += row.copies
    for source, plan_rows in plan_by_source.items():
        sizes = sorted(
            len(split_words(text))
            for _, text, doc_source in rows
            if doc_source == source
        )
        assert sorted(row.size for row in plan_rows) == sizes and plan_rows[
            0
        ].source_size == sum(sizes)
        assert (
            abs(sum(row.taken for row in plan_rows) - plan_rows[0].target) < sizes[-1]
        )
        sampling_rate = plan_rows[0].target / sum(sizes)
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
            for row in plan_rows
        )

    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == +copies
    )
    reordered_plan_df = plan_mix(
        make_documents_df(spark, rows[::-1]).repartition(5),
        weights_df,
        total_share=0.25,
    )
    assert collect_rows(reordered_plan_df, "doc_id", "taken") == collect_rows(
        plan_df, "doc_id", "taken"
    )
