"""Test rule counts and Viterbi decoding against brute force, and filtering on held-out documents."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from salesflow.llm.crf import ChainModel, fit_chain, viterbi
from salesflow.llm.line_rules import apply_rules, fit_line_labeller
from tests.llm.corpora import (
    LABELS,
    make_documents_df,
    junk,
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import make_df, collect_rows


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def labeller(spark):
    rows, labels = make_labelled_corpus(1, 400)
    rows = [
        (doc_id, text + "\nAll rights reserved." * (doc_id % 9 == 0), source)
        for doc_id, text, source in rows
    ]
    labels += [(1000, 0, 0), (1001, None, None), (None, 1, 0)]
    return fit_line_labeller(
        make_documents_df(spark, rows + make_edge_case_rows(1000)),
        make_df(spark, LABELS, labels),
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    model = ChainModel(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    offsets = np.cumsum([0, *rng.integers(7, size=40)])
    features = rng.normal(size=(offsets[-1], 4))
    labels = viterbi(model, features, offsets)
    for start, end in pairwise(offsets):
        emissions = features[start:end] @ model.emission
        path_scores = {
            path: sum(emissions[step] for step in enumerate(path))
            + sum(model.transition[edge] for edge in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_learned_transitions_outperform_independent_labelling():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(8000) < 0.05) % 2
    features = np.column_stack((np.ones(8000), labels + rng.normal(0, 0.8, 8000)))
    offsets = np.arange(0, 4001, 40)
    model = fit_chain(features[:4000], labels[:4000], offsets, 2, l2=1.0)
    baseline_accuracy = ((features[4000:, 1] > 0.5) == labels[4000:]).mean()
    assert (
        viterbi(model, features[4000:], offsets) == labels[4000:]
    ).mean() > baseline_accuracy + 0.1


def test_counts_are_exact(spark, labeller):
    rng = random.Random(3)
    parts = ["a", "A", "b#", "é<>", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 400))), "web")
        for doc_id in range(300)
    ]
    unique_words = [f"w{index}" for index in range(75)]
    rows += [
        (400 + size, " ".join(unique_words + unique_words[:size]), "web")
        for size in (25, 26)
    ] + make_edge_case_rows(1000)
    result_df = apply_rules(make_documents_df(spark, rows), labeller)
    assert Counter(row[:7] for row in result_df.collect()) == Counter(
        (row[0], *compute_expected_counts(row[1])) for row in rows
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_predictions_match_held_out_labels(spark, labeller):
    rows, labels = make_labelled_corpus(2, 200)
    predictions = collect_rows(
        apply_rules(make_documents_df(spark, rows), labeller), "doc_id", "kept"
    )
    assert predictions == [(doc_id, bool(quality)) for doc_id, quality, _ in labels]


def test_mixed_documents_are_filtered_by_content_ratio(spark, labeller):
    rng = random.Random(4)
    article = prose(rng, 162)
    rows = [
        (size, f"{junk(rng, size)}\n\n{article}\nAll rights reserved.", "web")
        for size in (54, 540)
    ]
    result_df = apply_rules(make_documents_df(spark, rows), labeller)
    assert collect_rows(result_df, "doc_id", "kept", "content") == [
        (54, True, article),
        (540, False, article),
    ]


def test_without_labels_every_line_is_content(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_line_labeller(empty_df, make_df(spark, LABELS, []))
    assert apply_rules(empty_df, model).collect() == []
    assert (
        apply_rules(
            make_documents_df(spark, [(1, junk(random.Random(5), 80), "web")]), model
        )
        .first()
        .kept
    )
