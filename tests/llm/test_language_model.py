"""Test the language model against exact token counts and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesflow.llm.language_model import score_documents, train_language_model
from salesflow.llm.maxent import END_TOKEN, Events, Tokens, log10_slot_probabilities
from tests.llm.corpora import (
    VOCABULARY,
    make_documents_df,
    make_edge_case_rows,
    split_words,
)


def make_markov_text(rng, num_words):
    """Generate text in which each word is usually determined by the word two positions earlier."""
    word_ids = rng.choices(range(60), k=2)
    while len(word_ids) < num_words:
        word_ids.append(
            (7 * word_ids[-2] + 1) % 60 if rng.random() < 0.8 else rng.randrange(60)
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def tokenize_with_end(text):
    return [*split_words(text, lower=True), END_TOKEN]


@pytest.fixture(scope="module")
def patterned_model(spark):
    rng = random.Random(1)
    return train_language_model(
        make_documents_df(
            spark,
            [(doc_id, make_markov_text(rng, 200), "web") for doc_id in range(400)],
        )
    )


def test_counts_and_base_scores_are_exact_for_frequent_and_rare_words(spark):
    training_rows = make_edge_case_rows(0)
    scoring_rows = [*training_rows, (50, "Never seen THE words", "web")]
    counts = Counter(
        token for _, text, _ in training_rows for token in tokenize_with_end(text)
    )
    model = train_language_model(
        make_documents_df(spark, training_rows), frequent_words=500
    )
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    assert 0 < len(model.lexicon.words) < 500 < model.types

    results = score_documents(make_documents_df(spark, scoring_rows), model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _, _ in scoring_rows
    )
    results_by_id_and_length = {(row.doc_id, row.n_tokens): row for row in results}
    for doc_id, text, _ in scoring_rows:
        tokens = tokenize_with_end(text)
        row = results_by_id_and_length[doc_id, len(tokens)]
        expected_score = sum(
            math.log10((counts[token] + 1) / (model.tokens + model.types + 1))
            for token in tokens
        )
        assert (row.n_known, row.base_score) == (
            sum(token in counts for token in tokens),
            pytest.approx(expected_score, 1e-9),
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_baseline_and_shuffled_text_below(
    spark, patterned_model
):
    rng = random.Random(2)
    text = make_markov_text(rng, 2000)
    rows = [(1, text, "web"), (2, " ".join(rng.sample(text.split(), 2000)), "web")]
    original, shuffled = sorted(
        score_documents(make_documents_df(spark, rows), patterned_model).collect()
    )
    assert original.score > 0.6 * original.base_score
    assert shuffled.score < shuffled.base_score


def test_next_word_probabilities_sum_to_one(patterned_model):
    lexicon = patterned_model.lexicon
    tokens = Tokens(pa.array([f"the of {word}" for word in lexicon.words.to_pylist()]))
    events = Events(tokens, lexicon)
    target_indices = tokens.offsets[:-1] + 2
    slot_probs = (
        10 ** log10_slot_probabilities(events, patterned_model.weights)[target_indices]
    )
    word_probs = (
        slot_probs
        * (lexicon.counts + 1)
        / lexicon.masses[events.classes[target_indices], events.slots[target_indices]]
    )
    # The remaining probability mass is reserved for out-of-vocabulary words.
    assert 0.999 < word_probs.sum() < 1 + 1e-6


def test_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    model = train_language_model(empty_df)
    assert score_documents(empty_df, model).collect() == []
    row = score_documents(make_documents_df(spark, [(1, "a b", "web")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and np.isfinite(
        row.score
    )
