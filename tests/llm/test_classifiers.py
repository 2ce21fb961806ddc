"""Test training set sampling and the toxicity and quality models on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm.quality import fit_quality, grade_quality, keep_graded
from salesflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from salesflow.llm.training import SampleLimits, sample_examples
from tests.llm.corpora import (
    LABELS,
    make_documents_df,
    add_insults,
    junk,
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support import make_df, collect_rows

RATINGS = "doc_id long, grade int"


def test_sample_is_bounded_balanced_and_deterministic(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, "ten bytes.", "web") for doc_id in range(2000)]
    )
    label_rows = [(doc_id, int(doc_id < 30)) for doc_id in range(3000)] + [
        (None, 1),
        (40, None),
        (5, 0),
    ]
    labels_df = make_df(spark, "doc_id long, label int", label_rows)
    examples = sample_examples(
        documents_df, labels_df, F.col("doc_id"), SampleLimits(100)
    )
    assert np.bincount(examples.labels).tolist() == [70, 30]
    assert examples.weights.sum() == pytest.approx(2000)
    byte_limited = sample_examples(
        documents_df.repartition(5),
        labels_df,
        F.col("doc_id"),
        SampleLimits(500, text_bytes=1005),
    )
    assert byte_limited.features == examples.features


def test_toxicity_on_held_out_and_edge_case_rows(spark):
    rng, (rows, labels) = random.Random(0), make_labelled_corpus(1, 900)
    edge_case_rows = [
        *make_edge_case_rows(1000),
        (2000, add_insults(rng, prose(rng, 20_000)), "web"),
    ]
    edge_case_labels = [(1000, 1, 0), (1001, None, None), (1002, 1, 7), (None, 1, 1)]
    documents_df = make_documents_df(spark, rows + edge_case_rows)
    model = fit_toxicity(
        documents_df, make_df(spark, LABELS, labels[:600] + edge_case_labels)
    )
    assert len(model.features) < 100

    scores = collect_rows(score_toxicity(documents_df, model), "doc_id", "toxicity")
    assert len(scores) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.7} == {
        2000,
        *(row[0] for row in labels if row[2]),
    }
    filtered_df = drop_toxic(documents_df, model, 0.7)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == sum(
        score < 0.7 for _, score in scores
    )


def test_toxicity_detects_skip_grams_of_benign_words(spark):
    rng = random.Random(2)
    # Every text contains both synthetic words, so only their order determines the label.
    phrases = [("wug", "dax"), ("dax", "wug")]
    texts = [
        f"{prose(rng, 20)} {f' filler{doc_id} '.join(phrases[doc_id % 2])} {prose(rng, 20)}"
        for doc_id in range(400)
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )
    model = fit_toxicity(
        documents_df,
        make_df(spark, LABELS, [(doc_id, 1, doc_id % 2) for doc_id in range(300)]),
    )
    assert all(
        (row.toxicity >= 0.7) == row.doc_id % 2
        for row in score_toxicity(documents_df, model).collect()
    )


def test_expected_grades_match_held_out_ratings(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            prose(rng, 60 * (doc_id % 4))
            + " "
            + prose(rng, 60 * (3 - doc_id % 4)).replace(" ", "### "),
            "web",
        )
        for doc_id in range(600)
    ]
    ratings = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (1000, 0),
        (1001, None),
        (1003, 9),
        (None, 2),
    ]
    documents_df = make_documents_df(spark, rows + make_edge_case_rows(1000))
    model = fit_quality(documents_df, make_df(spark, RATINGS, ratings), grades=4)
    assert (np.diff(model.thresholds) > 0).all()

    graded_rows = grade_quality(documents_df, model, min_grade=2).collect()
    assert len(graded_rows) == len(rows + make_edge_case_rows(1000))
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in graded_rows
    )
    for row in graded_rows:
        if row.doc_id in range(400, 600):
            assert abs(row.expected_grade - row.doc_id % 4) < 0.3 and row.kept == (
                row.doc_id % 4 >= 2
            )
        elif not (row.text or "").strip():
            assert (row.expected_grade, row.kept) == (0, False)
    filtered_df = keep_graded(documents_df, model, 2)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == sum(
        row.kept for row in graded_rows
    )


def test_models_without_labels_predict_uniform_probabilities(spark):
    empty_df = make_documents_df(spark, [])
    junk_df = make_documents_df(spark, [(1, junk(random.Random(4), 80), "web")])
    toxicity_model = fit_toxicity(empty_df, make_df(spark, LABELS, []))
    quality_model = fit_quality(junk_df, make_df(spark, RATINGS, []), 3)
    assert score_toxicity(junk_df, toxicity_model).first().toxicity == 0.5
    assert grade_quality(
        junk_df, quality_model, 1
    ).first().tail_probability == pytest.approx(2 / 3, abs=0.01)
    assert (
        score_toxicity(empty_df, toxicity_model).collect()
        == grade_quality(empty_df, quality_model, 1).collect()
        == []
    )
