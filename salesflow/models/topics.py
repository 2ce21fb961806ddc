"""Latent Dirichlet allocation using online variational Bayes, for large corpora of short documents.

The model and its updates match MLlib's `LDA`, whose runtime on short documents is dominated by per-document
setup. Here each task runs inference on a whole Arrow batch at once, and Spark sums the partial results.

A *corpus* has one bag-of-words row per document, with its term ``indices`` (at least one) and their ``counts``.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Pickle this module by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The learning rate for pass n is (LEARNING_OFFSET + n) ** -LEARNING_DECAY.
LEARNING_OFFSET = 2.0
LEARNING_DECAY = 0.51

# A document's topic mixture has converged once its mean absolute change in an iteration is at most this value.
TOLERANCE = 1e-3


class TopicModel(NamedTuple):
    """Dirichlet parameters: one row of term ``weights`` per topic, and the document-topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray


def fit_topics(corpus: DataFrame, weights: np.ndarray, num_passes: int) -> TopicModel:
    """Fit a topic model from the initial ``weights`` in ``num_passes`` full passes over the corpus."""
    doc_count = corpus.count()
    smoothing = 1 / len(weights)
    model = TopicModel(weights, np.full(len(weights), smoothing))
    for iteration in range(1, num_passes + 1):
        topic_term_counts, log_proportions = _compute_sufficient_statistics(
            corpus, model
        )
        learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        prior = model.prior + learning_rate * _newton_step(
            model.prior, log_proportions / doc_count
        )
        weights = (1 - learning_rate) * model.weights + learning_rate * (
            topic_term_counts + smoothing
        )
        model = TopicModel(weights, prior if (prior > 0).all() else model.prior)
    return model


def assign_dominant_topics(corpus: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``indices`` and ``counts`` with each document's dominant ``topic``, numbered from 1."""
    passthrough = corpus.drop("indices", "counts").schema
    prior = model.prior
    weights_bc = corpus.sparkSession.sparkContext.broadcast(
        _exp_expected_log_weights(model)
    )

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = _flatten_bags(batch)
            mixtures = _infer_topic_mixtures(
                weights_bc.value.take(terms, axis=1), counts, lengths, prior
            )
            yield batch.select(passthrough.names).append_column(
                "topic", pa.array(mixtures.argmax(axis=0) + 1, pa.int32())
            )

    return corpus.mapInArrow(
        assign_topics, StructType([*passthrough, StructField("topic", IntegerType())])
    )


def _compute_sufficient_statistics(
    corpus: DataFrame, model: TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the expected topic-term counts and expected log topic proportions over all documents."""
    (topic_count, vocab_size), prior = model.weights.shape, model.prior
    weights_bc = corpus.sparkSession.sparkContext.broadcast(
        _exp_expected_log_weights(model)
    )
    topic_cols = [f"topic_{index}" for index in range(topic_count)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Store the log proportions as an extra term, so both statistics share one aggregation.
        sums = np.zeros((topic_count, vocab_size + 1))
        for batch in batches:
            lengths, terms, counts = _flatten_bags(batch)
            weights = weights_bc.value.take(terms, axis=1)
            mixtures = _infer_topic_mixtures(weights, counts, lengths, prior)
            for row, expected_counts in zip(
                sums, _expected_topic_counts(weights, counts, lengths, mixtures)
            ):
                row += np.bincount(terms, expected_counts, len(row))
            sums[:, -1] += _dirichlet_expectation(mixtures).sum(axis=1)
        nonzero_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *sums.take(nonzero_terms, axis=1)], ["term", *topic_cols]
        )

    subtotals = corpus.mapInArrow(
        sum_partition,
        ", ".join(["term bigint", *(f"{name} double" for name in topic_cols)]),
    )
    terms, *topic_sums = (
        column.to_numpy()
        for column in subtotals.groupBy("term").sum(*topic_cols).toArrow().columns
    )
    weights_bc.destroy()
    totals = np.zeros((topic_count, vocab_size + 1))
    totals[:, terms] = topic_sums
    return totals[:, :-1], totals[:, -1]


def _flatten_bags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct terms per document, and the batch's flattened term indices and counts."""
    terms, counts = batch["indices"], batch["counts"]
    return (
        terms.value_lengths().to_numpy(),
        terms.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )


def _infer_topic_mixtures(
    weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer the Dirichlet parameters of the topic mixtures, one column per document. Each converges independently."""
    current = np.ones((len(prior), len(lengths)))
    mixtures = np.empty_like(current)
    doc_indices = np.arange(len(lengths))
    is_active = np.ones(len(lengths), bool)
    while is_active.any():
        topic_counts = np.add.reduceat(
            _expected_topic_counts(weights, counts, lengths, current),
            lengths.cumsum() - lengths,
            axis=1,
        )
        previous = current
        current = topic_counts + prior[:, None]
        exceeds_tolerance = np.abs(current - previous).mean(axis=0) > TOLERANCE
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        mixtures[:, doc_indices[converged]] = current[:, converged]
        is_active &= exceeds_tolerance
        # Compacting copies the active documents, so wait until enough have converged to justify the cost.
        if is_active.mean() < 0.8:
            mask = is_active.repeat(lengths)
            weights = weights.compress(mask, axis=1)
            counts = counts[mask]
            current = current.compress(is_active, axis=1)
            lengths = lengths[is_active]
            doc_indices = doc_indices[is_active]
            is_active = is_active[is_active]
    return mixtures


def _expected_topic_counts(
    weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Distribute each term count across topics according to the term's ``weights`` and its document's mixture."""
    expected = np.exp(_digamma(mixtures)).repeat(lengths, axis=1)
    expected *= weights
    expected *= counts / (expected.sum(axis=0) + 1e-100)
    return expected


def _newton_step(prior: np.ndarray, mean_log_proportions: np.ndarray) -> np.ndarray:
    """Compute the Newton step towards the maximum likelihood estimate of the document-topic prior."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _exp_expected_log_weights(model: TopicModel) -> np.ndarray:
    return np.exp(_dirichlet_expectation(model.weights.T).T, order="C")


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function for positive inputs, to within 3e-6."""
    shifted = x + 2.5
    square = shifted * shifted
    series = (
        shifted + (1 / 24 - (37 / 5760 - 10313 / 2903040 / square) / square) / shifted
    )
    return np.log(series) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _trigamma(x: np.ndarray) -> np.ndarray:
    return (
        sum((x + shift) ** -2 for shift in range(10))
        + 1 / (x + 9.5)
        - (x + 9.5) ** -3 / 12
    )
