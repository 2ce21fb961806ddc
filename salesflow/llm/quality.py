"""Quality grading by ordinal cumulative-link regression.

A linear model over hashed features gives each text a latent score ``s``, and ordered thresholds convert it to
``P(grade >= k) = sigmoid(s - threshold[k])``; see McCullagh, "Regression Models for Ordinal Data" (1980).
Feature counts are normalised by the text's word count, so short and long texts are graded on the same scale.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    to_list_array,
    combine_hashes,
    segment_sums,
    flatten_lists,
    top_bits,
)
from salesflow.llm.frames import map_texts
from salesflow.llm.training import (
    Examples,
    SampleLimits,
    sample_examples,
    minimize,
    sigmoid,
)
from salesflow.llm.words import CharClass, Words, hash_strings, in_repeated_window

FEATURE_BITS = 18
FIT_STEPS = 60


class QualityModel(NamedTuple):
    """``2 ** FEATURE_BITS`` feature weights, and the ascending thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    limits: SampleLimits = SampleLimits(8_000),
    l2: float = 0.1,
) -> QualityModel:
    """Fit on a sample, capped by ``limits``, of the documents with a ``grade`` below ``grades`` in ``ratings``.

    Null and out-of-range grades are ignored. Without any ratings, every grade is equally likely.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    labels = ratings.select("doc_id", F.col("grade").alias("label")).filter(
        F.col("label").between(0, grades - 1)
    )
    features = map_texts(
        "text",
        _feature_frequencies,
        "struct<features: array<int>, shares: array<float>>",
    )
    return _fit(sample_examples(documents, labels, features, limits), grades, l2)


def grade_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    A row is kept if that probability is at least ``min_probability``. Each row is graded on its text alone,
    without a shuffle. A text that is null or has no words gets grade 0 with probability 1.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    thresholds = model.thresholds

    def predict(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        total = segment_sums(
            sum(broadcast_weights.value[features] for features in _features(words)),
            words.offsets,
        )
        latent = np.where(
            words.counts > 0, total / np.maximum(words.counts, 1), -np.inf
        )
        return to_list_array(
            sigmoid(latent[:, None] - thresholds).ravel(),
            np.arange(len(texts) + 1) * len(thresholds),
        )

    tail_probs = F.col("tail_probability")
    return documents.withColumn(
        "tail_probability", map_texts("text", predict, "array<double>")
    ).withColumns(
        {
            "expected_grade": sum(
                tail_probs[grade] for grade in range(len(thresholds))
            ),
            "tail_probability": tail_probs[min_grade - 1],
            "kept": tail_probs[min_grade - 1] >= min_probability,
        }
    )


def keep_graded(documents: DataFrame, model: QualityModel, min_grade: int) -> DataFrame:
    """Filter to rows with ``P(grade >= min_grade) >= 0.5``, leaving their columns unchanged."""
    graded = grade_quality(
        documents.select("text", F.struct("*").alias("row")), model, min_grade
    )
    return graded.filter("kept").select("row.*")


def _features(words: Words) -> list[np.ndarray]:
    """Return hashed features per word: lowercased form, shape, shape bigram, length, repetition and text length."""
    first, whole, last = words.spelling()
    shapes = combine_hashes(
        first == CharClass.UPPER,
        whole & ~np.uint8(CharClass.OTHER),
        last & (CharClass.STOP | CharClass.PAUSE),
    )[words.ids]
    has_previous = words.places > 0
    repeats_previous = has_previous & (np.roll(words.ids, 1) == words.ids)
    feature_groups = (
        hash_strings(pc.ascii_lower(words.vocabulary))[words.ids],
        shapes,
        combine_hashes(np.roll(shapes, 1) * has_previous, shapes),
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), 20)[words.ids],
        in_repeated_window(words.ids, words.owners, 3) + 2 * repeats_previous,
        np.frexp(words.counts)[1][words.owners],
    )
    return [
        top_bits(combine_hashes(values, index + 1), FEATURE_BITS)
        for index, values in enumerate(feature_groups)
    ]


def _feature_frequencies(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    pairs = np.concatenate(
        [words.owners << FEATURE_BITS | features for features in _features(words)]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    text_indices, features = np.divmod(pairs, 1 << FEATURE_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    columns = features.astype(np.int32), (counts / words.counts[text_indices]).astype(
        np.float32
    )
    return pa.StructArray.from_arrays(
        [to_list_array(values, offsets) for values in columns], ["features", "shares"]
    )


def _fit(examples: Examples, grades: int, l2: float) -> QualityModel:
    features, offsets = flatten_lists(examples.features.field("features"))
    features, frequencies = (
        features.astype(np.intp),
        flatten_lists(examples.features.field("shares"))[0],
    )
    # Add one featureless pseudo-example per grade to keep thresholds finite and distinct when a grade is unobserved.
    labels = np.concatenate((examples.labels, np.arange(grades)))
    offsets = np.concatenate((offsets, np.full(grades, offsets[-1])))
    sample_weights = (
        examples.weights * len(examples.weights) / max(examples.weights.sum(), 1)
    )
    sample_weights = np.concatenate((sample_weights, np.full(grades, 0.5)))

    def unpack(params: np.ndarray) -> QualityModel:
        """Build the model. The first threshold is unconstrained; exponentiated increments keep the rest ordered."""
        return QualityModel(
            params[grades - 1 :],
            np.cumsum([params[0], *np.exp(params[1 : grades - 1])]),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        latent = segment_sums(weights[features] * frequencies, offsets)
        bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
        p_at_least = sigmoid(latent - bounds[labels])
        p_above = sigmoid(latent - bounds[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower, upper = (
            sample_weights * tail * (1 - tail) / likelihood
            for tail in (p_at_least, p_above)
        )
        weight_grad = np.bincount(
            features,
            frequencies * np.repeat(upper - lower, np.diff(offsets)),
            len(weights),
        )
        bound_grad = np.bincount(labels, lower, grades + 1) - np.bincount(
            labels + 1, upper, grades + 1
        )
        increment_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.concatenate(
            ([1], np.diff(thresholds))
        )
        loss = l2 / 2 * (weights @ weights) - sample_weights @ np.log(likelihood)
        return loss, np.concatenate((increment_grad, weight_grad + l2 * weights))

    return unpack(
        minimize(objective, np.zeros(grades - 1 + (1 << FEATURE_BITS)), FIT_STEPS)
    )
