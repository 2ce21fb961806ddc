"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Features are binary, so an insult
has the same weight regardless of text length. During training, each feature is scaled by its log-count ratio
(Wang and Manning, ACL 2012), which keeps the many benign words in a toxic text from gaining weight.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    to_list_array,
    combine_hashes,
    distinct,
    lengths_to_offsets,
    segment_sums,
    flatten_lists,
    top_bits,
)
from salesflow.llm.frames import map_texts
from salesflow.llm.training import (
    Examples,
    SampleLimits,
    collect_examples,
    stratified_sample,
    sigmoid,
)
from salesflow.llm.words import Words, hash_strings
from salesflow.storage import materialized

# Each template lists word offsets back from the current position: unigram, bigram and skip-bigram.
TEMPLATES = ((0,), (1, 0), (2, 0))
FEATURE_BITS = 31

# Scoring prefilters on this many bits of each feature hash, which eliminates nearly all zero-weight features.
SCREEN_BITS = 20


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.02
    epochs: int = 6


class ToxicityModel(NamedTuple):
    """Sparse model of the features with nonzero weight, sorted ascending. Its size is bounded by the sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(12_000),
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limits``, of the documents whose ``toxic`` label is 0 or 1.

    Other labels are ignored. If there are no valid labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sampled, label_totals = stratified_sample(
        documents, valid_labels, map_texts("text", _feature_sets, "array<int>"), limits
    )
    with materialized(sampled) as sample:
        ratios = _log_count_ratios(sample).toArrow().sort_by("feature")
        features = ratios["feature"].to_numpy()
        scale = ratios["ratio"].to_numpy()
        broadcast_features = documents.sparkSession.sparkContext.broadcast(features)

        @F.arrow_udf("array<int>")
        def to_feature_indices(feature_sets: pa.Array) -> pa.Array:
            values, offsets = flatten_lists(feature_sets)
            is_known, indices = _lookup_features(broadcast_features.value, values)
            return to_list_array(
                indices, lengths_to_offsets(segment_sums(is_known, offsets))
            )

        examples = collect_examples(
            sample.withColumn("features", to_feature_indices("features")), label_totals
        )
    return _fit(examples, features, scale, settings)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the row's ``text`` is toxic.

    Rows are scored independently, without a shuffle. Null and empty texts get the model's prior.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    score = map_texts(
        "text",
        lambda texts: _probabilities(texts, ToxicityModel(*broadcast_model.value)),
        "double",
    )
    return documents.withColumn(output_col, score)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(documents.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def _features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs, optionally limited to features that pass ``prefilter``."""
    words = Words(texts)
    hashes = hash_strings(words.bare_vocabulary())[words.ids]
    pairs = []
    for template_id, template in enumerate(TEMPLATES):
        features = top_bits(
            combine_hashes(*(np.roll(hashes, lag) for lag in template), template_id),
            FEATURE_BITS,
        )
        mask = words.places >= max(template)
        if prefilter is not None:
            mask &= prefilter[features >> (FEATURE_BITS - SCREEN_BITS)]
        pairs.append(words.owners[mask] << FEATURE_BITS | features[mask])
    return np.divmod(distinct(np.concatenate(pairs)), 1 << FEATURE_BITS)


def _feature_sets(texts: pa.Array) -> pa.Array:
    text_indices, features = _features(texts)
    return to_list_array(
        features.astype(np.int32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _probabilities(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    prefilter = np.zeros(1 << SCREEN_BITS, bool)
    prefilter[model.features >> (FEATURE_BITS - SCREEN_BITS)] = True
    text_indices, features = _features(texts, prefilter)
    is_known, indices = _lookup_features(model.features, features)
    return pa.array(
        sigmoid(
            model.bias
            + np.bincount(text_indices[is_known], model.weights[indices], len(texts))
        )
    )


def _lookup_features(
    table: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``features`` found in the sorted ``table``, and the table indices of the matches."""
    indices = np.searchsorted(table, features)
    is_known = indices < len(table)
    is_known[is_known] = table[indices[is_known]] == features[is_known]
    return is_known, indices[is_known].astype(np.int32)


def _fit(
    examples: Examples, features: np.ndarray, scale: np.ndarray, settings: FtrlSettings
) -> ToxicityModel:
    values, offsets = flatten_lists(examples.features)
    # Model the bias as an extra feature that is present in every row.
    rows = [
        np.append(values[start:end], len(features))
        for start, end in zip(offsets, offsets[1:])
    ]
    weights = _fit_ftrl(rows, examples.labels, np.append(scale, 1.0), settings)
    # Correct the bias for the two classes' different sampling rates, which shift the log odds by a known amount.
    benign_weight, toxic_weight = (
        examples.weights[examples.labels == label].max(initial=1) for label in (0, 1)
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero],
        weights[nonzero] * scale[nonzero],
        float(weights[-1] + np.log(toxic_weight / benign_weight)),
    )


def _log_count_ratios(sample: DataFrame) -> DataFrame:
    """Compute the toxic-to-benign log-count ratio of each ``feature``, shrunk towards 0 by its sampling error.

    Nearly all ratios shrink to 0. Those features cannot affect a prediction and are dropped.
    """
    label_counts = dict(sample.groupBy("label").count().collect())
    n_benign, n_toxic = (F.count_if(F.col("label") == label) for label in (0, 1))
    toxic_share = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    ratio = F.log((n_toxic / toxic_share + 1) / (n_benign / (1 - toxic_share) + 1))
    shrunk_magnitude = F.abs(ratio) - 2 * F.sqrt(1 / (n_toxic + 1) + 1 / (n_benign + 1))
    # A feature seen in a single example would only overfit.
    is_informative = (shrunk_magnitude > 0) & (F.count("*") > 1)
    return (
        sample.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.when(is_informative, F.signum(ratio) * shrunk_magnitude).alias("ratio"))
        .dropna()
    )


def _fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    values: np.ndarray,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit weights with online FTRL updates. Each row lists its active features as indices into ``values``."""
    z = np.zeros(len(values))
    grad_sq_sums = np.zeros(len(values))

    def compute_weights(row: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = z[row] - np.clip(z[row], -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + np.sqrt(grad_sq_sums[row])) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for row, label in zip(rows, labels):
            weights = compute_weights(row)
            old_sums = grad_sq_sums[row]
            gradient = (sigmoid(weights @ values[row]) - label) * values[row]
            grad_sq_sums[row] = new_sums = old_sums + gradient**2
            z[row] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / settings.alpha * weights
            )
    return compute_weights(slice(None))
