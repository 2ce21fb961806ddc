"""Training utilities for the small classifiers: bounded stratified sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.frames import hash_uniform

# Use a fixed partition count so that the sample order does not depend on the cluster.
SAMPLE_PARTITIONS = 16


class SampleLimits(NamedTuple):
    """Maximum row count and total text size of a training sample."""

    rows: int
    text_bytes: int = 48 << 20


class Examples(NamedTuple):
    """Training examples in random order. Each weight is the number of labelled documents that a row represents."""

    features: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    documents: DataFrame, labels: DataFrame, features: Column, limits: SampleLimits
) -> Examples:
    """Run `stratified_sample` and collect the result to the driver."""
    return collect_examples(*stratified_sample(documents, labels, features, limits))


def stratified_sample(
    documents: DataFrame, labels: DataFrame, features: Column, limits: SampleLimits
) -> tuple[DataFrame, dict[int, int]]:
    """Return ``features`` for a deterministic sample of documents with an integer ``label``, and totals per label.

    Each label gets an equal share of the sample until its documents are exhausted, so rare labels stay
    represented. Null ids and labels are ignored, and an id with multiple labels takes the highest. Texts are
    never truncated; any that would exceed a tenth of the byte limit are excluded.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .dropna()
    )
    label_totals = dict(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("label")
        .count()
        .collect()
    )
    total = F.coalesce(
        *[
            F.when(F.col("label") == label, count)
            for label, count in label_totals.items()
        ],
        F.lit(0)
    )
    candidates = doc_labels.withColumn("draw", hash_uniform("doc_id") * total).filter(
        F.col("draw") <= 2 * limits.rows
    )
    sizes = documents.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"),
    )
    eligible = sizes.filter(
        (F.col("bytes") * 10 <= limits.text_bytes) & (F.col("rows") <= limits.rows)
    )
    ranked = (
        candidates.join(eligible, "doc_id")
        .orderBy("draw", "doc_id")
        .limit(limits.rows)
        .toArrow()
    )
    within_limits = (np.cumsum(ranked["rows"]) <= limits.rows) & (
        np.cumsum(ranked["bytes"]) <= limits.text_bytes
    )
    selected = documents.sparkSession.createDataFrame(
        ranked.select(["doc_id", "label"])[: within_limits.sum()], doc_labels.schema
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(selected), "doc_id")
    return (
        texts.select(
            F.xxhash64("text", "doc_id").alias("order"),
            "label",
            features.alias("features"),
        ),
        label_totals,
    )


def collect_examples(sample: DataFrame, label_totals: dict[int, int]) -> Examples:
    """Collect a sample to the driver as arrays, weighting each row by its label's inverse sampling rate."""
    table = (
        sample.repartition(SAMPLE_PARTITIONS, "order")
        .sortWithinPartitions("order")
        .toArrow()
    )
    labels = table["label"].to_numpy()
    classes, class_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    class_weights = np.array([label_totals[label] for label in classes], float) / counts
    return Examples(
        table["features"].combine_chunks(), labels, class_weights[class_indices]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective``, which returns a value and its gradient, in at most ``max_iter`` L-BFGS iterations."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        direction = -_lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
        if not value - new_value > 1e-7 * max(1.0, abs(value)):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
