"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

``P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)``; see Goodman, "Classes for
Fast Maximum Entropy Training" (2001), and Mikolov et al. (ASRU 2011) for feature hashing. The first two factors are
softmaxes over n-gram and skip-gram features. The most frequent words in a class get dedicated slots, and the rest
share the last slot in proportion to their counts. Classes are assigned by suffix, so they also cover unseen words.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesflow.llm.arrays import combine_hashes, positions_in_segment, top_bits
from salesflow.llm.words import Words, hash_strings

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Number of classes, and number of slots per class.
FAN_OUT = 16

ENDING_CHARS = 3
ENDING_CELLS = 1 << 13
CONTEXT_BITS = 7
CLUSTER_STEPS = 12

# Feature templates: the previous word, the word before it, their bigram, and the previous three classes.
# The class softmax uses all four; the slot softmax uses the first two.
CLASS_TEMPLATES, SLOT_TEMPLATES = 4, 2

# Each template of each softmax has 2 ** TABLE_BITS weight rows.
TABLE_BITS = 15
ROWS = (CLASS_TEMPLATES + SLOT_TEMPLATES) << TABLE_BITS

BATCH_TOKENS = 4096

# A row's gradient is divided by `inverse_learning_rate`: a Gaussian prior plus the approximate curvature per update.
PRIOR, CURVATURE = 16.0, 0.25


class Lexicon(NamedTuple):
    """Frequent words with their counts and slots, the suffix-to-class mapping, and smoothed counts per slot."""

    words: pa.Array
    counts: np.ndarray
    slots: np.ndarray
    class_of_ending: np.ndarray
    masses: np.ndarray


class Tokens:
    """Texts encoded as ``ids`` into ``vocabulary``: each text's ASCII-lowercased words, followed by `END_TOKEN`."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        self.vocabulary = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
        )
        self.ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def history(self, depth: int) -> list[np.ndarray]:
        """Return the token ids at lags 1 to ``depth``, padded with `END_TOKEN` at the start of each text."""
        positions = positions_in_segment(self.offsets)
        end_id = len(self.vocabulary) - 1
        return [
            np.where(positions >= lag, np.roll(self.ids, lag), end_id)
            for lag in range(1, depth + 1)
        ]


class Events:
    """Prediction targets for a batch of texts, with the hashed features that select their weight rows."""

    def __init__(self, tokens: Tokens, lexicon: Lexicon):
        matches = pc.index_in(lexicon.words, tokens.vocabulary)
        vocab_ids = matches.drop_null().to_numpy()
        in_batch = matches.is_valid().to_numpy(zero_copy_only=False)
        self.counts = np.zeros(len(tokens.vocabulary), np.int64)
        slots = np.full(len(tokens.vocabulary), FAN_OUT - 1)
        self.counts[vocab_ids], slots[vocab_ids] = (
            lexicon.counts[in_batch],
            lexicon.slots[in_batch],
        )
        hashes = hash_strings(tokens.vocabulary)
        classes = lexicon.class_of_ending[hash_suffixes(tokens.vocabulary)]
        self.classes = classes[tokens.ids]
        self.slots = slots[tokens.ids]
        history = tokens.history(3)
        lag1_hashes = hashes[history[0]]
        lag2_hashes = hashes[history[1]]
        recent_classes = combine_hashes(*(classes[ids] for ids in history))
        self._features = np.stack(
            (
                lag1_hashes,
                lag2_hashes,
                combine_hashes(lag2_hashes, lag1_hashes),
                recent_classes,
            )
        )
        self._masses = lexicon.masses.astype(np.float32)

    def decisions(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (batch slice, weight rows per template, priors, targets) for each token batch and each softmax."""
        class_offsets, slot_offsets = np.split(
            np.arange(0, ROWS, 1 << TABLE_BITS)[:, None], [CLASS_TEMPLATES]
        )
        for start in range(0, len(self.classes), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            features = self._features[:, batch]
            classes = self.classes[batch]
            yield batch, class_offsets + top_bits(
                features, TABLE_BITS
            ), self._masses.sum(axis=1), classes
            slot_rows = slot_offsets + top_bits(
                combine_hashes(features[:SLOT_TEMPLATES], classes), TABLE_BITS
            )
            yield batch, slot_rows, self._masses.take(classes, axis=0), self.slots[
                batch
            ]


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return the CRC-32 of each word's suffix, modulo `ENDING_CELLS`."""
    suffixes = (
        pc.utf8_slice_codeunits(words, -ENDING_CHARS)
        .cast(pa.binary())
        .dictionary_encode()
    )
    checksums = np.fromiter(
        map(zlib.crc32, suffixes.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    return (checksums % ENDING_CELLS)[suffixes.indices.to_numpy()]


def count_ending_contexts(chunks: Iterator[pa.Array]) -> np.ndarray:
    """Count how often each suffix follows each hashed word."""
    counts = np.zeros(ENDING_CELLS << CONTEXT_BITS, np.int64)
    for tokens in map(Tokens, chunks):
        contexts = top_bits(hash_strings(tokens.vocabulary), CONTEXT_BITS)[
            tokens.history(1)[0]
        ]
        np.add.at(
            counts,
            hash_suffixes(tokens.vocabulary)[tokens.ids] << CONTEXT_BITS | contexts,
            1,
        )
    return counts.reshape(ENDING_CELLS, -1)


def cluster_suffixes(context_counts: np.ndarray) -> np.ndarray:
    """Cluster suffixes into classes by context likelihood, seeding the classes with the most frequent suffixes."""
    prior = (context_counts.sum(axis=0) + 1) / (
        context_counts.sum() + context_counts.shape[1]
    )
    class_counts = context_counts[
        np.argsort(-context_counts.sum(axis=1), kind="stable")[:FAN_OUT]
    ]
    for _ in range(CLUSTER_STEPS):
        smoothed = class_counts + len(prior) * prior
        classes = (
            context_counts @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        class_counts = np.eye(FAN_OUT)[classes].T @ context_counts
    return classes


def build_lexicon(
    words: pa.Array,
    counts: np.ndarray,
    suffix_classes: np.ndarray,
    suffix_masses: np.ndarray,
) -> Lexicon:
    """Assign slots to ``words``, given most frequent first. Each class reserves a mass of 1 for unseen words."""
    classes = suffix_classes[hash_suffixes(words)]
    slots = np.full(len(words), FAN_OUT - 1, np.uint8)
    masses = np.zeros((FAN_OUT, FAN_OUT))
    for class_id, total in enumerate(
        np.bincount(suffix_classes, suffix_masses, FAN_OUT) + 1
    ):
        top_words = np.flatnonzero(classes == class_id)[: FAN_OUT - 1]
        slots[top_words], masses[class_id, : len(top_words)] = (
            np.arange(len(top_words)),
            counts[top_words] + 1,
        )
        masses[class_id, -1] = total - masses[class_id].sum()
    return Lexicon(words, counts, slots, suffix_classes, masses)


def inverse_learning_rate(update_counts: np.ndarray) -> np.ndarray:
    """Return each weight row's inverse learning rate, which grows with its update count."""
    return PRIOR + CURVATURE * update_counts


def compute_weight_updates(
    chunks: Iterator[pa.Array],
    lexicon: Lexicon,
    initial_weights: np.ndarray,
    initial_counts: np.ndarray,
) -> np.ndarray:
    """Run mini-batch gradient descent from ``initial_weights``.

    Return each row's weight delta times its inverse learning rate, with its number of new updates as the last column.
    """
    weights = initial_weights.copy()
    counts = initial_counts.copy()
    for texts in chunks:
        for _, rows, priors, targets in Events(Tokens(texts), lexicon).decisions():
            gradient = _softmax(weights, rows, priors)
            gradient[np.arange(len(targets)), targets] -= 1
            np.add.at(counts, rows.ravel(), 1.0)
            _scatter_add(
                weights,
                rows,
                gradient
                * (-1 / inverse_learning_rate(counts[rows])).astype(np.float32)[
                    :, :, None
                ],
            )
    return np.column_stack(
        (
            (weights - initial_weights) * inverse_learning_rate(counts)[:, None],
            counts - initial_counts,
        )
    )


def log10_slot_probabilities(events: Events, weights: np.ndarray) -> np.ndarray:
    """Return ``log10 P(class, slot | history)`` for each token."""
    log_probs = np.zeros(len(events.classes))
    for batch, rows, priors, targets in events.decisions():
        log_probs[batch] += np.log10(
            _softmax(weights, rows, priors)[np.arange(len(targets)), targets],
            dtype=float,
        )
    return log_probs


def _softmax(weights: np.ndarray, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
    unnormalized = (
        np.exp(np.clip(weights.take(rows, axis=0).sum(axis=0), -20, 20)) * priors
    )
    return unnormalized / np.einsum("ij->i", unnormalized)[:, None]


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[rows] += updates``, accumulating over duplicate row indices.

    ``np.add.at`` is fast only with flat indices. The complex64 view adds two floats per operation.
    """
    flat_indices = rows[:, :, None] * (FAN_OUT // 2) + np.arange(FAN_OUT // 2)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        updates.view(np.complex64).ravel(),
    )
