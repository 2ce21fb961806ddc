"""Hashed word shingle sets and prefix filtering under multiple global token orderings.

Two sets with Jaccard similarity of at least ``t`` share a token among the first ``n - ceil(t * n) + 1`` of each,
under any global ordering. Every ordering here sorts shingles that are rare in the corpus first. Within a frequency
tier, the first ordering prefers long shingles, which rarely match by chance, and the others each use a different
hash. The orderings affect only the number of candidate pairs, never which matches are found.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesflow.llm.arrays import (
    combine_hashes,
    distinct,
    lengths_to_offsets,
    positions_in_segment,
    segment_sums,
)
from salesflow.llm.words import Words, hash_strings

# Number of hash buckets in the repeat-count sketch, and number of shingles per counting window.
SKETCH_CELLS, WINDOW_SHINGLES = 1 << 23, 1 << 22

# A shingle packs its inverted length in the high bits and its hash in the rest. Sort keys prepend the frequency tier.
_LENGTH_BITS = np.uint64(5)
_TIER_BITS = np.uint64(4)

# Largest sort key in tier 0.
LAST_RARE_KEY = (1 << (64 - int(_TIER_BITS))) - 1


class ShingleSets:
    """The sorted, distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text shorter than ``width`` words yields a single shingle, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        # Zero-pad after each text so that a short text still fills one window.
        positions = np.arange(len(words.ids)) + words.owners * width
        hashes, lengths = (
            np.zeros(len(positions) + len(texts) * width, dtype)
            for dtype in (np.uint64, np.int32)
        )
        hashes[positions] = hash_strings(words.vocabulary)[words.ids]
        lengths[positions] = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
        windows = [
            slice(shift, len(hashes) - width + 1 + shift) for shift in range(width)
        ]
        inverted_lengths = 31 - np.minimum(
            3 * sum(lengths[window] for window in windows) // width, 31
        )
        shingles = _pack_high_bits(
            inverted_lengths,
            combine_hashes(*(hashes[window] for window in windows)),
            _LENGTH_BITS,
        )
        starts = words.offsets[:-1] + np.arange(len(texts)) * width
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sets = [
            distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        self.values = np.concatenate(sets)
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self.offsets = lengths_to_offsets(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to identify equal sets."""
        halves = self.values, combine_hashes(self.values, 1)
        return np.column_stack(
            [segment_sums(half.view(np.int64), self.offsets) for half in halves]
        )

    def prefixes(
        self, ordering: int, tiers: np.ndarray, threshold_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort keys and offsets of each set's prefix under the ordering with index ``ordering``."""
        within_tier = combine_hashes(self.values, ordering) if ordering else self.values
        keys = _pack_high_bits(
            tiers[_sketch_indices(self.values)], within_tier, _TIER_BITS
        )
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            keys[start:end].sort()
        lengths = np.minimum(
            self.sizes * (100 - threshold_percent) // 100 + 1, self.sizes
        )
        offsets = lengths_to_offsets(lengths)
        return (
            keys[np.repeat(self.offsets[:-1], lengths) + positions_in_segment(offsets)],
            offsets,
        )


def count_repeats(chunks: Iterator[pa.Array], width: int) -> np.ndarray:
    """Count, per sketch cell, how often shingles repeat across texts within a counting window."""
    counts = np.zeros(SKETCH_CELLS, np.float32)
    window = []

    def flush_window() -> None:
        shingles = np.concatenate(window)
        window.clear()
        shingles.sort()
        cells, repeats = np.unique(
            _sketch_indices(shingles[1:][shingles[1:] == shingles[:-1]]),
            return_counts=True,
        )
        counts[cells] += repeats

    for texts in chunks:
        window.append(ShingleSets(texts, width).values)
        if sum(map(len, window)) >= WINDOW_SHINGLES:
            flush_window()
    if window:
        flush_window()
    return counts[:, None]


def frequency_tiers(repeat_counts: np.ndarray) -> np.ndarray:
    """Assign tier 0 to cells at or below the median count, and one more tier per factor of four in the excess."""
    excess = np.maximum(repeat_counts - np.median(repeat_counts), 0).ravel()
    return np.minimum((np.frexp(excess)[1] + 1) // 2, 15).astype(np.uint8)


def _sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(16)).view(np.int64) & (SKETCH_CELLS - 1)


def _pack_high_bits(
    high_values: np.ndarray, hashes: np.ndarray, bits: np.uint64
) -> np.ndarray:
    return high_values.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits
