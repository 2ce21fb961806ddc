"""Hashing and ragged array helpers. Tasks store a batch of texts as a flat array plus segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at once. Bounds memory use regardless of Spark's batch size.
CHUNK_BYTES = 1 << 21

# Odd multipliers with good bit mixing: 2^64 divided by the golden ratio, and the first SplitMix64 multiplier.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine the inputs element-wise into order-sensitive 64-bit hashes."""
    hashes = first.astype(np.uint64)
    for other in others:
        hashes *= _GOLDEN
        hashes += np.asarray(other).astype(np.uint64, copy=False)
    for multiplier in (_SCRAMBLE, _GOLDEN):
        hashes ^= hashes >> np.uint64(31)
        hashes *= multiplier
    return hashes


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** num_bits`` buckets."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return (
        ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
        if len(ordered)
        else ordered
    )


def batch_ranges(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges of up to ``max_elements`` elements. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of ``texts`` of about `CHUNK_BYTES` each. The input must not contain nulls."""
    for start, end in batch_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), CHUNK_BYTES
    ):
        yield texts[start:end]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds one segment's bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
