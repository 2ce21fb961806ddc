"""Word-level operations on batches of texts. Words are delimited by ASCII whitespace."""

import string
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesflow.llm.arrays import (
    flatten_bytes,
    combine_hashes,
    parent_indices,
    positions_in_segment,
)


class CharClass(IntEnum):
    """Character classes as bit flags."""

    LOWER = 1
    UPPER = 2
    DIGIT = 4
    STOP = 8
    PAUSE = 16
    SYMBOL = 32
    LINK = 64
    OTHER = 128


# The characters in each class. Anything else, including non-ASCII characters, is classified as OTHER.
CHARS_BY_CLASS = {
    CharClass.LOWER: string.ascii_lowercase,
    CharClass.UPPER: string.ascii_uppercase,
    CharClass.DIGIT: string.digits,
    CharClass.STOP: ".!?",
    CharClass.PAUSE: ",;:'\"()-",
    CharClass.SYMBOL: "#*$%&|<>",
    CharClass.LINK: "/@=_",
}

CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in CHARS_BY_CLASS.items()
                if chr(byte) in chars
            ),
            CharClass.OTHER,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text into a list of words, or null if it has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words:
    """Texts dictionary-encoded as ``ids`` into a ``vocabulary``, so string operations run once per distinct word."""

    def __init__(self, texts: pa.Array):
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy().astype(np.intp)
        self.offsets: np.ndarray = word_lists.offsets.to_numpy().astype(np.int64)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.offsets)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each word within its text."""
        return positions_in_segment(self.offsets)

    def bare_vocabulary(self) -> pa.Array:
        """Return the vocabulary lowercased and stripped of leading and trailing punctuation."""
        return pc.utf8_lower(
            pc.utf8_trim(self.vocabulary, string.punctuation + "¡¿«»‘’“”„…")
        )

    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vocabulary entry's `CharClass` flags for its first character, all characters and last one."""
        data, offsets = flatten_bytes(self.vocabulary)
        classes = CHAR_CLASS_BY_BYTE[data]
        return (
            classes[offsets[:-1]],
            np.bitwise_or.reduceat(classes, offsets[:-1]),
            classes[offsets[1:] - 1],
        )


def in_repeated_window(
    ids: np.ndarray, text_indices: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words covered by a ``width``-word n-gram that repeats within the same text."""
    covered = np.zeros(len(ids), bool)
    n_windows = max(len(ids) - width + 1, 0)
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[width - 1 :])
    word_hashes = combine_hashes(ids, 1)
    window_hashes = combine_hashes(
        text_indices[:n_windows],
        *(word_hashes[shift : shift + n_windows] for shift in range(width))
    )[starts]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate((duplicates, duplicates + 1))]]
    for shift in range(width):
        covered[repeated_starts + shift] = True
    return covered
