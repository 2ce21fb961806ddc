"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Each document's ids are packed into one binary value of little-endian unsigned 32-bit integers, so transferring
them between Python and the JVM is a plain copy.
"""

import os
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from salesflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    distinct,
    batch_ranges,
    top_bits,
)
from salesflow.llm.frames import map_texts
from salesflow.llm.words import hash_strings

ID_TYPE = np.dtype("<u4")

# Size limit of each worker's cache of segments and token ids, and the number of hash bits that index it.
MEMO_BYTES, MEMO_BITS = 48 << 20, 23

# Approximate bytes of uncached segments per tokenizer call.
TOKENIZER_INPUT_BYTES = 2048

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?#$%&*"))
# Bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Covers every type of segment boundary next to every type of adjacent character.
_PROBE_TEXT = "".join(
    map(
        "".join,
        product(["The", "é", "7", "'s", ".", "!?", " ", "\n", "\u2003"], repeat=3),
    )
)


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: the token ids of its ``text`` followed by ``end_id``.

    The tokenizer does not add special tokens, truncate or pad. A null or empty text encodes to just
    ``end_id``. A special token that appears literally in a text is encoded as its own id.
    """
    encode = build_text_encoder(documents.sparkSession, tokenizer_file, end_id)
    return documents.select("doc_id", map_texts("text", encode, "binary").alias("ids"))


def build_text_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts on executors. The tokenizer file is read on the driver and broadcast."""
    broadcast_state = spark.sparkContext.broadcast(
        {"file": Tokenizer.from_file(tokenizer_file).to_str()}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["file"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


class CachingEncoder:
    """Text encoder that caches token ids to avoid re-encoding repeated segments.

    Most tokenizers never merge across the start of a word or of its trailing punctuation, so texts are split
    at those boundaries. If splitting changes the encoding of a probe text, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # An added token terminates the preceding text, whose trailing whitespace is then encoded as a single run.
        self._starts_word = _IS_VISIBLE & ~np.isin(
            _BYTES, [token.encode()[0] for token in added_tokens]
        )
        probe = _PROBE_TEXT + "".join(
            f"{sep}{token}{sep}The"
            for token in added_tokens
            for sep in ("", "  ", "\n\n")
        )
        self.cuts_texts = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_texts = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        data, text_offsets = flatten_bytes(texts)
        bounds = (
            _find_segment_boundaries(data, text_offsets, self._starts_word)
            if self.cuts_texts
            else distinct(text_offsets)
        )
        segments = to_binary_array(data, bounds).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(bounds, text_offsets)] // ID_TYPE.itemsize,
        )

    def _forget(self) -> None:
        self._segments = self._ids = pa.array([b""])
        self._place_of = np.zeros(1 << MEMO_BITS, np.int32)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the ids of distinct segments, encoding cache misses. A hash collision only causes a miss."""
        if self._segments.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        slots = top_bits(hash_strings(segments), MEMO_BITS)
        cache_indices = self._place_of[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._segments.take(cache_indices), segments)
        ).to_numpy()
        uncached = segments.take(misses)
        new_ids = [
            self._ask(uncached[start:end])
            for start, end in batch_ranges(
                flatten_bytes(uncached)[1], TOKENIZER_INPUT_BYTES
            )
        ]
        cache_indices[misses] = self._place_of[slots[misses]] = len(
            self._segments
        ) + np.arange(len(misses))
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, uncached]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, segments: pa.Array) -> pa.Array:
        """Encode segments independently as pre-tokenized input, using ``word_ids`` to group the ids by segment."""
        strings = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(strings) + 1)),
        )


def _find_segment_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Find split offsets: at text ends, before a word's leading space or trailing punctuation, around its leading LF."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        starts_word[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True
    punct_candidates = 1 + np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A")))
    is_boundary[
        punct_candidates[
            _IS_PUNCTUATION[data[punct_candidates]]
            & _IS_LETTER[data[punct_candidates - 1]]
        ]
    ] = True
    return np.flatnonzero(is_boundary)
