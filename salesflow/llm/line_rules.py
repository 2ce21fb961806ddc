"""Quality filtering with count-based heuristics and a CRF that labels lines as content or boilerplate."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    to_list_array,
    flatten_bytes,
    parent_indices,
    positions_in_segment,
    segment_sums,
    flatten_lists,
)
from salesflow.llm.crf import ChainModel, fit_chain, viterbi
from salesflow.llm.frames import map_texts, sanitize_text
from salesflow.llm.training import SampleLimits, sample_examples
from salesflow.llm.words import CHAR_CLASS_BY_BYTE, CharClass, Words, in_repeated_window

CONTENT, BOILERPLATE = 0, 1
REPEAT_WINDOW = 3

# Keywords that indicate legal notices, consent banners and sign-up prompts.
NOTICE_WORDS = (
    "©",
    "copyright",
    "license",
    "licence",
    "licensed",
    "reserved",
    "disclaimer",
    "cookie",
    "cookies",
    "privacy",
    "javascript",
    "login",
    "newsletter",
    "subscribe",
    "unsubscribe",
)
NOTICE_MAX_WORDS = 20

FEATURES = (
    "bias",
    "notice",
    "duplicate",
    "few_words",
    "size",
    "word_length",
    "ends_sentence",
    "short",
    "capitalised",
    "shouted",
    "numeric",
    "symbolic",
    "linked",
    "wordless",
    "repeated",
    "echoed",
)

# Number of lines per shuffled span, and per training sequence built from those spans.
SPLICE_LINES, SEQUENCE_LINES = 4, 18

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityRules(NamedTuple):
    """Thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(4_000),
    l2: float = 1.0,
) -> ChainModel:
    """Fit the line CRF on a sample, capped by ``limits``, of documents whose ``quality`` in ``labels`` is 0 or 1.

    No line-level labels are needed. All lines of low-quality documents are treated as boilerplate, as are notices
    and duplicate lines in any document. Spans of lines from different documents are shuffled into sequences so
    that the CRF learns the transitions between labels. Without any labels, every line is classified as content.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    examples = sample_examples(
        documents,
        valid_labels,
        map_texts("text", _line_features, "array<double>"),
        limits,
    )
    values, offsets = flatten_lists(examples.features)
    features = values.reshape(-1, len(FEATURES))
    offsets = offsets // len(FEATURES)
    is_flagged = features[
        :, [FEATURES.index("notice"), FEATURES.index("duplicate")]
    ].any(axis=1)
    line_labels = np.where(
        is_flagged | (examples.labels[parent_indices(offsets)] == 0),
        BOILERPLATE,
        CONTENT,
    )
    span_ids = np.cumsum(positions_in_segment(offsets) % SPLICE_LINES == 0)
    order = np.argsort(
        np.random.default_rng(0).permutation(len(span_ids) + 1)[span_ids], kind="stable"
    )
    sequence_offsets = np.append(np.arange(0, len(order), SEQUENCE_LINES), len(order))
    return fit_chain(features[order], line_labels[order], sequence_offsets, 2, l2)


def apply_rules(
    documents: DataFrame, model: ChainModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on each document's ``text`` independently, without a shuffle.

    Returns one row per input row, with ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``line_is_content``: one flag per line, false for blank lines;
    - ``content``: the lines labelled as content;
    - ``content_share``: the fraction of ``word_chars`` in content lines;
    - ``kept``: whether the document passes all rules.

    For null or blank texts, the counts and ``content_share`` are 0. Other columns are ignored.
    """
    fields = ", ".join(f"{name}: long" for name in (*_COUNT_COLUMNS, "content_chars"))
    metrics = map_texts(
        "text",
        lambda texts: _compute_text_metrics(texts, model),
        f"struct<{fields}, flags: array<boolean>>",
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    content_share = F.col("content_chars") / F.greatest("word_chars", F.lit(1))
    content_lines = F.filter(
        F.split(sanitize_text("text"), "\n"), lambda _, i: F.col("flags")[i]
    )
    return (
        documents.select("doc_id", "text", metrics.alias("measures"))
        .select("doc_id", "text", "measures.*")
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & (content_share >= rules.min_content_share)).alias("kept"),
            content_share.alias("content_share"),
            F.col("flags").alias("line_is_content"),
            F.array_join(content_lines, "\n").alias("content"),
        )
    )


class _LineBatch:
    """A batch of texts split into lines. Blank lines are excluded from each text's CRF sequence."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        self.offsets = lines_by_text.offsets.to_numpy().astype(np.int64)
        self.words = Words(lines)
        self.worded = self.words.counts > 0
        self.chains = np.searchsorted(np.flatnonzero(self.worded), self.offsets)
        self.lengths = pc.utf8_length(self.words.vocabulary).to_numpy()
        self.chars = self.total(self.lengths)
        text_indices = parent_indices(self.offsets)
        self.duplicate = self.worded.copy()
        line_keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        self.duplicate[np.unique(line_keys, return_index=True)[1]] = False
        is_repeated = in_repeated_window(
            self.words.ids, text_indices[self.words.owners], REPEAT_WINDOW
        )
        self.repeated = segment_sums(is_repeated, self.words.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, indexed by vocabulary id, over the words of each line."""
        return segment_sums(vocab_values[self.words.ids], self.words.offsets)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row of `FEATURES` per non-blank line."""
        words = self.words
        counts = np.maximum(self.words.counts, 1)
        first_class, class_mask, last_class = words.spelling()
        is_notice = pc.is_in(words.bare_vocabulary(), pa.array(NOTICE_WORDS)).to_numpy(
            zero_copy_only=False
        )
        ends_sentence = np.zeros(len(counts), bool)
        ends_sentence[self.worded] = (
            last_class[words.ids[words.offsets[1:][self.worded] - 1]] == CharClass.STOP
        )
        columns = {
            "bias": np.ones(len(counts)),
            "notice": (self.total(is_notice) > 0) & (counts <= NOTICE_MAX_WORDS),
            "duplicate": self.duplicate,
            "few_words": counts <= 3,
            "size": np.log(np.minimum(counts, 100)) / 4,
            "word_length": np.minimum(self.chars / counts, 20) / 10,
            "ends_sentence": ends_sentence,
            "short": self.total((self.lengths <= 3) & (class_mask == CharClass.LOWER))
            / counts,
            "capitalised": self.total(first_class == CharClass.UPPER) / counts,
            "shouted": self.total(
                (class_mask & (CharClass.LOWER | CharClass.UPPER) == CharClass.UPPER)
                & (self.lengths > 1)
            )
            / counts,
            "numeric": self.total(class_mask & CharClass.DIGIT > 0) / counts,
            "symbolic": self.total(class_mask & CharClass.SYMBOL > 0) / counts,
            "linked": self.total(class_mask & CharClass.LINK > 0) / counts,
            "wordless": self.total(
                class_mask & (CharClass.LOWER | CharClass.UPPER | CharClass.OTHER) == 0
            )
            / counts,
            "repeated": self.repeated / counts,
            "echoed": segment_sums(
                (words.places > 0) & (np.roll(words.ids, 1) == words.ids), words.offsets
            )
            / counts,
        }
        return np.column_stack([columns[name] for name in FEATURES])[self.worded]


def _line_features(texts: pa.Array) -> pa.Array:
    lines = _LineBatch(texts)
    return to_list_array(lines.features().ravel(), lines.chains * len(FEATURES))


def _compute_text_metrics(texts: pa.Array, model: ChainModel) -> pa.Array:
    lines = _LineBatch(texts)
    is_content = lines.worded.copy()
    is_content[lines.worded] = viterbi(model, lines.features(), lines.chains) == CONTENT
    vocab_bytes, offsets = flatten_bytes(lines.words.vocabulary)
    line_metrics = {
        "n_words": lines.words.counts,
        "word_chars": lines.chars,
        "n_symbols": lines.total(
            segment_sums(CHAR_CLASS_BY_BYTE[vocab_bytes] == CharClass.SYMBOL, offsets)
        ),
        "n_dup_lines": lines.duplicate,
        "n_repeat_words": lines.repeated,
        "content_chars": lines.chars * is_content,
    }
    text_metrics = [
        segment_sums(values, lines.offsets) for values in line_metrics.values()
    ]
    return pa.StructArray.from_arrays(
        [*text_metrics, to_list_array(is_content, lines.offsets)],
        [*line_metrics, "flags"],
    )
