"""Train the `salesflow.llm.maxent` language model on a corpus and score documents with it.

The vocabulary grows with the corpus, so exact word counts stay in a DataFrame. Only the frequent words, at most
`FREQUENT_WORDS` of them, are broadcast. The rest are looked up with a join, which therefore has no hot keys.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import to_list_array, segment_sums
from salesflow.llm.frames import (
    map_texts,
    sanitize_text,
    sum_over_partitions,
    text_chunks,
)
from salesflow.llm.maxent import (
    CONTEXT_BITS,
    ENDING_CELLS,
    ENDING_CHARS,
    FAN_OUT,
    ROWS,
    Events,
    Lexicon,
    Tokens,
    build_lexicon,
    cluster_suffixes,
    count_ending_contexts,
    compute_weight_updates,
    log10_slot_probabilities,
    inverse_learning_rate,
)
from salesflow.operators.joins import skew_join
from salesflow.storage import materialize

# A word is frequent if its relative frequency exceeds 1 / FREQUENT_WORDS and it is at most FREQUENT_BYTES long.
FREQUENT_WORDS, FREQUENT_BYTES = 1 << 22, 32

# Number of buffered word counts at which a task aggregates and flushes them.
COUNT_BUFFER = 1 << 20


class LanguageModel(NamedTuple):
    """A trained model: the ``word``/``count`` table, token and type counts, and size-bounded lexicon and weights."""

    vocabulary: DataFrame
    tokens: int
    types: int
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, n_rounds: int = 2, frequent_words: int = FREQUENT_WORDS
) -> LanguageModel:
    """Train a language model on all tokens in the ``text`` column.

    Rows are hashed into ``n_rounds`` shards, one per round. In each round, all tasks take gradient steps from the
    same weights, and their updates are merged per weight row, weighted by the evidence for each. The weights
    therefore depend slightly on the partitioning; the counts do not. With empty input, all classes are equally
    likely.
    """
    texts = documents.select("text")
    sc = documents.sparkSession.sparkContext
    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    suffix_bucket = (
        F.crc32(F.right("word", F.lit(ENDING_CHARS))) % ENDING_CELLS
    ).alias("cell")
    suffix_counts = (
        vocabulary.groupBy(suffix_bucket)
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("types"))
        .toArrow()
    )
    buckets, token_counts, type_counts = (
        column.to_numpy() for column in suffix_counts.columns
    )
    is_frequent = (F.col("count") > int(token_counts.sum()) // frequent_words) & (
        F.octet_length("word") <= FREQUENT_BYTES
    )
    frequent_vocab = (
        vocabulary.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    lexicon = build_lexicon(
        frequent_vocab["word"].combine_chunks().cast(pa.string()),
        frequent_vocab["count"].to_numpy(),
        cluster_suffixes(
            sum_over_partitions(
                texts,
                count_ending_contexts,
                (ENDING_CELLS, 1 << CONTEXT_BITS),
                np.int64,
            )
        ),
        np.bincount(buckets, token_counts + type_counts, ENDING_CELLS),
    )

    lexicon_bc = sc.broadcast(tuple(lexicon))
    weights = np.zeros((ROWS, FAN_OUT), np.float32)
    usage_counts = np.zeros(ROWS)
    # A task's update can be as large as the whole model, so each task trains on several partitions.
    n_tasks = max(sc.defaultParallelism, texts.rdd.getNumPartitions() // (4 * n_rounds))
    for shard_id in range(n_rounds):
        shard = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_rounds)) == shard_id
        ).coalesce(n_tasks)
        updates = _aggregate_weight_updates(
            shard, lexicon_bc, sc.broadcast((weights, usage_counts))
        )
        usage_counts = usage_counts + updates[:, -1]
        weights = weights + (
            updates[:, :-1] / inverse_learning_rate(usage_counts)[:, None]
        ).astype(np.float32)
    return LanguageModel(
        vocabulary, int(token_counts.sum()), int(type_counts.sum()), lexicon, weights
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``documents``, returning ``doc_id`` and:

    - ``n_tokens``: the number of words plus the end-of-text token;
    - ``n_known``: the number of those tokens seen in training;
    - ``score``: the model's log10 probability of the whole text;
    - ``base_score``: the log10 probability under a unigram baseline with add-one smoothing.

    A null or empty text has only the end-of-text token. Ids are passed through, so they may be null or
    duplicated. Other columns are ignored.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), model.weights)
    )
    partial_scores = map_texts(
        "text",
        lambda texts: _compute_partial_scores(
            texts, Lexicon(*model_bc.value[0]), model_bc.value[1]
        ),
        "n_tokens long, n_frequent long, context_score double, count_score double, rare_words array<string>",
    )
    scored = documents.select("doc_id", partial_scores.alias("parts")).select(
        "doc_id", "parts.*"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Sum the logarithms in fixed point (multiples of 2^-32) so that the result does not depend on row order.
    scaled_log_count = F.rint(F.log10(F.col("count") + 1) * 2.0**32).cast("long")
    rare_scores = (
        skew_join(
            scored.select("row", F.explode("rare_words").alias("word")),
            model.vocabulary,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            (F.sum(scaled_log_count) / 2.0**32).alias("rare_score"),
        )
    )
    count_score = F.col("count_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (
            count_score - F.col("n_tokens") * math.log10(model.tokens + model.types + 1)
        ).alias("base_score"),
        (count_score + F.col("context_score")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush() -> list[pa.RecordBatch]:
        counts = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer.clear()
        return (
            counts.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    for tokens in map(Tokens, text_chunks(batches)):
        buffer.append(
            pa.table({"word": tokens.vocabulary, "count": np.bincount(tokens.ids)})
        )
        if sum(map(len, buffer)) >= COUNT_BUFFER:
            yield from flush()
    if buffer:
        yield from flush()


def _aggregate_weight_updates(
    shard: DataFrame, lexicon_bc: Broadcast, state_bc: Broadcast
) -> np.ndarray:
    def compute_partition_updates(chunks: Iterator[pa.Array]) -> np.ndarray:
        return compute_weight_updates(
            chunks, Lexicon(*lexicon_bc.value), *state_bc.value
        )

    updates = sum_over_partitions(
        shard, compute_partition_updates, (ROWS, FAN_OUT + 1), np.float32
    )
    state_bc.unpersist()
    return updates


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray
) -> pa.Array:
    """Compute each text's score components, except for the smoothed counts of its rare words."""
    tokens = Tokens(texts)
    events = Events(tokens, lexicon)
    context_scores = log10_slot_probabilities(events, weights) - np.log10(
        lexicon.masses[events.classes, events.slots]
    )
    rare_indices = np.flatnonzero(events.counts[tokens.ids] == 0)
    rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
    columns = {
        "n_tokens": np.diff(tokens.offsets),
        "n_frequent": np.diff(tokens.offsets - rare_offsets),
        "context_score": segment_sums(context_scores, tokens.offsets),
        "count_score": segment_sums(
            np.log10(events.counts + 1.0)[tokens.ids], tokens.offsets
        ),
        "rare_words": to_list_array(
            tokens.vocabulary.take(tokens.ids[rare_indices]), rare_offsets
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
