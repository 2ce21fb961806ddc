"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Within a source, each document spans an interval of the running total of expected copies. The intervals are shifted
by one random offset, and a document is sampled once per integer in its interval, so its copy count is its
expectation rounded up or down. Documents are ordered by size, so a source's sampled word count differs from its
target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.frames import map_texts
from salesflow.llm.words import split_words
from salesflow.operators.joins import skew_join
from salesflow.operators.ranking import rank_rows, running_total
from salesflow.storage import materialize

# Fixed-point scale for expected copy counts, so that results do not depend on summation order.
UNIT = 10**12


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = rank_rows(sources, [], [F.asc_nulls_last("source")], "rank")
    return ranked.select(
        "source",
        F.lit(list(map(float, pattern)))[(F.col("rank") - 1) % len(pattern)].alias(
            "weight"
        ),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A budget of ``total_share`` of all words is split by the ``weight`` of each ``source`` in ``weights``. Each target
    is capped at ``max_epochs`` times its source's size; the excess is redistributed to the other sources by weight.

    The result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    ``copies``, ``taken`` (words sampled), and ``row_key`` (a hash of id, source and text). It depends on the rows and
    ``seed``, not on row order. A null text has size 0, null is treated as a regular source, and a source without
    words or a positive weight gets no copies. Duplicate rows are sampled separately; other columns are ignored.
    """
    word_count = map_texts(
        "text", lambda texts: split_words(texts).value_lengths().fill_null(0), "int"
    ).cast("long")
    doc_sizes = materialize(
        documents.select(
            "doc_id", "source", _source_key(), _row_key(), word_count.alias("size")
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    with_rates = skew_join(
        doc_sizes,
        targets.withColumn("step", (rate * UNIT).cast("decimal(18, 0)")),
        ["source_key"],
    )
    cumulative = running_total(
        with_rates, ["source_key"], [F.desc("size"), F.asc("row_key")], F.col("step")
    )
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(UNIT))
    return (
        cumulative.withColumn("reached", F.col("running_total") + offset)
        .withColumn(
            "copies", F.expr(f"reached DIV {UNIT} - (reached - step) DIV {UNIT}")
        )
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
            "row_key",
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from `plan_mix`, leaving its columns unchanged.

    Rows with the same id, source and text are deduplicated, and one of them is replicated by their total count.
    """
    copy_counts = (
        plan.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    deduped = documents.select(_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    # Explode in batches to keep array sizes bounded for rows with many copies.
    batches = deduped.join(copy_counts, "row_key").select(
        "row", F.expr("explode(sequence(copies, 1, -1024)) AS left")
    )
    return batches.select(
        "row", F.expr("explode(sequence(1, least(left, 1024)))")
    ).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key from the source."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _row_key() -> Column:
    """Build a 128-bit hash key from id, source and text."""
    key_cols = F.col("doc_id"), _source_key(), F.isnull("text"), F.col("text")
    return F.struct(
        *(F.xxhash64(F.lit(half), *key_cols).alias(half) for half in ("high", "low"))
    ).alias("row_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute word targets by water-filling: raise the words per unit of weight until no more sources are capped."""
    source_weights = (
        weights.dropna(subset="weight")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("given"))
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
    )
    weight = F.greatest("given", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped
