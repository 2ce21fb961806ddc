"""Rating prediction and topic modelling on feedback text."""

from datetime import date
from itertools import chain

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, Normalizer, StopWordsRemover
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.concurrency import ensure_min_partitions
from salesflow.functions.text import words
from salesflow.models.topics import fit_topics, assign_dominant_topics
from salesflow.operators.conform import empty_frame
from salesflow.operators.dedup import first_per_key
from salesflow.operators.rows import require_keys
from salesflow.plans.current import get_current_feedback
from salesflow.plans.feedback import HIGHEST_RATING, LOWEST_RATING, NO_FEEDBACK
from salesflow.storage import materialize

# Number of hash buckets for words. Feature hashing bounds the model size without truncating the vocabulary.
NUM_TERM_BUCKETS = 2**18
MIN_DOC_FREQUENCY = 3

# Number of LDA training passes over the corpus, regardless of its size.
TRAINING_PASSES = 20


def estimate_ratings(staged_feedback: DataFrame, cutoff: date) -> DataFrame:
    """Compute a ``predicted_rating`` from the text alone for feedback without a valid rating.

    The model is a ridge regression on L1-normalized term frequencies, trained on the ratings loaded before
    ``cutoff``. Rated rows loaded later are also scored, so that the prediction error can be measured.
    """
    df = require_keys(staged_feedback, ["order_id"]).withColumn(
        "terms", _hash_terms(words(F.col("feedback_text")))
    )
    is_rated = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    is_training = F.coalesce(is_rated & (F.col("part_dt") < cutoff), F.lit(False))
    predictions = _fit_and_predict(df.filter(is_training), df.filter(~is_training))
    clamped = F.least(
        F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return predictions.select(
        "order_id", "part_dt", "rating", F.round(clamped, 6).alias("predicted_rating")
    )


def feedback_themes(
    staged_feedback: DataFrame, themes: int = 6, words_per_theme: int = 8
) -> DataFrame:
    """Extract recurring themes from current feedback using latent Dirichlet allocation (LDA).

    Each document is assigned to its dominant theme. Returns one row per non-empty theme, with its
    ``top_words`` in descending order of weight, ``feedback_count`` and ``mean_rating``. Documents with no
    terms left after stop word and document frequency filtering are excluded.
    """
    with_text = get_current_feedback(staged_feedback).filter(
        F.col("feedback_text") != NO_FEEDBACK
    )
    tokenized = with_text.select(
        "rating", words(F.col("feedback_text")).alias("tokens")
    )
    filtered = (
        StopWordsRemover(inputCol="tokens", outputCol="words")
        .transform(tokenized)
        .drop("tokens")
    )
    docs = ensure_min_partitions(
        materialize(filtered.withColumn("terms", _hash_terms(F.col("words"))))
    )
    doc_count = docs.count()
    vectorizer_model = CountVectorizer(
        inputCol="terms",
        outputCol="features",
        vocabSize=NUM_TERM_BUCKETS,
        minDF=MIN_DOC_FREQUENCY,
        maxDF=max(MIN_DOC_FREQUENCY, doc_count / themes),
    ).fit(docs)
    vocabulary = vectorizer_model.vocabulary
    if not vocabulary:
        return empty_frame(
            docs.sparkSession,
            "theme int, top_words string, feedback_count bigint, mean_rating double",
        )
    vectorized = vectorizer_model.transform(docs)
    # With maxIter=0, MLlib returns its random initial weights, which depend only on the vocabulary size.
    initial_weights = (
        LDA(k=themes, seed=1, maxIter=0)
        .fit(vectorized.limit(1))
        .topicsMatrix()
        .toArray()
        .T
    )
    corpus = vectorized.select(
        "rating", F.inline(F.array(F.unwrap_udt("features")))
    ).filter(F.size("indices") > 0)
    corpus = corpus.select(
        "rating", "indices", F.col("values").alias("counts")
    ).persist()
    try:
        model = fit_topics(
            corpus,
            initial_weights[:, _frequency_ranks(corpus, vocabulary)],
            TRAINING_PASSES,
        )
        theme_stats = materialize(
            assign_dominant_topics(corpus, model)
            .groupBy(F.col("topic").alias("theme"))
            .agg(
                F.count("*").alias("feedback_count"),
                F.avg("rating").alias("mean_rating"),
            )
        )
    finally:
        corpus.unpersist()
    top_indices = (-model.weights).argsort(kind="stable")[:, :words_per_theme]
    top_words = _terms_to_words(
        [[vocabulary[index] for index in indices] for indices in top_indices], docs
    )
    summary = theme_stats.withColumn(
        "top_words", F.element_at(F.lit(top_words), F.col("theme"))
    )
    return summary.select("theme", "top_words", "feedback_count", "mean_rating")


def _hash_terms(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda word: F.pmod(F.xxhash64(word), F.lit(NUM_TERM_BUCKETS)).cast("string"),
    )


def _frequency_ranks(corpus: DataFrame, vocabulary: list[str]) -> list[int]:
    """Rank terms by descending frequency. The vocabulary's own order breaks ties nondeterministically."""
    counts = dict(
        corpus.select(F.inline(F.arrays_zip("indices", "counts")))
        .groupBy("indices")
        .sum("counts")
        .collect()
    )
    ranks = {
        index: rank
        for rank, index in enumerate(
            sorted(counts, key=lambda i: (-counts[i], vocabulary[i]))
        )
    }
    return [ranks[index] for index in range(len(vocabulary))]


def _terms_to_words(term_lists: list[list[str]], docs: DataFrame) -> list[str]:
    """Map each hashed term to its most frequent source word and return one comma-separated string per list."""
    pairs = docs.select(F.inline(F.arrays_zip("terms", "words"))).filter(
        F.col("terms").isin(*chain(*term_lists))
    )
    most_common = first_per_key(
        pairs.groupBy("terms", "words").count(),
        ["terms"],
        [F.desc("count"), F.asc("words")],
    )
    term_to_word = dict(most_common.drop("count").collect())
    return [", ".join(term_to_word[term] for term in terms) for terms in term_lists]


def _fit_and_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="counts",
        vocabSize=NUM_TERM_BUCKETS,
        minDF=MIN_DOC_FREQUENCY,
    )
    vectorizer_model = vectorizer.fit(train_df)
    if not vectorizer_model.vocabulary:
        mean_rating = train_df.agg(
            F.coalesce(F.avg("rating"), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2))
        )
        return scoring_df.withColumn("prediction", mean_rating.scalar())
    normalizer = Normalizer(inputCol="counts", outputCol="features", p=1.0)
    model = LinearRegression(labelCol="rating", regParam=0.05).fit(
        normalizer.transform(vectorizer_model.transform(train_df))
    )
    return model.transform(normalizer.transform(vectorizer_model.transform(scoring_df)))
