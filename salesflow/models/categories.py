"""Predict product categories from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import fold_label, words
from salesflow.operators.dedup import first_per_key
from salesflow.operators.joins import skew_join
from salesflow.operators.rows import require_keys
from salesflow.plans.current import get_current_products
from salesflow.storage import materialize

# Cap the reliability of any single word, because some products are mislabelled.
MAX_RELIABILITY = 0.95


def suggest_categories(staged_products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Return a ``predicted_category`` for each product that has a name but no category.

    Products whose id is a multiple of ``holdout_every`` are held out from training and also scored. They keep
    their true ``category`` so that accuracy can be measured.
    """
    named = require_keys(get_current_products(staged_products), ["name"])
    products = materialize(
        named.select(
            "product_id", "name", fold_label(F.col("category")).alias("category")
        )
    )
    is_training = F.isnotnull("category") & (F.col("product_id") % holdout_every != 0)
    return _naive_bayes(products.filter(is_training), products.filter(~is_training))


def _naive_bayes(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Classify with join-based naive Bayes, so neither the vocabulary nor the categories must fit on one machine.

    A word contributes nothing to categories it never occurred in, so each name is scored only against the
    categories of its own words. Names with no informative word fall back to the most frequent category.
    """
    n_examples = examples.agg(F.count("*")).scalar()
    priors = (
        examples.groupBy("category")
        .count()
        .select("category", (F.col("count") / n_examples).alias("prior"))
    )
    fallback_category = priors.agg(
        F.max_by("category", F.struct("prior", "category"))
    ).scalar()
    scores = (
        skew_join(
            products.select("product_id", _explode_name_words()),
            _word_log_likelihoods(examples, priors),
            ["word"],
        )
        .groupBy("product_id", F.col("category").alias("best"))
        .agg((F.log(F.max("prior")) + F.sum("evidence")).alias("score"))
    )
    top_scores = first_per_key(scores, ["product_id"], [F.desc("score"), F.asc("best")])
    predicted = F.coalesce("best", fallback_category).alias("predicted_category")
    return products.join(top_scores, "product_id", "left").select(
        *products.columns, predicted
    )


def _word_log_likelihoods(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood contribution to the categories it occurs in.

    Most words in a name, such as brands and colours, are uninformative. A word's reliability measures how much
    more often than chance two products with that word share a category. ``evidence`` is a decimal so that sums
    are independent of aggregation order and identical names get identical predictions.
    """
    count = F.col("count")
    n_products = F.col("products")
    counts = (
        examples.select("category", _explode_name_words())
        .groupBy("word", "category")
        .count()
    )
    chance_agreement = priors.agg(F.sum(F.col("prior") ** 2)).scalar()
    agreement = (F.col("agreeing_pairs") / n_products + 0.5) / n_products
    reliability = F.least(
        F.try_divide(agreement - chance_agreement, 1 - chance_agreement),
        F.lit(MAX_RELIABILITY),
    )
    informative_words = (
        counts.groupBy("word")
        .agg(
            F.sum(count).alias("products"),
            F.sum(count.cast("double") * (count - 1)).alias("agreeing_pairs"),
        )
        .select("word", n_products, (reliability / (1 - reliability)).alias("odds"))
        .filter(F.col("odds") > 0)
    )
    evidence = F.log1p(F.col("odds") * count / n_products / F.col("prior")).cast(
        "decimal(8,6)"
    )
    word_stats = skew_join(
        skew_join(counts, informative_words, ["word"]), priors, ["category"]
    )
    return word_stats.select("word", "category", "prior", evidence.alias("evidence"))


def _explode_name_words() -> Column:
    return F.explode(F.array_distinct(words(F.col("name")))).alias("word")
