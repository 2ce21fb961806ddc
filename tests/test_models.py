"""Model tests: holdout accuracy, data leakage, and valid output on edge-case and empty tables."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.models import queries
from salesflow.models.categories import suggest_categories
from salesflow.models.customers import repeat_propensity
from salesflow.models.feedback import estimate_ratings, feedback_themes
from salesflow.models.orders import cancellation_risk, demand_forecast
from salesflow.models.recommendations import recommend_products
from salesflow.models.topics import TopicModel, assign_dominant_topics
from salesflow.plans.sql import CURRENT_LINES, CURRENT_ORDERS, CURRENT_PRODUCTS
from salesflow.reports.sql import CATEGORIZED_LINES, CUSTOMER_TOTALS
from salesflow.session import settings
from salesflow.sources.extract import read_table
from tests.support import assert_matches_sql, make_df, collect_rows, run_sql

CUTOFF = queries.DEFAULT_CUTOFF
PURCHASES = f"SELECT DISTINCT customer_id, product_id, order_date < '{CUTOFF}' AS is_past FROM ({CURRENT_LINES})"
DEMAND = f"""
SELECT category, order_date::DATE AS day, count(DISTINCT order_id) AS n FROM ({CATEGORIZED_LINES}) GROUP BY ALL"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(left_df, right_df, keys, score_col):
    left_pdf, right_pdf = (
        df.toPandas().sort_values(keys, ignore_index=True) for df in (left_df, right_df)
    )
    pd.testing.assert_frame_equal(
        left_pdf[[*keys, score_col]], right_pdf[[*keys, score_col]], atol=1e-5
    )


def rating_error_ratio(spark, folder):
    holdout = queries.predict_missing_ratings(spark, folder).toPandas().dropna()
    mean = run_sql(
        f"SELECT avg(rating) FROM stg_feedback WHERE part_dt < '{CUTOFF}'", folder
    )[0][0].as_py()
    return np.sqrt(
        ((holdout.rating - holdout.predicted_rating) ** 2).sum()
        / ((holdout.rating - mean) ** 2).sum()
    )


def category_accuracy(spark, folder):
    holdout = (
        queries.predict_missing_categories(spark, folder)
        .toPandas()
        .dropna(subset="category")
    )
    return (holdout.category == holdout.predicted_category).mean()


def cancellation_auc(spark, folder):
    scored = queries.order_cancellation_risk(spark, folder).toPandas()
    return area_under_curve(scored.risk, scored.cancelled)


def propensity_auc(spark, folder):
    scored = queries.repeat_purchase_propensity(spark, folder).toPandas()
    return area_under_curve(scored.propensity, scored.ordered_again)


def forecast_error_ratio(spark, folder):
    mean_sql = f"""SELECT category, sum(n) / 91 AS mean FROM ({DEMAND})
        WHERE DATE '2024-12-18' - day BETWEEN 1 AND 91 GROUP BY category"""
    pdf = (
        queries.category_demand_forecast(spark, folder)
        .toPandas()
        .merge(run_sql(mean_sql, folder).to_pandas())
    )
    return (pdf.actual_orders - pdf.forecast_orders).abs().sum() / (
        pdf.actual_orders - pdf["mean"]
    ).abs().sum()


def recommendation_lift(spark, folder):
    purchases = run_sql(PURCHASES, folder).to_pandas()
    train = purchases[purchases.is_past]
    holdout = purchases[~purchases.is_past]
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    popular = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (customer, product)
        for customer, purchased in train.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
    }
    recommendations = set(
        collect_rows(
            queries.product_recommendations(spark, folder), "customer_id", "product_id"
        )
    )
    return len(recommendations & holdout_pairs) / len(baseline & holdout_pairs)


def segment_quality(spark, folder):
    """Return the segment IDs, fraction of customers nearest their assigned centroid, and unexplained variance ratio."""
    customers = queries.customer_segments(spark, folder).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    errors = sq_dists[np.arange(len(points)), customers.segment]
    return (
        list(centroids.index),
        (errors == sq_dists.min(axis=1)).mean(),
        errors.sum() / (points.to_numpy() ** 2).sum(),
    )


class TestAccuracy:
    def test_rating_predictions_beat_mean_baseline(self, spark, shop_extract):
        assert rating_error_ratio(spark, shop_extract) <= 0.85

    def test_category_accuracy_meets_threshold(self, spark, shop_extract):
        assert category_accuracy(spark, shop_extract) >= 0.65

    def test_cancellation_auc_meets_threshold(self, spark, shop_extract):
        assert cancellation_auc(spark, shop_extract) >= 0.6

    def test_propensity_auc_meets_threshold(self, spark, shop_extract):
        assert propensity_auc(spark, shop_extract) >= 0.75

    def test_forecast_beats_mean_baseline(self, spark, shop_extract):
        assert forecast_error_ratio(spark, shop_extract) <= 0.9

    def test_recommendations_beat_popularity_baseline(self, spark, shop_extract):
        assert recommendation_lift(spark, shop_extract) >= 1.2

    def test_segments_form_compact_clusters(self, spark, shop_extract):
        segment_ids, nearest_centroid_fraction, unexplained_variance_ratio = (
            segment_quality(spark, shop_extract)
        )
        assert segment_ids == [0, 1, 2, 3, 4]
        assert nearest_centroid_fraction >= 0.95
        assert unexplained_variance_ratio <= 0.3


class TestScoringCoverage:
    def test_ratings(self, spark, extract):
        result = queries.predict_missing_ratings(spark, extract).where(
            "predicted_rating BETWEEN 1 AND 5"
        )
        expected_sql = f"""SELECT order_id, part_dt, rating FROM stg_feedback
            WHERE order_id IS NOT NULL AND (rating BETWEEN 1 AND 5 AND part_dt < '{CUTOFF}') IS NOT TRUE"""
        assert_matches_sql(result.drop("predicted_rating"), expected_sql, extract)

    def test_categories(self, spark, extract):
        result = queries.predict_missing_categories(spark, extract).where(
            "predicted_category IS NOT NULL"
        )
        expected_sql = f"""SELECT product_id, name, nullif(lower(trim(p.category)), '') AS category
            FROM ({CURRENT_PRODUCTS}) p
            WHERE name IS NOT NULL AND (product_id % 5 = 0 OR coalesce(trim(p.category), '') = '')"""
        assert_matches_sql(result.drop("predicted_category"), expected_sql, extract)

    def test_cancellations(self, spark, extract):
        result = queries.order_cancellation_risk(spark, extract).where(
            "risk BETWEEN 0 AND 1"
        )
        expected_sql = f"""SELECT order_id, status IS NOT DISTINCT FROM 'CANCELLED' AS cancelled
            FROM ({CURRENT_ORDERS}) WHERE order_date >= '{CUTOFF}'"""
        assert_matches_sql(result.drop("risk"), expected_sql, extract)

    def test_propensity(self, spark, extract):
        result = queries.repeat_purchase_propensity(spark, extract).where(
            "propensity BETWEEN 0 AND 1"
        )
        expected_sql = f"""SELECT customer_id, count(*) FILTER (order_date < '{CUTOFF}') AS past_orders,
                bool_or(date_trunc('month', order_date) = '{CUTOFF}') AS ordered_again
            FROM ({CURRENT_ORDERS}) GROUP BY customer_id HAVING past_orders > 0"""
        assert_matches_sql(result.drop("propensity"), expected_sql, extract)

    def test_forecast(self, spark, extract):
        result = queries.category_demand_forecast(spark, extract).where(
            "forecast_orders BETWEEN 0 AND 1e9"
        )
        expected_sql = f"""WITH demand AS ({DEMAND})
            SELECT category, day AS forecast_day, coalesce(n, 0) AS actual_orders
            FROM (
                SELECT category, DATE '2024-12-18' + unnest(range(14))::INT AS day
                FROM (SELECT DISTINCT category FROM demand WHERE day < '2024-12-18'))
            LEFT JOIN demand USING (category, day)"""
        assert_matches_sql(result.drop("forecast_orders"), expected_sql, extract)

    def test_segments(self, spark, extract):
        result = queries.customer_segments(spark, extract).where(
            "segment BETWEEN 0 AND 4"
        )
        expected_sql = f"""SELECT customer_id, (max(last_order_day) OVER () - last_order_day)::INT AS recency_days,
            order_count, revenue FROM ({CUSTOMER_TOTALS})"""
        assert_matches_sql(result.drop("segment"), expected_sql, extract)

    def test_recommendations(self, spark, extract):
        train = run_sql(
            f"SELECT * FROM ({PURCHASES}) WHERE is_past", extract
        ).to_pandas()
        recs = queries.product_recommendations(spark, extract).toPandas()
        catalogue = set(train.product_id)
        purchased = train.groupby("customer_id").product_id.agg(set)
        assert set(recs.customer_id) == {
            customer
            for customer, products in purchased.items()
            if products != catalogue
        }
        for customer, customer_recs in recs.groupby("customer_id"):
            candidates = catalogue - purchased[customer]
            assert sorted(customer_recs.pick_no) == list(
                range(1, min(10, len(candidates)) + 1)
            )
            assert (
                customer_recs.product_id.is_unique
                and set(customer_recs.product_id) <= candidates
            )

    def test_themes(self, spark, extract):
        themes = queries.feedback_themes(spark, extract).toPandas()
        assert list(themes) == ["theme", "top_words", "feedback_count", "mean_rating"]
        assert (
            themes.theme.is_unique and themes.mean_rating.dropna().between(1, 5).all()
        )
        assert (
            themes.feedback_count.sum()
            <= read_table(spark, extract, "stg_feedback").count()
        )


class TestNoDataLeakage:
    def test_rating_predictions_ignore_holdout_labels_and_text_case(
        self, spark, shop_extract
    ):
        staged = read_table(spark, shop_extract, "stg_feedback")
        is_holdout = F.col("part_dt") >= CUTOFF
        altered = staged.withColumns(
            {
                "rating": F.when(is_holdout, 6 - F.col("rating")).otherwise(
                    F.col("rating")
                ),
                "feedback_text": F.translate("feedback_text", "aeiou", "AEIOU"),
            }
        )
        predictions = [estimate_ratings(df, CUTOFF) for df in (staged, altered)]
        assert_same_scores(*predictions, ["order_id", "part_dt"], "predicted_rating")

    def test_category_predictions_ignore_holdout_labels(self, spark, shop_extract):
        staged = read_table(spark, shop_extract, "stg_product")
        is_holdout = (F.col("product_id") % 5 == 0) & (F.trim("category") != "")
        altered = staged.withColumn(
            "category", F.when(is_holdout, "other").otherwise(F.col("category"))
        )
        predictions = [suggest_categories(df) for df in (staged, altered)]
        assert_same_scores(*predictions, ["product_id"], "predicted_category")

    def test_cancellation_risk_ignores_holdout_statuses(self, spark, shop_extract):
        staged = read_table(spark, shop_extract, "stg_orders")
        is_holdout = F.col("order_date").cast("date") >= CUTOFF
        altered = staged.withColumn(
            "status", F.when(is_holdout, "CANCELLED").otherwise(F.col("status"))
        )
        assert_same_scores(
            cancellation_risk(staged, CUTOFF),
            cancellation_risk(altered, CUTOFF),
            ["order_id"],
            "risk",
        )

    def test_propensity_ignores_holdout_orders(self, spark, shop_extract):
        staged = read_table(spark, shop_extract, "stg_orders")
        train = staged.join(
            staged.where(F.col("order_date").cast("date") >= CUTOFF),
            "order_id",
            "left_anti",
        )
        with_holdout = repeat_propensity(staged, CUTOFF)
        without_holdout = repeat_propensity(train, CUTOFF)
        assert_same_scores(with_holdout, without_holdout, ["customer_id"], "propensity")


def make_order_line(order_id, customer_id, product_id, day):
    return (
        order_id,
        customer_id,
        f"{day} 12:00:00",
        "1.00",
        "PAID",
        product_id,
        1,
        "1.00",
        str(day),
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    start = date(2024, 12, 18)
    days = [start - timedelta(days_ago) for days_ago in range(1, 43)]
    counts = {
        day: 60 if day == days[3] else 6 if day.weekday() >= 5 else 2 for day in days
    }
    order_days = [day for day, count in counts.items() for _ in range(count)]
    staged = make_df(
        spark,
        schemas.ORDER_HISTORY,
        [make_order_line(n, 1, 1, day) for n, day in enumerate(order_days)],
    )
    forecast = demand_forecast(
        staged, make_df(spark, schemas.PRODUCT_HISTORY, []), start
    ).collect()
    assert len(forecast) == 14
    for row in forecast:
        assert row.forecast_orders == pytest.approx(
            6 if row.forecast_day.weekday() >= 5 else 2
        )


def test_recommendations_use_similar_customers_and_cover_full_catalogue(spark):
    cohort_purchases = [
        (cid, 10 * (cid % 2) + n)
        for cid in range(16)
        for n in range(4)
        if n != cid // 2 % 4
    ]
    heavy_buyer_purchases = [
        (99, product) for product in [*range(4), *range(10, 14), *range(100, 130)]
    ]
    purchases = [*cohort_purchases, *heavy_buyer_purchases, (98, 500)]
    lines = [
        make_order_line(n, *pair, "2024-11-01") for n, pair in enumerate(purchases)
    ]
    recs = collect_rows(
        recommend_products(make_df(spark, schemas.ORDER_HISTORY, lines), CUTOFF)
    )
    assert [rec for rec in recs if rec[0] < 16 and rec[1] == 1] == [
        (cid, 1, 10 * (cid % 2) + cid // 2 % 4) for cid in range(16)
    ]
    assert [rec for rec in recs if rec[0] == 99] == [(99, 1, 500)]


def test_themes_separate_two_vocabularies(spark):
    vocabularies = {
        1.0: "courier parcel late delivery van doorstep",
        5.0: "fabric colour fit seams soft stitching",
    }
    rng = np.random.default_rng(0)
    rated_texts = [
        (" ".join(rng.choice(words.split(), 4)), rating)
        for rating, words in vocabularies.items()
        for _ in range(200)
    ]
    rows = [
        (n, n, *feedback, None, "feedback_2024_11_01.csv", "2024-11-01")
        for n, feedback in enumerate(rated_texts)
    ]
    themes = feedback_themes(
        make_df(spark, schemas.STAGED_FEEDBACK, rows), themes=2, words_per_theme=6
    ).collect()
    assert {
        row.mean_rating: (row.feedback_count, set(row.top_words.split(", ")))
        for row in themes
    } == {rating: (200, set(words.split())) for rating, words in vocabularies.items()}


def test_themes_include_rare_word_texts_with_large_vocabulary(spark):
    words = [
        str(100_000 + n).translate(str.maketrans("0123456789", "bcdfghjklm"))
        for n in range(71_000)
    ]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, 70_000, 100)
    ] * 4 + words[70_000:] * 3
    rows = [
        (n, n, text, 3.0, None, "feedback_2024_11_01.csv", "2024-11-01")
        for n, text in enumerate(texts)
    ]
    themes = feedback_themes(make_df(spark, schemas.STAGED_FEEDBACK, rows), themes=2)
    assert sum(row.feedback_count for row in themes.collect()) == len(texts)


def make_overlapping_texts(count):
    """Generate synthetic tokenized texts from three overlapping vocabularies."""
    rng = np.random.default_rng(0)
    return [
        [
            "x" * (2 + 10 * (n % 3) + word_id)
            for word_id in rng.integers(16, size=1 + n % 7)
        ]
        for n in range(count)
    ]


def test_themes_are_independent_of_batch_size_and_row_order(spark):
    def collect_themes(texts):
        rows = [
            (n, n, " ".join(text), 3.0, None, "made_up.csv", "2024-11-01")
            for n, text in enumerate(texts)
        ]
        return collect_rows(
            feedback_themes(make_df(spark, schemas.STAGED_FEEDBACK, rows), themes=3)
        )

    texts = make_overlapping_texts(600)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        small_batch_themes = collect_themes(texts[::-1])
    assert collect_themes(texts) == small_batch_themes and sum(
        row[2] for row in small_batch_themes
    ) == len(texts)


def test_batch_topic_inference_matches_mllib(spark):
    texts = make_df(
        spark, "n int, words array<string>", enumerate(make_overlapping_texts(600))
    )
    corpus = (
        CountVectorizer(inputCol="words", outputCol="features")
        .fit(texts)
        .transform(texts)
    )
    model = LDA(k=3, seed=1, maxIter=8, subsamplingRate=1.0).fit(corpus)
    vector = F.unwrap_udt("features")
    scored = model.transform(corpus).select(
        vector["indices"], vector["values"], vector_to_array("topicDistribution")
    )
    topic_model = TopicModel(
        model.topicsMatrix().toArray().T, model.estimatedDocConcentration().toArray()
    )
    rows = assign_dominant_topics(
        scored.toDF("indices", "counts", "shares"), topic_model
    ).collect()
    # MLlib initializes inference randomly for each text, so a few borderline texts may get a different topic.
    assert (
        len(rows) == 600
        and np.mean([row.topic == np.argmax(row.shares) + 1 for row in rows]) > 0.95
    )
