"""Binary logistic regression on numeric features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients for reproducibility: their last digits depend on the order in which task results are summed.
COEFFICIENT_DIGITS = 5


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on boolean ``label_col`` and return the probability as an expression over ``features``.

    Features must not be null. If the training set is empty or contains only one class, the result is
    the Laplace-smoothed base rate.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    assembled = train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(assembled)
    terms = (
        feature.cast("double") * round(float(weight), COEFFICIENT_DIGITS)
        for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, COEFFICIENT_DIGITS))))
    )
