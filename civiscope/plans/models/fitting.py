"""Fit linear models with MLlib and apply them as plain column expressions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from civiscope.functions.columns import ColumnOrName, as_column, row_count
from civiscope.storage.workspace import materialize

DEFAULT_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)

# A small L2 penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4
_MAX_ITERATIONS = 25
# Distributed floating-point sums vary slightly between runs, so round weights for reproducibility.
_SIGNIFICANT_DIGITS = 6


def _to_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def _build_training_set(
    df: DataFrame, features: Sequence[ColumnOrName], label: str
) -> DataFrame:
    vector = array_to_vector(array(*map(_to_double, features)))
    return materialize(
        df.select(vector.alias("features"), _to_double(label).alias("label"))
    )


def _round_weight(weight: float) -> float:
    return float(f"{weight:.{_SIGNIFICANT_DIGITS}g}")


def _weighted_sum(
    model: LinearRegressionModel | LogisticRegressionModel,
    features: Sequence[ColumnOrName],
) -> Column:
    weights = map(_round_weight, model.coefficients)
    terms = (_to_double(feature) * weight for feature, weight in zip(features, weights))
    return sum(terms, lit(_round_weight(model.intercept)))


def fit_linear(
    df: DataFrame, features: Sequence[ColumnOrName], label: str, fallback: Column
) -> Column:
    """Fit a linear regression and return its prediction, or ``fallback`` if ``df`` is empty."""
    examples = _build_training_set(df, features, label)
    if examples.isEmpty():
        return fallback
    return _weighted_sum(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples),
        features,
    )


def fit_logistic(df: DataFrame, features: Sequence[ColumnOrName], label: str) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    Falls back to the Laplace-smoothed positive rate if fewer than two classes are present.
    """
    examples = _build_training_set(df, features, label)
    positives, total = examples.agg(count_if(col("label") == 1), row_count()).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS).fit(
        examples
    )
    return 1 / (1 + exp(-_weighted_sum(model, features)))
