"""Logistic regression on feature expressions, shared by the propensity and risk models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit

from fareledger.functions.labels import KNOWN_BANDS
from fareledger.operators.cleaning import deduplicate_customers, with_age_band
from fareledger.sources.scratch import materialize

ProbabilityModel = GeneralizedLinearRegressionModel


def get_accounts_before(customers: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per customer who signed up before ``cutoff``, with signup date and age band."""
    return with_age_band(
        deduplicate_customers(customers.filter(col("signup_date") < cutoff))
    )


def age_band_features() -> list[Column]:
    """One-hot encode the age band. All indicators are 0 for an unknown age or customer."""
    return [col("age_band").eqNullSafe(band) for band in KNOWN_BANDS]


def _to_feature_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))


def fit_probability(
    examples_df: DataFrame, features: Sequence[Column], label_col: str
) -> ProbabilityModel:
    """Fit a logistic regression on a boolean label, in a few passes over materialized data.

    One all-zero example is added per class, as in Laplace smoothing, so that fitting succeeds
    even when the training data is empty or contains only one class.
    """
    observed_df = examples_df.select(
        _to_feature_array(features), col(label_col).cast("double")
    )
    smoothing_df = examples_df.sparkSession.range(0, 2, 1, 1).select(
        array_repeat(lit(0.0), len(features)), col("id").cast("double")
    )
    train_df = materialize(
        observed_df.union(smoothing_df).toDF("features", "label"), "examples"
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3)
    return estimator.fit(train_df.withColumn("features", array_to_vector("features")))


def with_probability(
    df: DataFrame, model: ProbabilityModel, features: Sequence[Column]
) -> DataFrame:
    """Add the model's predicted ``probability`` to each row."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(_to_feature_array(features)))
    )
    return scored_df.drop("features").withColumnRenamed("prediction", "probability")
