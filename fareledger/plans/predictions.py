"""Model backtests: train on data before a cutoff and evaluate on the data after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.models import ages, demand, propensity, recommendations, risk, segments
from fareledger.models.probability import ProbabilityModel
from fareledger.plans.customers import AS_OF
from fareledger.sources import tables
from fareledger.sources.scratch import new_scratch_path


def repurchase_propensity(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2024, 10, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save a model, then score each customer's probability of booking next quarter."""
    sales = tables.sales(spark, sf_dir)
    customers = tables.customers(spark, sf_dir)
    path = model_path or new_scratch_path(spark, "propensity-model")
    propensity.fit(sales, customers, cutoff).save(path)
    return propensity.score(ProbabilityModel.load(path), sales, customers, cutoff)


def cancellation_risk(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2024, 7, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save a model, then score each post-cutoff booking's cancellation probability."""
    sales = tables.sales(spark, sf_dir)
    customers = tables.customers(spark, sf_dir)
    path = model_path or new_scratch_path(spark, "risk-model")
    risk.fit(sales, customers, cutoff).save(path)
    return risk.score(risk.RiskModel.load(spark, path), sales, customers, cutoff)


def customer_segments(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group customers into five segments, ordered from lowest to highest purchase frequency."""
    return segments.segment_customers(tables.sales(spark, sf_dir), as_of)


def destination_recommendations(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend five new destinations per customer, based on what similar customers booked."""
    return recommendations.recommend_destinations(tables.sales(spark, sf_dir), cutoff)


def age_band_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each buyer's age band, holding out every fifth customer ID for validation."""
    sales = tables.sales(spark, sf_dir)
    customers = tables.customers(spark, sf_dir)
    return ages.impute_age_bands(sales, customers, held_out=col("customer_id") % 5 == 0)


def destination_demand_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 11, 4)
) -> DataFrame:
    """Return forecast and actual tickets per destination for eight weeks from a Monday cutoff."""
    return demand.forecast_demand(tables.sales(spark, sf_dir), cutoff)
