"""Impute missing customer age bands from travel destinations.

Naive Bayes is implemented as DataFrame aggregations, so the vocabulary size need not be bounded.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, get, lit, when, zip_with

from fareledger.functions.labels import KNOWN_BANDS, age_band
from fareledger.functions.tickets import all_not_null
from fareledger.models.evidence import (
    LOG_LIKELIHOOD_SCALE,
    scaled_log_likelihood,
    most_likely_class,
)
from fareledger.operators.cleaning import deduplicate_customers, fill_destination
from fareledger.operators.skew import find_hot_keys, salted_join
from fareledger.schema import CUSTOMER_KEY
from fareledger.sources.scratch import materialize

# Pseudo-count that smooths each destination's age distribution towards the overall distribution.
_PRIOR_VISITORS = 30


def _count_by_band(df: DataFrame, *keys: str) -> DataFrame:
    counts = (count_if(col("known_band") == band) for band in KNOWN_BANDS)
    return df.groupBy(*keys).agg(array(*counts).alias("per_band"))


def _compute_band_shares(df: DataFrame) -> list[float]:
    counts = [count + 1 for count in _count_by_band(df).first().per_band]
    return [count / sum(counts) for count in counts]


def impute_age_bands(
    sales: DataFrame, customers: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``known_band``, ``held_out`` and ``predicted_band`` for each customer in both tables.

    Customers for whom ``held_out`` is true are excluded from training, so their rows can be used
    to evaluate prediction accuracy.
    """
    accounts_df = (
        deduplicate_customers(customers)
        .withColumn("known_band", when(all_not_null("age"), age_band(col("age"))))
        .select(
            *CUSTOMER_KEY,
            "known_band",
            (all_not_null("age") & held_out).alias("held_out")
        )
    )
    customer_destinations_df = (
        fill_destination(sales).select(*CUSTOMER_KEY, "destination").distinct()
    )
    visits_df = materialize(
        customer_destinations_df.join(accounts_df, list(CUSTOMER_KEY)), "visits"
    )
    train_df = visits_df.filter(all_not_null("known_band") & ~col("held_out"))

    def compute_log_likelihood(visitor_count: Column, overall_share: Column) -> Column:
        return scaled_log_likelihood(visitor_count / overall_share + _PRIOR_VISITORS)

    log_likelihoods_df = _count_by_band(train_df, "destination").select(
        "destination",
        zip_with(
            "per_band", lit(_compute_band_shares(train_df)), compute_log_likelihood
        ).alias("evidence"),
    )
    band_shares = _compute_band_shares(train_df.select(*accounts_df.columns).distinct())
    log_priors = [
        math.floor(LOG_LIKELIHOOD_SCALE * math.log(share)) for share in band_shares
    ]
    predicted_band = get(
        lit(list(KNOWN_BANDS)), most_likely_class("evidence", log_priors)
    )
    return (
        salted_join(
            visits_df, log_likelihoods_df, find_hot_keys(visits_df, ["destination"])
        )
        .groupBy(*accounts_df.columns)
        .agg(predicted_band.alias("predicted_band"))
    )
