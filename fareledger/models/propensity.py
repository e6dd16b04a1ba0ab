"""Predict each customer's propensity to book again in the next quarter.

The model is trained on the last quarter before the cutoff, with features as of the start of that
quarter and labels from bookings during it. Scoring then uses features as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, some, when

from fareledger.functions.tickets import APPROVED, has_status, all_not_null
from fareledger.models.probability import (
    ProbabilityModel,
    get_accounts_before,
    age_band_features,
    fit_probability,
    with_probability,
)
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY

HORIZON_DAYS = 92

_LOOKBACK_DAYS = (30, 90, 180, 365)


def _build_customer_snapshot(
    as_of_date: date, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate bookings before ``as_of_date`` per customer and label rebooking in the horizon."""
    days_ago = col("days_ago")
    days_since_booking = when(days_ago > 0, days_ago)
    return (
        sales.filter(has_status(APPROVED) & all_not_null(*BOOKING_KEY, "purchase_date"))
        .groupBy(*BOOKING_KEY)
        .agg(datediff(lit(as_of_date), F.min("purchase_date")).alias("days_ago"))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count(days_since_booking).alias("past_bookings"),
            F.min(days_since_booking).alias("recency"),
            F.max(days_since_booking).alias("tenure"),
            *(
                count_if(days_since_booking <= days).alias(f"last_{days}")
                for days in _LOOKBACK_DAYS
            ),
            some(days_ago.between(1 - HORIZON_DAYS, 0)).alias("booked_again"),
        )
        .filter(col("past_bookings") > 0)
        .join(get_accounts_before(customers, as_of_date), list(CUSTOMER_KEY), "left")
    )


def _feature_columns() -> list[Column]:
    numeric_cols = (
        "past_bookings",
        "recency",
        "tenure",
        *(f"last_{days}" for days in _LOOKBACK_DAYS),
    )
    # Expected number of bookings since the latest one, at the customer's historical booking rate.
    expected_bookings = (
        col("past_bookings") * col("recency") / (col("tenure") - col("recency") + 90)
    )
    return [*map(log1p, numeric_cols), log1p(expected_bookings), *age_band_features()]


def fit(sales: DataFrame, customers: DataFrame, cutoff: date) -> ProbabilityModel:
    """Train the propensity model on sales and signups dated before the cutoff."""
    history_df = sales.filter(col("purchase_date") < cutoff)
    examples_df = _build_customer_snapshot(
        cutoff - timedelta(days=HORIZON_DAYS), history_df, customers
    )
    return fit_probability(examples_df, _feature_columns(), "booked_again")


def score(
    model: ProbabilityModel, sales: DataFrame, customers: DataFrame, as_of_date: date
) -> DataFrame:
    """Score customers who booked before ``as_of_date``. ``booked_again`` is the outcome so far."""
    scored_df = with_probability(
        _build_customer_snapshot(as_of_date, sales, customers),
        model,
        _feature_columns(),
    )
    return scored_df.select(
        *CUSTOMER_KEY, "past_bookings", "booked_again", "probability"
    )
