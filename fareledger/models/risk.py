"""Cancellation risk for new bookings, predicted from features available at booking time.

The features are the destination's cancellation rate, the customer's cancellation history up to the
previous day, the number of tickets and the customer's age band.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    some,
    stack,
    struct,
    when,
)

from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    has_status,
    all_not_null,
    sum_or_zero,
)
from fareledger.models.probability import (
    ProbabilityModel,
    get_accounts_before,
    age_band_features,
    fit_probability,
    with_probability,
)
from fareledger.operators.bookings import status_counts
from fareledger.operators.cleaning import fill_destination
from fareledger.operators.skew import find_hot_keys, salted_join
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY
from fareledger.sources.scratch import materialize

# Pseudo-counts that smooth each cancellation rate towards the global rate.
_DESTINATION_PRIOR_BOOKINGS = 30
_CUSTOMER_PRIOR_BOOKINGS = 10


@dataclass(frozen=True)
class RiskModel:
    """A fitted regression with its training booking and cancellation counts per destination."""

    regression: ProbabilityModel
    destinations: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a path that does not already contain one."""
        self.regression.save(f"{path}/regression")
        self.destinations.write.parquet(f"{path}/destinations")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        regression = ProbabilityModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/destinations"))


def _build_labeled_bookings(sales: DataFrame) -> DataFrame:
    """Return each booking as of its first approval date, labelled with any first cancellation."""
    day = col("purchase_date")
    first_ticket = F.min(when(has_status(APPROVED), struct("sale_id", "destination")))
    snapshot = struct(
        day.alias("booking_date"),
        col("approved").alias("tickets"),
        "first_ticket.destination",
    )
    has_cancellation = col("canceled") > 0
    bookings = (
        fill_destination(sales)
        .filter(all_not_null(*BOOKING_KEY) & has_status(APPROVED, CANCELED))
        .groupBy(*BOOKING_KEY, day)
        .agg(first_ticket.alias("first_ticket"), *status_counts())
        .groupBy(*BOOKING_KEY)
        .agg(
            F.min(when(day.isNotNull() & (col("approved") > 0), snapshot)).alias(
                "as_made"
            ),
            some(has_cancellation).alias("was_canceled"),
            F.min(when(has_cancellation, day)).alias("canceled_on"),
        )
        .filter(all_not_null("as_made"))
        .select(*BOOKING_KEY, "as_made.*", "was_canceled", "canceled_on")
    )
    return materialize(bookings, "bookings")


def _compute_prior_customer_stats(bookings: DataFrame) -> DataFrame:
    """Count each customer's bookings and known cancellations before each of their booking dates.

    The running totals use one row per customer and day, so the date range bounds the window size.
    """
    known_from = when(
        all_not_null("canceled_on"), greatest("canceled_on", "booking_date")
    )
    one, zero = lit(1), lit(0)
    events = stack(lit(2), "booking_date", one, zero, known_from, zero, one)
    running_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("booking_date")
    prior_totals = {
        "customer_bookings": F.sum("made").over(running_window) - col("made"),
        "customer_canceled": F.sum("canceled").over(running_window) - col("canceled"),
    }
    return (
        bookings.select(*CUSTOMER_KEY, events.alias("booking_date", "made", "canceled"))
        .filter(all_not_null("booking_date"))
        .groupBy(*CUSTOMER_KEY, "booking_date")
        .agg(F.sum("made").alias("made"), F.sum("canceled").alias("canceled"))
        .withColumns(prior_totals)
        .filter(col("made") > 0)
    )


def _join_feature_inputs(
    bookings: DataFrame,
    destinations: DataFrame,
    prior_stats: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Join destination statistics, prior customer statistics and the age band to each booking."""
    hot_destinations = find_hot_keys(bookings, ["destination"])
    hot_days = find_hot_keys(bookings, (*CUSTOMER_KEY, "booking_date"))
    return (
        bookings.transform(salted_join, destinations, hot_destinations)
        .transform(
            salted_join,
            prior_stats.join(accounts, list(CUSTOMER_KEY), "left"),
            hot_days,
        )
        .fillna(0, ["destination_bookings", "destination_canceled"])
    )


def _build_feature_columns(destinations: DataFrame) -> list[Column]:
    totals = map(sum_or_zero, ("destination_bookings", "destination_canceled"))
    num_bookings, num_canceled = destinations.agg(*totals).first()
    global_rate = (num_canceled + 1) / (num_bookings + 2)

    def log_odds_ratio(prefix: str, prior_bookings: int) -> Column:
        rate = (col(f"{prefix}_canceled") + global_rate * prior_bookings) / (
            col(f"{prefix}_bookings") + prior_bookings
        )
        return log(rate / (1 - rate) * (1 - global_rate) / global_rate)

    return [
        log_odds_ratio("destination", _DESTINATION_PRIOR_BOOKINGS),
        log_odds_ratio("customer", _CUSTOMER_PRIOR_BOOKINGS),
        log("tickets"),
        col("tickets") > 2,
        *age_band_features(),
    ]


def fit(sales: DataFrame, customers: DataFrame, cutoff: date) -> RiskModel:
    """Train the model on sales and signups dated before the cutoff."""
    bookings = _build_labeled_bookings(sales.filter(col("purchase_date") < cutoff))
    destinations = materialize(
        bookings.groupBy("destination").agg(
            count("*").alias("destination_bookings"),
            count_if("was_canceled").alias("destination_canceled"),
        ),
        "destination-rates",
    )
    # Exclude each booking from its own destination's rate to avoid target leakage.
    leave_one_out = {
        "destination_bookings": col("destination_bookings") - 1,
        "destination_canceled": col("destination_canceled")
        - col("was_canceled").cast("int"),
    }
    training_df = _join_feature_inputs(
        bookings,
        destinations,
        _compute_prior_customer_stats(bookings),
        get_accounts_before(customers, cutoff),
    ).withColumns(leave_one_out)
    regression = fit_probability(
        training_df, _build_feature_columns(destinations), "was_canceled"
    )
    return RiskModel(regression, destinations)


def score(
    model: RiskModel, sales: DataFrame, customers: DataFrame, since: date
) -> DataFrame:
    """Score bookings made on or after ``since``. ``was_canceled`` is the outcome to date."""
    bookings = _build_labeled_bookings(sales)
    is_new = col("booking_date") >= since
    inputs = _join_feature_inputs(
        bookings.filter(is_new),
        model.destinations,
        _compute_prior_customer_stats(bookings).filter(is_new),
        get_accounts_before(customers, since),
    )
    scored = with_probability(
        inputs, model.regression, _build_feature_columns(model.destinations)
    )
    return scored.select(*BOOKING_KEY, "booking_date", "was_canceled", "probability")
