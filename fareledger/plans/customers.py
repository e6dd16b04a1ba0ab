"""Customer queries: cancellations, retention, repurchase behaviour, value and linked accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareledger.operators import (
    cancellations,
    networks,
    retention,
    rhythm,
    sketches,
    value,
)
from fareledger.sources import tables

# Default as-of date for customer metrics: the end of the last closed year.
AS_OF = date(2024, 12, 31)


def cancellation_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each cancelled ticket to the approval it reverses and compute the days between them."""
    return cancellations.match_cancellations(tables.sales(spark, sf_dir))


def rebooking_after_cancellation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rebookings within 14 days of a cancellation, to tell trip changes from lost sales."""
    return cancellations.find_rebookings(tables.sales(spark, sf_dir))


def first_cancellation_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute customer return rates by first booking outcome: effective, cancelled or unpaid."""
    return cancellations.compute_first_booking_recovery(tables.sales(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by first purchase month."""
    return retention.compute_cohort_retention(tables.sales(spark, sf_dir))


def signup_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute conversion to first and second purchase for each monthly signup cohort."""
    return retention.compute_signup_conversion(
        tables.sales(spark, sf_dir), tables.customers(spark, sf_dir)
    )


def monthly_customer_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return retention.compute_monthly_customer_flows(tables.sales(spark, sf_dir))


def month_end_customer_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count purchase stage transitions (none, single, repeat) between consecutive month ends."""
    return retention.compute_month_end_stages(tables.sales(spark, sf_dir))


def rolling_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct buyers per day and over the trailing 7, 30 and 90 days."""
    return retention.count_rolling_active_customers(tables.sales(spark, sf_dir))


def repurchase_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute statistics on the days between purchases for each repeat customer."""
    return rhythm.compute_repurchase_intervals(tables.sales(spark, sf_dir))


def approx_repurchase_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate repurchase interval quantiles per quarter, for scheduling reminders."""
    return rhythm.compute_gap_quantiles(tables.sales(spark, sf_dir))


def repurchase_survival(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute Kaplan-Meier curves for time to second purchase, right-censored at ``as_of``."""
    return rhythm.compute_repurchase_survival(tables.sales(spark, sf_dir), as_of)


def customer_value_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and ticket volume."""
    return value.compute_value_scores(tables.sales(spark, sf_dir), as_of)


def customer_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank customers by net tickets to measure sales concentration in the top accounts."""
    return value.compute_customer_concentration(tables.sales(spark, sf_dir))


def approx_heavy_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: the ticket counter and agency accounts that dominate sales."""
    return sketches.find_heavy_hitter_customers(tables.sales(spark, sf_dir))


def customer_history_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of customers with their full histories, to test rule changes cheaply."""
    return sketches.sample_customers(tables.sales(spark, sf_dir))


def linked_customer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts sharing booking references to find households with several first purchases."""
    return networks.find_linked_customer_groups(tables.sales(spark, sf_dir))
