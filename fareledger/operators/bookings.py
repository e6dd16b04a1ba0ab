"""Netting of approvals against cancellations to identify effective bookings.

These are all plain aggregations, so rows for a hot customer or booking are combined map-side
before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    count_status,
    has_status,
    all_not_null,
)
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY


def is_effective_booking(approved: Column, canceled: Column) -> Column:
    """Return whether a booking with these ticket counts qualifies as a purchase.

    Rows without a booking reference may belong to different bookings, so they are never netted.
    """
    return approved > when(all_not_null("booking_ref"), canceled).otherwise(0)


def status_counts() -> tuple[Column, Column]:
    """Return aggregate expressions for the ``approved`` and ``canceled`` row counts."""
    return count_status(APPROVED).alias("approved"), count_status(CANCELED).alias(
        "canceled"
    )


def _filter_settled_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(all_not_null(*CUSTOMER_KEY) & has_status(APPROVED, CANCELED))


def count_tickets_per_booking(sales: DataFrame, status: str) -> DataFrame:
    """Count tickets with ``status`` in each booking that has any. Null keys group together."""
    return (
        sales.filter(has_status(status))
        .groupBy(*BOOKING_KEY)
        .agg(count("*").alias("tickets"))
    )


def compute_booking_balance(sales: DataFrame) -> DataFrame:
    """Count approved and cancelled tickets per booking and flag the effective bookings.

    Rows with a null customer key are excluded. A customer's approvals without a booking reference
    form one row, and their cancellations without one form another.
    """
    null_ref_status = when(isnull("booking_ref"), col("sale_status")).alias("side")
    is_effective = is_effective_booking(col("approved"), col("canceled")).cast("int")
    return (
        _filter_settled_sales(sales)
        .groupBy(*BOOKING_KEY, null_ref_status)
        .agg(*status_counts())
        .select(
            *BOOKING_KEY, "approved", "canceled", is_effective.alias("is_effective")
        )
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Count total and effective bookings per customer."""
    return (
        compute_booking_balance(sales)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("total_bookings"),
            F.sum("is_effective").alias("total_purchases"),
        )
    )


def compute_booking_outcomes(sales: DataFrame) -> DataFrame:
    """Return one row per non-null booking key with its dates, ticket counts and outcome.

    The fact table splits a booking across legs and days, which hides partial cancellations.
    """
    approved = col("approved")
    canceled = col("canceled")
    outcome = (
        when(approved + canceled == 0, "unpaid")
        .when(canceled == 0, "kept")
        .when(approved > canceled, "partly_canceled")
        .otherwise("canceled")
    )
    return (
        sales.filter(all_not_null(*BOOKING_KEY))
        .groupBy(*BOOKING_KEY)
        .agg(
            F.min("purchase_date").alias("booked_on"),
            F.max("purchase_date").alias("last_changed_on"),
            *status_counts(),
        )
        .withColumn("outcome", outcome)
    )


def purchases(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``purchased_on`` and ``net_tickets`` for each effective booking with a non-null key.

    A purchase is dated by its earliest row of any status. Undated purchases and those after
    ``as_of`` are excluded.
    """
    date_filter = (
        isnotnull("purchased_on") if as_of is None else col("purchased_on") <= as_of
    )
    return (
        sales.filter(all_not_null(*BOOKING_KEY))
        .groupBy(*BOOKING_KEY)
        .agg(
            F.min("purchase_date").alias("purchased_on"),
            (count_status(APPROVED) - count_status(CANCELED)).alias("net_tickets"),
        )
        .filter(date_filter & (col("net_tickets") > 0))
    )


def count_daily_purchases(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count ``purchases`` per customer and day.

    At this grain the date range bounds the row count even for hot customers, so windows
    partitioned by customer are safe.
    """
    return (
        purchases(sales, as_of)
        .groupBy(*CUSTOMER_KEY, "purchased_on")
        .agg(count("*").alias("purchases"))
    )
