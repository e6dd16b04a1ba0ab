"""Standalone queries for each step from raw sales and customers to classified purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from fareledger.functions.tickets import APPROVED, CANCELED
from fareledger.operators import (
    bookings,
    classification,
    cleaning,
    history,
    legs,
    views,
)
from fareledger.sources import tables


def age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the age band to each customer record."""
    return cleaning.with_age_band(tables.customers(spark, sf_dir))


def fill_missing_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast customer ages to strings and fill nulls with the "not provided" placeholder."""
    return cleaning.fill_missing(tables.customers(spark, sf_dir), "age")


def customer_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer dimension without writing it to storage."""
    return cleaning.customer_dim(tables.customers(spark, sf_dir))


def fill_missing_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all sales with null destinations filled with the "not provided" placeholder."""
    return cleaning.fill_destination(tables.sales(spark, sf_dir))


def leg_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count approved and cancelled tickets per leg."""
    return legs.compute_leg_counts(tables.sales(spark, sf_dir))


def leg_counts_attached(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add leg-level approved and cancelled counts to each ticket."""
    return legs.with_leg_counts(tables.sales(spark, sf_dir))


def ticket_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number tickets within each leg and assign the leg's counts to the first ticket only."""
    return legs.with_ticket_counts(tables.sales(spark, sf_dir))


def purchase_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each customer's tickets in date order."""
    sequenced_sales = history.with_purchase_seq(
        tables.sales(spark, sf_dir).select("customer_id", *history.HISTORY_ORDER)
    )
    return sequenced_sales.select("customer_id", "purchase_seq", *history.HISTORY_ORDER)


def first_sale_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's earliest ticket, whose booking counts as the first purchase."""
    return history.get_first_sales(tables.sales(spark, sf_dir))


def first_booking_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's first booking references, comma-separated for export, with a count."""
    return history.get_first_booking_refs(tables.sales(spark, sf_dir)).select(
        "customer_id",
        array_join("booking_refs", ",").alias("booking_refs"),
        size("booking_refs").alias("ref_count"),
    )


def first_purchase_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the customer's first booking reference to each ticket and flag that booking's tickets."""
    return history.with_first_purchase(tables.sales(spark, sf_dir)).select(
        "sale_id",
        "customer_id",
        "booking_ref",
        "purchase_date",
        "first_booking_ref",
        "is_first_purchase",
    )


def approved_per_booking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count approved tickets per booking, omitting bookings with none."""
    return bookings.count_tickets_per_booking(tables.sales(spark, sf_dir), APPROVED)


def canceled_per_booking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cancelled tickets per booking, omitting bookings with none."""
    return bookings.count_tickets_per_booking(tables.sales(spark, sf_dir), CANCELED)


def booking_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each booking's tickets and flag it as effective if approvals exceed cancellations."""
    return bookings.compute_booking_balance(tables.sales(spark, sf_dir))


def booking_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each booking as kept, partly cancelled, cancelled or unpaid."""
    return bookings.compute_booking_outcomes(tables.sales(spark, sf_dir))


def customer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each customer's total bookings and those still effective after cancellations."""
    return bookings.customer_totals(tables.sales(spark, sf_dir))


def total_purchases_attached(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the customer's effective booking count to each ticket."""
    return history.with_total_purchases(fill_missing_destination(spark, sf_dir))


def purchase_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate tickets into purchase rows with the three inputs used for classification."""
    return classification.build_purchase_rollup(tables.sales(spark, sf_dir))


def purchase_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the purchase fact table without writing it to storage."""
    return classification.purchase_fact(tables.sales(spark, sf_dir))


def sql_step_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the three steps as cumulative temporary views and return the last view's rows."""
    views.register_step_views(tables.sales(spark, sf_dir))
    return spark.sql(f"SELECT * FROM {views.TOTAL_PURCHASES_VIEW}")


def sql_customer_ticket_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the ticket-count view for ticket totals per customer."""
    views.register_step_views(tables.sales(spark, sf_dir))
    return views.customer_ticket_totals(spark)


def sql_purchase_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the first-purchase view for all tickets, sorted by customer and date."""
    views.register_step_views(tables.sales(spark, sf_dir))
    return views.purchase_timeline(spark)


def sql_distinct_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the total-purchases view for each customer's purchase total, including nulls."""
    views.register_step_views(tables.sales(spark, sf_dir))
    return views.distinct_totals(spark)
