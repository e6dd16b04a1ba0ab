"""Cancellation matching, rebooking detection and customer recovery rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    min_by,
    some,
    struct,
    when,
)

from fareledger.functions.dates import month_start
from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    has_status,
    net_ticket,
    all_not_null,
)
from fareledger.operators.bookings import status_counts
from fareledger.operators.cleaning import fill_destination
from fareledger.operators.groups import WindowedGroups, apply_per_group
from fareledger.operators.history import earliest_row
from fareledger.operators.skew import find_hot_keys, salted_join
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, LEG_KEY


def match_cancellations(sales: DataFrame) -> DataFrame:
    """Match each cancelled ticket to the approval it reverses, in FIFO order within its leg.

    The n-th cancellation is grouped with the n-th approval, so no candidate pairs are generated.
    Legs with a null key are excluded.
    """
    is_approval = col("is_approval")

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    def match_fifo(df: DataFrame, legs: WindowedGroups) -> DataFrame:
        affected = legs.with_totals(df, is_affected=some(~is_approval)).filter(
            "is_affected"
        )
        by_status = legs.split_by("is_approval")
        numbered = by_status.with_row_number(
            affected, "cancel_seq", ("purchase_date", "sale_id")
        )
        return numbered.groupBy(*LEG_KEY, "cancel_seq").agg(
            some(~is_approval).alias("is_canceled"),
            max_if(~is_approval, "sale_id").alias("canceled_sale_id"),
            max_if(~is_approval, "purchase_date").alias("canceled_on"),
            some(is_approval).alias("is_matched"),
            max_if(is_approval, "sale_id").alias("approved_sale_id"),
            max_if(is_approval, "purchase_date").alias("approved_on"),
        )

    tickets = (
        fill_destination(sales)
        .filter(all_not_null(*LEG_KEY) & has_status(APPROVED, CANCELED))
        .select(
            *LEG_KEY,
            "sale_id",
            "purchase_date",
            has_status(APPROVED).alias("is_approval"),
        )
    )
    return (
        apply_per_group(tickets, find_hot_keys(tickets, LEG_KEY), match_fifo)
        .filter("is_canceled")
        .drop("is_canceled")
        .withColumn("days_to_cancel", datediff("canceled_on", "approved_on"))
    )


def find_rebookings(sales: DataFrame, within_days: int = 14) -> DataFrame:
    """Return each cancelled booking with the customer's next purchase in ``within_days``, if any.

    This is an as-of join: the next purchase is computed once per customer and day, then
    equi-joined to the cancelled bookings.
    """
    is_purchase = col("is_purchase")
    last_canceled = F.max(when(has_status(CANCELED), col("purchase_date")))
    is_effective = F.sum(net_ticket()) > 0
    bookings = (
        sales.filter(all_not_null(*BOOKING_KEY))
        .groupBy(*BOOKING_KEY)
        .agg(
            is_effective.alias("is_purchase"),
            when(is_effective, F.min("purchase_date"))
            .otherwise(last_canceled)
            .alias("day"),
        )
        .filter(all_not_null("day"))
    )
    lookahead_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(desc("day"))
    next_purchases = (
        bookings.groupBy(*CUSTOMER_KEY, "day")
        .agg(
            F.min(when(is_purchase, struct("day", "booking_ref"))).alias("next"),
            some(~is_purchase).alias("has_cancellation"),
        )
        .withColumn("next", F.min("next").over(lookahead_window))
        .filter(col("has_cancellation") & (datediff("next.day", "day") <= within_days))
    )
    cancellations = sales.filter(has_status(CANCELED)).withColumnRenamed(
        "purchase_date", "day"
    )
    hot_days = find_hot_keys(cancellations, (*CUSTOMER_KEY, "day"))
    return salted_join(bookings.filter(~is_purchase), next_purchases, hot_days).select(
        *BOOKING_KEY,
        col("day").alias("canceled_on"),
        col("next.booking_ref").alias("rebooked_ref"),
        col("next.day").alias("rebooked_on"),
        datediff("next.day", "day").alias("days_to_rebook"),
    )


def compute_first_booking_recovery(sales: DataFrame) -> DataFrame:
    """Count customers who purchased on another booking, by first-booking month and outcome.

    Customers whose earliest row has a null date or booking reference are excluded.
    """
    is_effective = col("approved") > col("canceled")
    outcome = (
        when(is_effective, "effective")
        .when(col("canceled") > 0, "canceled")
        .otherwise("unpaid")
    )
    other_purchases = col("purchases") - (col("first_outcome") == "effective").cast(
        "int"
    )
    return (
        sales.filter(all_not_null(*CUSTOMER_KEY))
        .groupBy(*BOOKING_KEY)
        .agg(earliest_row().alias("earliest"), *status_counts())
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min("earliest").alias("earliest"),
            min_by(outcome, "earliest").alias("first_outcome"),
            count_if(is_effective & all_not_null("booking_ref")).alias("purchases"),
        )
        .filter(all_not_null("earliest.purchase_date", "earliest.booking_ref"))
        .groupBy(
            month_start("earliest.purchase_date").alias("first_month"), "first_outcome"
        )
        .agg(
            count("*").alias("customers"),
            count_if(other_purchases > 0).alias("came_back"),
        )
        .withColumn("comeback_rate", col("came_back") / col("customers"))
    )
