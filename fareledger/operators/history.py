"""Enrich rows with columns derived from each customer's full purchase history.

The purchase class depends on the customer's first booking and number of effective bookings.
The first booking is chosen regardless of status, with null dates sorted first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    equal_null,
    struct,
    when,
)

from fareledger.functions.tickets import all_not_null, status_flags
from fareledger.operators.bookings import is_effective_booking
from fareledger.operators.groups import with_row_number
from fareledger.operators.skew import HotKeys, Transform, find_hot_keys
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY
from fareledger.sources.scratch import materialize

HISTORY_ORDER = ("purchase_date", "sale_id", "booking_ref")


def find_hot_customers(rows: DataFrame) -> HotKeys:
    """Find the customer keys with too many rows for one task."""
    return find_hot_keys(rows, CUSTOMER_KEY)


def earliest_row() -> Column:
    """Return an aggregate of the earliest row's date, sale id and booking reference as a struct."""
    return F.min(struct(*HISTORY_ORDER))


def with_purchase_seq(sales: DataFrame) -> DataFrame:
    """Number each customer's ticket rows chronologically. Null ids count as one customer."""
    return with_row_number(
        sales, find_hot_customers(sales), "purchase_seq", HISTORY_ORDER
    )


def get_first_sales(sales: DataFrame) -> DataFrame:
    """Return each customer's earliest ticket row. Null ids count as one customer."""
    return (
        sales.groupBy(*CUSTOMER_KEY)
        .agg(earliest_row().alias("earliest"))
        .select(*CUSTOMER_KEY, "earliest.*")
        .withColumnRenamed("booking_ref", "first_booking_ref")
    )


def get_first_booking_refs(sales: DataFrame) -> DataFrame:
    """Return each customer's first booking reference as an array, empty if the value is null."""
    booking_refs = array_compact(array("first_booking_ref"))
    return get_first_sales(sales).select(
        *CUSTOMER_KEY, booking_refs.alias("booking_refs")
    )


def purchase_contribution(approved: Column, canceled: Column) -> Column:
    """Return 1 if a booking is effective, else 0; null without approved or cancelled tickets."""
    return when(
        approved + canceled > 0, is_effective_booking(approved, canceled).cast("int")
    )


def history_columns(earliest: Column, total: Column) -> dict[str, Column]:
    """Build the ``first_booking_ref``, ``is_first_purchase`` and ``total_purchases`` columns.

    All three are null if the customer id is null. The flag is also null if ``booking_ref`` is null.
    """
    first_ref = earliest["booking_ref"]
    return {
        "first_booking_ref": when(all_not_null(*CUSTOMER_KEY), first_ref),
        "is_first_purchase": when(
            all_not_null(*BOOKING_KEY), equal_null("booking_ref", first_ref)
        ),
        "total_purchases": when(all_not_null(*CUSTOMER_KEY), total),
    }


def _with_history_by_window(rows: DataFrame) -> DataFrame:
    booking_window = Window.partitionBy(*BOOKING_KEY)
    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    position = count("*").over(
        booking_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    booking_contribution = when(
        col("_position") == 1, purchase_contribution(col("_approved"), col("_canceled"))
    )
    return rows.select(
        "*",
        position.alias("_position"),
        F.sum("approved").over(booking_window).alias("_approved"),
        F.sum("canceled").over(booking_window).alias("_canceled"),
    ).select(
        *rows.columns,
        earliest_row().over(customer_window).alias("_earliest"),
        F.sum(booking_contribution).over(customer_window).alias("_total"),
    )


def _with_history_by_lookup(rows: DataFrame) -> DataFrame:
    """Add ``_earliest`` and ``_total`` by broadcast-joining one aggregate row per hot key."""
    rows = materialize(rows, "busy-accounts")
    summaries = (
        rows.groupBy(*BOOKING_KEY)
        .agg(
            earliest_row().alias("_earliest"),
            purchase_contribution(F.sum("approved"), F.sum("canceled")).alias("_share"),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min("_earliest").alias("_earliest"), F.sum("_share").alias("_total"))
    )
    return rows.join(broadcast(summaries), list(CUSTOMER_KEY), "left")


def with_history(
    rows: DataFrame,
    busy: HotKeys,
    prepare: Transform = lambda rows: rows,
    prepare_busy: Transform | None = None,
) -> DataFrame:
    """Add the ``history_columns`` to tickets or partial aggregates.

    The input must have ``approved`` and ``canceled`` counts. The total is null, not 0, for a
    customer with no approved or cancelled tickets.

    Ordinary customers need one shuffle and one sort, which ``prepare`` can reuse for per-booking
    transforms. Rows of the hot customers in ``busy`` are prepared once, by ``prepare_busy`` if
    given, and materialized. A summary with one row per hot key is then broadcast-joined to them.
    """
    summarised = busy.route(
        rows,
        ordinary=lambda df: _with_history_by_window(prepare(df)),
        hot=lambda df: _with_history_by_lookup((prepare_busy or prepare)(df)),
    )
    history = history_columns(col("_earliest"), col("_total"))
    return summarised.withColumns(history).drop("_earliest", "_total")


def with_ticket_history(sales: DataFrame, *columns: str) -> DataFrame:
    """Add the selected ``with_history`` columns to ticket rows; the others are pruned."""
    flagged = sales.withColumns(status_flags())
    return with_history(flagged, find_hot_customers(sales)).select(
        *sales.columns, *columns
    )


def with_first_purchase(sales: DataFrame) -> DataFrame:
    """Flag every ticket in each customer's first booking, regardless of the ticket's own date."""
    return with_ticket_history(sales, "first_booking_ref", "is_first_purchase")


def with_total_purchases(sales: DataFrame) -> DataFrame:
    """Add the customer's number of effective bookings to every ticket row."""
    return with_ticket_history(sales, "total_purchases")
