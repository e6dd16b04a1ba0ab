"""Count tickets per leg and assign the counts to one row to avoid double counting downstream."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, isnotnull, lit, row_number, when

from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    count_status,
    all_not_null,
    status_flags,
)
from fareledger.operators.cleaning import fill_destination
from fareledger.operators.groups import WindowedGroups, apply_per_group, with_totals
from fareledger.operators.skew import find_hot_keys
from fareledger.schema import LEG_KEY, PURCHASE_KEY

LEG_ORDER = ("sale_id", "purchase_date", "purchase_month")
PARTIAL_AGGREGATE_COLUMNS = (
    *PURCHASE_KEY,
    "sale_id",
    "ticket_rows",
    "approved",
    "canceled",
)


def _status_counts() -> dict[str, Column]:
    return {
        "leg_approved": count_status(APPROVED),
        "leg_canceled": count_status(CANCELED),
    }


def _null_if_incomplete_key(count: Column) -> Column:
    """Null the count if the leg key contains a null, as such rows may belong to different trips."""
    return when(all_not_null(*LEG_KEY), count)


def compute_leg_counts(sales: DataFrame) -> DataFrame:
    """Count approved and cancelled tickets per leg, including legs with neither."""
    counts = (count.alias(name) for name, count in _status_counts().items())
    return fill_destination(sales).groupBy(*LEG_KEY).agg(*counts)


def with_leg_counts(sales: DataFrame) -> DataFrame:
    """Add ``leg_approved`` and ``leg_canceled`` to each ticket; null for an incomplete leg key."""
    tickets = fill_destination(sales)
    counts = _status_counts()
    with_counts = with_totals(tickets, find_hot_keys(tickets, LEG_KEY), **counts)
    return with_counts.withColumns(
        {name: _null_if_incomplete_key(col(name)) for name in counts}
    )


def place_ticket_counts(tickets: DataFrame, legs: WindowedGroups) -> DataFrame:
    """Add the ``with_ticket_counts`` columns using ``legs``. Expects filled destinations."""

    def assign_to_first_row(count: Column) -> Column:
        return when(col("leg_seq") == 1, _null_if_incomplete_key(count)).otherwise(0)

    numbered = legs.with_row_number(tickets, "leg_seq", (*LEG_ORDER, "sale_status"))
    return legs.with_totals(numbered, **_status_counts()).select(
        *tickets.columns,
        "leg_seq",
        assign_to_first_row(col("leg_approved")).alias("approved_tickets"),
        assign_to_first_row(-col("leg_canceled")).alias("canceled_tickets"),
    )


def with_ticket_counts(sales: DataFrame) -> DataFrame:
    """Number each leg's rows as ``leg_seq`` and assign the leg's counts to the first row.

    ``approved_tickets`` and the negative ``canceled_tickets`` are 0 on all other rows, so that they
    can be summed at any grain.
    """
    tickets = fill_destination(sales)
    return apply_per_group(
        tickets, find_hot_keys(tickets, LEG_KEY), place_ticket_counts
    )


def to_partial_aggregates(sales: DataFrame) -> DataFrame:
    """Convert each row to a single-ticket partial aggregate for ``merge_partial_aggregates``."""
    counts = {"ticket_rows": lit(1), **status_flags()}
    return (
        fill_destination(sales).withColumns(counts).select(*PARTIAL_AGGREGATE_COLUMNS)
    )


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates by purchase key, keeping the minimum ``sale_id`` (nulls first).

    A partial aggregate holds everything classification needs from its tickets, and the result can
    be merged incrementally with later tickets.
    """
    min_sale_id = when(every(isnotnull("sale_id")), F.min("sale_id"))
    return partial_aggregates.groupBy(*PURCHASE_KEY).agg(
        min_sale_id.alias("sale_id"),
        *(F.sum(name).alias(name) for name in ("ticket_rows", "approved", "canceled")),
    )


def assign_leg_counts(partial_aggregates: DataFrame) -> DataFrame:
    """Assign each leg's counts to the merged partial aggregate that contains its first ticket.

    Also adds the ``with_ticket_counts`` measures, summed over each aggregate's tickets. The window
    processes one row per leg, day and month label, regardless of how many tickets the leg has.
    """
    leg_window = Window.partitionBy(*LEG_KEY).orderBy(*LEG_ORDER)
    unbounded_window = leg_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = col("leg_seq") == 1
    # A null count stays null only if the aggregate contains just the leg's first ticket.
    # Any other ticket contributes 0, which makes the sum 0.
    fallback_count = when(~is_first | (col("ticket_rows") > 1), 0)
    count_cols = ("approved", "canceled")
    return (
        partial_aggregates.withColumn("leg_seq", row_number().over(leg_window))
        .withColumns({name: F.sum(name).over(unbounded_window) for name in count_cols})
        .withColumns(
            {name: when(is_first, col(name)).otherwise(0) for name in count_cols}
        )
        .select(
            *PARTIAL_AGGREGATE_COLUMNS,
            coalesce(_null_if_incomplete_key(col("approved")), fallback_count).alias(
                "approved_tickets"
            ),
            coalesce(_null_if_incomplete_key(-col("canceled")), fallback_count).alias(
                "canceled_tickets"
            ),
        )
    )
