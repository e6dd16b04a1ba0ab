"""Ticket status expressions. Only exact status matches count as approved or canceled."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

# The source system's sale statuses for sold and canceled tickets.
APPROVED = "SALE_APPROVED"
CANCELED = "SALE_CANCELED"


def has_status(*statuses: str) -> Column:
    """Return whether ``sale_status`` is one of ``statuses``, or null if it is null."""
    return col("sale_status").isin(*statuses)


def count_status(status: str) -> Column:
    """Return an aggregate that counts the rows with the given status."""
    return count_if(has_status(status))


def status_flags() -> dict[str, Column]:
    """Return ``approved`` and ``canceled`` as 0/1 flags.

    The flags can be summed and are cheaper to shuffle than the status string.
    """
    return {
        "approved": when(has_status(APPROVED), 1).otherwise(0),
        "canceled": when(has_status(CANCELED), 1).otherwise(0),
    }


def net_ticket() -> Column:
    """Return 1 for an approved row, -1 for a canceled row and 0 otherwise."""
    return when(has_status(APPROVED), 1).when(has_status(CANCELED), -1).otherwise(0)


def fact_net_tickets() -> Column:
    """Return a fact row's net ticket count. Cancellations are stored as negative numbers."""
    return col("approved_tickets") + col("canceled_tickets")


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def all_not_null(*col_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(and_, (isnotnull(name) for name in col_names))
