"""Date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``MM/yyyy``, the source system's month format."""
    return date_format(date_col, "MM/yyyy")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for use in month differences and window frames."""
    return year(date_col) * 12 + month(date_col)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
        zero,
        zero,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return seconds_between(
        epoch, col(timestamp) if isinstance(timestamp, str) else timestamp
    )
