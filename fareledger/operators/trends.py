"""Daily metrics per destination.

Tickets are aggregated by destination and day first, so window partitions have one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, unix_date, year

from fareledger.functions.tickets import CANCELED, has_status, net_ticket, all_not_null
from fareledger.operators.cleaning import fill_destination


def _aggregate_daily(sales: DataFrame, measure: Column) -> DataFrame:
    dated_sales = fill_destination(sales).filter(all_not_null("purchase_date"))
    return dated_sales.groupBy(
        "destination", col("purchase_date").alias("sale_day")
    ).agg(measure, unix_date("sale_day").alias("day_number"))


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-destination range window between two day offsets from the current row."""
    return (
        Window.partitionBy("destination")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def compute_daily_ticket_trend(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and year-to-date net tickets per destination."""
    total = F.sum("net_tickets")
    ytd_window = Window.partitionBy("destination", year("sale_day")).orderBy(
        "day_number"
    )
    return _aggregate_daily(sales, F.sum(net_ticket()).alias("net_tickets")).select(
        "destination",
        "sale_day",
        "net_tickets",
        total.over(_day_range_window(-6, 0)).alias("net_7_days"),
        total.over(_day_range_window(-27, 0)).alias("net_28_days"),
        total.over(ytd_window).alias("net_year_to_date"),
    )


def detect_cancellation_spikes(
    sales: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_cancellations: int = 5,
) -> DataFrame:
    """Find days on which the z-score of a destination's cancellations exceeds ``z_threshold``.

    Days below ``min_cancellations`` are not flagged. The baseline is the preceding ``baseline_days``
    calendar days, with missing days counted as 0. The comparison is scaled by the number of days to
    use integer arithmetic, so rounding cannot flag a day that is exactly at the threshold.
    """
    canceled = col("canceled").cast("decimal(15, 0)")

    def sum_over_baseline(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(_day_range_window(-baseline_days, -1)), lit(0)
        )

    baseline_sum = col("total")
    scaled_deviation = canceled * baseline_days - baseline_sum
    scaled_variance = col("squares") * baseline_days - baseline_sum * baseline_sum
    return (
        _aggregate_daily(
            sales.filter(has_status(CANCELED)), count("*").alias("canceled")
        )
        .withColumns(
            {
                "total": sum_over_baseline(canceled),
                "squares": sum_over_baseline(canceled * canceled),
            }
        )
        .filter(
            (canceled >= min_cancellations)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "destination",
            "sale_day",
            "canceled",
            (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )
