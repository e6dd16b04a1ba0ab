"""Metrics on the time between a customer's purchases.

Purchases are aggregated to one row per customer and day before any window is applied, so window
partition size is bounded by the date range even for the largest account.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    product,
    row_number,
    stack,
    trunc,
    when,
    year,
)

from fareledger.operators.bookings import count_daily_purchases
from fareledger.schema import CUSTOMER_KEY


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy(*CUSTOMER_KEY).orderBy("purchased_on")


def compute_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute the days between each customer's consecutive purchases, dated by the later one.

    ``gaps`` is a frequency: n purchases on one day yield one row for their n - 1 zero-day gaps.
    """
    days_since_previous = datediff(
        "purchased_on", lag("purchased_on").over(_customer_date_window())
    )
    stacked_gaps = stack(
        lit(2), "wait", lit(1).cast("bigint"), lit(0), col("purchases") - 1
    )
    return (
        count_daily_purchases(sales)
        .withColumn("wait", days_since_previous)
        .select(*CUSTOMER_KEY, "purchased_on", stacked_gaps.alias("gap_days", "gaps"))
        .filter(isnotnull("gap_days") & (col("gaps") > 0))
    )


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute exact purchase gap statistics for each customer with at least two purchases."""
    gap_days = col("gap_days")
    gap_count = col("gaps")
    return (
        compute_purchase_gaps(sales)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            (F.sum(gap_count) + 1).alias("purchases"),
            F.min(date_sub("purchased_on", gap_days)).alias("first_date"),
            F.max("purchased_on").alias("last_date"),
            F.min(gap_days).alias("min_gap_days"),
            F.max(gap_days).alias("max_gap_days"),
            (F.sum(gap_days * gap_count) / F.sum(gap_count)).alias("mean_gap_days"),
            F.percentile(gap_days, 0.5, gap_count).alias("median_gap_days"),
        )
    )


def compute_gap_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the purchase gaps ending in each quarter, as columns like ``p50``.

    Gaps are whole days, so a histogram gives exact results while being as compact and mergeable as
    a quantile sketch.
    """
    quarter_window = Window.partitionBy("quarter_start")

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("total") * percentile
        return F.min(when(reaches_percentile, col("gap_days"))).alias(f"p{percentile}")

    return (
        compute_purchase_gaps(sales)
        .groupBy(trunc("purchased_on", "quarter").alias("quarter_start"), "gap_days")
        .agg(F.sum("gaps").alias("gaps"))
        .withColumn("so_far", F.sum("gaps").over(quarter_window.orderBy("gap_days")))
        .withColumn("total", F.sum("gaps").over(quarter_window))
        .groupBy("quarter_start")
        .agg(F.sum("gaps").alias("gaps"), *map(compute_percentile, percentiles))
    )


def compute_repurchase_survival(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the days to a second purchase, by year of first purchase.

    Customers without a second purchase by ``as_of`` are right-censored on that date.
    """
    second_purchase_date = when(col("purchases") > 1, col("purchased_on")).otherwise(
        lead("purchased_on").over(_customer_date_window())
    )
    duration = datediff(coalesce("second_day", lit(as_of)), "purchased_on")
    cohort_window = Window.partitionBy("first_year")
    exit_count = col("repurchased") + col("censored")
    conditional_survival = 1 - col("repurchased") / col("at_risk")
    return (
        count_daily_purchases(sales, as_of)
        .withColumns(
            {
                "second_day": second_purchase_date,
                "day_no": row_number().over(_customer_date_window()),
            }
        )
        .filter(col("day_no") == 1)
        .groupBy(
            year("purchased_on").alias("first_year"), duration.alias("duration_days")
        )
        .agg(
            count("second_day").alias("repurchased"),
            count_if(isnull("second_day")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(exit_count).over(cohort_window.orderBy(desc("duration_days"))),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(cohort_window.orderBy("duration_days")),
        )
        .select(
            "first_year",
            "duration_days",
            "at_risk",
            "repurchased",
            "censored",
            "survival",
        )
    )
