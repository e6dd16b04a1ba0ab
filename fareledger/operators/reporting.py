"""The purchase report, and dashboard aggregates built from it and from the fact table.

Distinct counts are exact. Spark computes them in two stages, first by group and customer, so a
skewed destination or class is never processed by a single task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    try_divide,
)

from fareledger.functions import labels
from fareledger.functions.dates import month_index, month_start
from fareledger.functions.tickets import fact_net_tickets, all_not_null, sum_or_zero
from fareledger.operators.history import find_hot_customers
from fareledger.operators.skew import HotKeys, repeat_rows, salted_join
from fareledger.schema import CUSTOMER_KEY

FIRST_REPORT_YEAR = 2024

REPORT_COLUMNS = (
    "customer_id",
    "booking_ref",
    "destination",
    "purchase_date",
    "purchase_month",
    "purchase_type",
    "age_band",
    "approved_tickets",
    "canceled_tickets",
    "purchase_class",
)


def _distinct_customer_count() -> Column:
    return count_distinct("customer_id").alias("customers")


def ticket_sums() -> list[Column]:
    """Return sums of ``approved_tickets`` and ``canceled_tickets``, treating nulls as 0."""
    return [
        sum_or_zero(name).alias(name)
        for name in ("approved_tickets", "canceled_tickets")
    ]


def filter_since_year(
    fact: DataFrame, first_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Return the rows dated in or after ``first_year``.

    Uses a date comparison because, unlike ``year()``, it supports predicate pushdown.
    """
    return fact.filter(col("purchase_date") >= date(first_year, 1, 1))


def with_customer_age_band(
    fact: DataFrame, dim: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join ``age_band`` to the fact rows, producing one row per matching customer record.

    Hot customer keys are salted. If a customer has too many dimension records for one task, the
    records are counted before the join and the rows are replicated across tasks afterwards.
    """
    if hot_keys is None:
        hot_keys = find_hot_customers(fact)
    age_bands = dim.filter(all_not_null(*CUSTOMER_KEY)).select(
        *CUSTOMER_KEY, "age_band"
    )
    if not find_hot_customers(age_bands):
        return salted_join(fact, age_bands, hot_keys)
    record_counts = age_bands.groupBy(*age_bands.columns).agg(
        count("*").alias("records")
    )
    return repeat_rows(
        salted_join(fact, record_counts, hot_keys).fillna({"records": 1}), "records"
    )


def purchase_report(
    fact: DataFrame,
    dim: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return classified purchases from ``first_year`` onwards, with the customer's age band.

    Pass ``hot_keys`` if ``fact`` is not materialized, to avoid recomputing it for skew detection.
    """
    return with_customer_age_band(
        filter_since_year(fact, first_year), dim, hot_keys
    ).select(*REPORT_COLUMNS)


def compute_class_totals(fact: DataFrame) -> DataFrame:
    """Count rows and tickets per purchase class, as control totals for a load."""
    return fact.groupBy("purchase_class").agg(
        count("*").alias("purchase_rows"), *ticket_sums()
    )


def compute_monthly_class_mix(fact: DataFrame) -> DataFrame:
    """Count rows, customers and net tickets by month and class, with prior-year row counts."""
    month_window = Window.partitionBy("month_start")
    prior_year_window = (
        Window.partitionBy("purchase_class")
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    total_rows = F.sum("purchase_rows")
    return (
        fact.filter(all_not_null("purchase_date"))
        .groupBy(month_start("purchase_date").alias("month_start"), "purchase_class")
        .agg(
            count("*").alias("purchase_rows"),
            _distinct_customer_count(),
            sum_or_zero(fact_net_tickets()).alias("net_tickets"),
        )
        .select(
            "*",
            (col("purchase_rows") / total_rows.over(month_window)).alias("row_share"),
            coalesce(total_rows.over(prior_year_window), lit(0)).alias(
                "rows_year_before"
            ),
        )
    )


def compute_report_subtotals(report: DataFrame) -> DataFrame:
    """Compute subtotals for every combination of age band, purchase type and class.

    ``total_level`` is the grouping id: it adds 4, 2 and 1 respectively when those columns are
    rolled up, which distinguishes a subtotal from a null value. Rows are pre-aggregated per
    customer before the cube expands them.
    """
    dimensions = ("age_band", "purchase_type", "purchase_class")
    return (
        report.groupBy(*CUSTOMER_KEY, *dimensions)
        .agg(count("*").alias("report_rows"), *ticket_sums())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("report_rows").alias("report_rows"),
            _distinct_customer_count(),
            *ticket_sums(),
        )
        .select(
            "total_level",
            *dimensions,
            "report_rows",
            "customers",
            "approved_tickets",
            "canceled_tickets",
        )
    )


def get_top_destinations_by_age_band(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` known destinations per age band, by tickets net of cancellations.

    Spark applies the limit in every task before the shuffle, so no task receives an entire band.
    """
    rank_window = Window.partitionBy("age_band").orderBy(
        desc("net_tickets"), "destination"
    )
    return (
        report.filter(col("destination") != labels.NOT_INFORMED)
        .groupBy("age_band", "destination")
        .agg(
            sum_or_zero(fact_net_tickets()).alias("net_tickets"),
            _distinct_customer_count(),
        )
        .filter(col("net_tickets") > 0)
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select("age_band", "sales_rank", "destination", "net_tickets", "customers")
    )


def build_destination_scorecard(fact: DataFrame) -> DataFrame:
    """Compute customer acquisition, repeat purchase and cancellation metrics per destination."""
    label = col("purchase_class")
    is_first = label.isin(labels.FIRST_OF_SINGLE_BUYER, labels.FIRST_OF_REPEAT_BUYER)
    is_repeat = label.isin(labels.LATER_OF_SINGLE_BUYER, labels.LATER_OF_REPEAT_BUYER)
    return (
        fact.groupBy("destination")
        .agg(
            count_if(is_first).alias("first_rows"),
            count_if(is_repeat).alias("repeat_rows"),
            count_if(~is_first & ~is_repeat).alias("lost_rows"),
            count_if(label.isNull()).alias("unclassified_rows"),
            _distinct_customer_count(),
            *ticket_sums(),
        )
        .withColumn(
            "cancel_rate", try_divide(F.abs("canceled_tickets"), "approved_tickets")
        )
    )
