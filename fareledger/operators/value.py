"""Customer scoring and ranking without a single-partition sort of all customers.

Ranks are derived from histograms. A table of T tickets has fewer than sqrt(2T) distinct per-customer
counts, and recency is bounded by the date range, so the histograms stay small at any scale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    when,
)

from fareledger.functions.tickets import net_ticket, all_not_null
from fareledger.operators.bookings import purchases
from fareledger.operators.groups import with_row_number
from fareledger.operators.skew import find_hot_keys, salted_join
from fareledger.schema import CUSTOMER_KEY
from fareledger.sources.scratch import materialize

VALUE_MEASURES = ("recency_days", "purchases", "net_tickets")


def compute_customer_value(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and ticket volume per customer with a purchase by ``as_of``."""
    return (
        purchases(sales, as_of)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            datediff(lit(as_of), F.max("purchased_on")).alias("recency_days"),
            count("*").alias("purchases"),
            F.sum("net_tickets").alias("net_tickets"),
        )
    )


def compute_value_scores(sales: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each measure from 1 to ``levels`` by the fraction of customers ranked strictly lower.

    Ties get the same score. Only each score's lower bound is collected to the driver.
    """
    customers = materialize(compute_customer_value(sales, as_of), "customer-value")
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchases"),
        "volume_score": col("net_tickets"),
    }
    measure_window = Window.partitionBy("measure")
    customer_count = F.sum("count")
    thresholds = (
        customers.withColumns(score_inputs)
        .unpivot([], list(score_inputs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
        .withColumn(
            "worse", customer_count.over(measure_window.orderBy("merit")) - col("count")
        )
        .withColumn("everyone", customer_count.over(measure_window))
        .groupBy("measure", expr(f"1 + {levels:d} * worse div everyone").alias("score"))
        .agg(F.min("merit").alias("floor"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            when(score_inputs[name] >= row.floor, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns({name: compute_score(name) for name in score_inputs})


def compute_customer_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with positive net tickets and compute their cumulative share of the total.

    A rank is the number of customers with more net tickets plus the row number among ties.
    """
    net_tickets = col("net_tickets")
    customers = materialize(
        sales.filter(all_not_null(*CUSTOMER_KEY))
        .groupBy(*CUSTOMER_KEY)
        .agg(F.sum(net_ticket()).alias("net_tickets"))
        .filter(net_tickets > 0),
        "net-tickets",
    )
    descending_window = Window.orderBy(net_tickets.desc())
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ticket_sum = F.sum(net_tickets * col("count"))
    histogram = (
        customers.groupBy(net_tickets)
        .count()
        .select(
            net_tickets,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
                "customers_above"
            ),
            coalesce(ticket_sum.over(preceding_window), lit(0)).alias("tickets_above"),
            ticket_sum.over(full_window).alias("all_tickets"),
        )
    )
    hot_keys = find_hot_keys(customers, ["net_tickets"])
    numbered_customers = with_row_number(customers, hot_keys, "position", CUSTOMER_KEY)
    running_tickets = col("tickets_above") + net_tickets * col("position")
    return salted_join(numbered_customers, histogram, hot_keys).select(
        *CUSTOMER_KEY,
        net_tickets,
        (col("customers_above") + col("position")).alias("sales_rank"),
        running_tickets.alias("running_tickets"),
        (running_tickets / col("all_tickets")).alias("running_share"),
    )
