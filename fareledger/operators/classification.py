"""Transformations that build the fact table of classified purchases from ticket rows.

Classification depends on a customer's full history, so pass all their sales and filter by date
afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fareledger.functions.labels import purchase_class
from fareledger.functions.tickets import fact_net_tickets
from fareledger.operators.history import find_hot_customers, with_history
from fareledger.operators.legs import (
    merge_partial_aggregates,
    assign_leg_counts,
    to_partial_aggregates,
)
from fareledger.operators.skew import HotKeys
from fareledger.schema import PURCHASE_KEY, PURCHASE_FACT


def with_net_status(purchase_rows: DataFrame) -> DataFrame:
    """Add ``net_status``: 1 if tickets remain after cancellations, 0 if none do or if unknown."""
    return purchase_rows.withColumn(
        "net_status", when(fact_net_tickets() > 0, 1).otherwise(0)
    )


def with_purchase_class(purchase_rows: DataFrame) -> DataFrame:
    """Add ``purchase_class`` to rows with the output schema of ``build_purchase_rollup``."""
    label = purchase_class(
        col("total_purchases"), col("is_first_purchase"), col("net_status") == 1
    )
    return purchase_rows.withColumn("purchase_class", label)


def purchase_rows(sales: DataFrame, hot_customers: HotKeys | None = None) -> DataFrame:
    """Roll tickets up to purchase rows, with their aggregates, leg counts and customer history.

    Pass ``hot_customers`` if the hot customer keys for these sales are already known.
    """
    if hot_customers is None:
        hot_customers = find_hot_customers(sales)
    return with_history(
        to_partial_aggregates(sales),
        hot_customers,
        prepare=lambda df: assign_leg_counts(merge_partial_aggregates(df)),
    ).transform(with_net_status)


def build_purchase_rollup(sales: DataFrame) -> DataFrame:
    """Return purchase rows with their ticket counts and the three classification inputs."""
    return purchase_rows(sales).select(
        *PURCHASE_KEY,
        "is_first_purchase",
        "total_purchases",
        "approved_tickets",
        "canceled_tickets",
        "net_status",
    )


def purchase_fact(sales: DataFrame, hot_customers: HotKeys | None = None) -> DataFrame:
    """Label every purchase row as a first purchase, a repurchase or a cancellation."""
    return with_purchase_class(purchase_rows(sales, hot_customers)).select(
        *PURCHASE_FACT.names
    )
