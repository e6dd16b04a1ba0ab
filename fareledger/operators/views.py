"""Temporary views that expose the three ticket-level classification steps to SQL analysts."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.functions.tickets import status_flags
from fareledger.operators.cleaning import fill_destination
from fareledger.operators.groups import WindowedGroups
from fareledger.operators.history import find_hot_customers, with_history
from fareledger.operators.legs import place_ticket_counts, with_ticket_counts
from fareledger.schema import LEG_KEY

TICKET_COUNTS_VIEW = "sales_with_ticket_counts"
FIRST_PURCHASE_VIEW = "sales_with_first_purchase"
TOTAL_PURCHASES_VIEW = "sales_with_total_purchases"

_ADDED_COLUMNS = {
    TICKET_COUNTS_VIEW: ("approved_tickets", "canceled_tickets"),
    FIRST_PURCHASE_VIEW: ("is_first_purchase",),
    TOTAL_PURCHASES_VIEW: ("total_purchases",),
}


def register_step_views(sales: DataFrame) -> None:
    """Register the three temporary views, each adding columns to the previous one.

    The views share one plan with a single shuffle for non-hot customers. Spark prunes any columns
    that a query does not use.
    """
    enriched_sales = with_history(
        fill_destination(sales).withColumns(status_flags()),
        find_hot_customers(sales),
        prepare=lambda tickets: place_ticket_counts(tickets, WindowedGroups(LEG_KEY)),
        prepare_busy=with_ticket_counts,
    )
    view_columns = sales.columns
    for view_name, added_columns in _ADDED_COLUMNS.items():
        view_columns = [*view_columns, *added_columns]
        enriched_sales.select(*view_columns).createOrReplaceTempView(view_name)


def customer_ticket_totals(spark: SparkSession) -> DataFrame:
    """Sum approved and (negative) cancelled tickets per customer from the ticket-count view."""
    return spark.sql(f"""
        SELECT customer_id,
               sum(approved_tickets) AS approved_tickets,
               sum(canceled_tickets) AS canceled_tickets
        FROM {TICKET_COUNTS_VIEW}
        GROUP BY customer_id
    """)


def purchase_timeline(spark: SparkSession) -> DataFrame:
    """Return each ticket's flag from the first-purchase view, ordered by customer and date."""
    return spark.sql(f"""
        SELECT customer_id, purchase_date, is_first_purchase
        FROM (SELECT *, spark_partition_id() AS origin FROM {FIRST_PURCHASE_VIEW})
        -- The last key lets Spark divide the tickets of one very busy day among tasks.
        ORDER BY customer_id, purchase_date, origin
    """)


def distinct_totals(spark: SparkSession) -> DataFrame:
    """Return one purchase total (possibly null) per customer from the total-purchases view."""
    return spark.sql(
        f"SELECT DISTINCT customer_id, total_purchases FROM {TOTAL_PURCHASES_VIEW}"
    )
