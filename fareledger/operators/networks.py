"""Graph analysis of sales: customers linked by shared bookings, and destination transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, struct

from fareledger.functions.tickets import APPROVED, has_status, all_not_null
from fareledger.operators.graphs import connected_components, page_rank
from fareledger.operators.groups import WindowedGroups, apply_per_group, with_totals
from fareledger.operators.history import find_hot_customers
from fareledger.operators.skew import find_hot_keys
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY
from fareledger.sources.scratch import materialize


def find_linked_customer_groups(sales: DataFrame) -> DataFrame:
    """Group customers that share booking references, directly or transitively.

    The group id is the smallest customer id in the group. Each customer is linked only to the
    smallest id on the same reference, so a reference shared by n customers produces n - 1 edges.
    """
    bookings = sales.filter(all_not_null(*BOOKING_KEY)).select(*BOOKING_KEY)
    edges = with_totals(
        bookings, find_hot_keys(bookings, ["booking_ref"]), target=F.min("customer_id")
    ).withColumnRenamed("customer_id", "source")
    members = connected_components(edges).toDF("customer_id", "group_id")
    with_sizes = with_totals(
        members, find_hot_keys(members, ["group_id"]), group_size=count("*")
    )
    return (
        sales.filter(all_not_null(*CUSTOMER_KEY))
        .select(*CUSTOMER_KEY)
        .distinct()
        .join(with_sizes, list(CUSTOMER_KEY), "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def count_destination_transitions(sales: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions between a customer's consecutive bookings.

    A booking's destination is that of its first approved ticket. Self-transitions are excluded.
    """
    tickets = sales.filter(
        has_status(APPROVED)
        & all_not_null(*BOOKING_KEY, "purchase_date", "destination")
    )

    def build_transitions(df: DataFrame, groups: WindowedGroups) -> DataFrame:
        bookings = (
            df.groupBy(*BOOKING_KEY)
            .agg(
                F.min(struct("purchase_date", "sale_id", "destination")).alias("first")
            )
            .select(
                *BOOKING_KEY,
                "first.purchase_date",
                col("first.destination").alias("target")
            )
        )
        return groups.with_previous(
            bookings, "source", "target", ("purchase_date", "booking_ref")
        )

    return (
        apply_per_group(tickets, find_hot_customers(sales), build_transitions)
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_destination_page_rank(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the destination transition graph. Scores sum to 1."""
    transitions = materialize(count_destination_transitions(sales), "moves")
    zero = lit(0).cast("bigint")
    endpoint_weights = stack(lit(2), "target", "weight", zero, "source", zero, "weight")
    return (
        transitions.select(endpoint_weights.alias("node", "moves_in", "moves_out"))
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        .join(page_rank(transitions, damping), "node")
        .withColumnRenamed("node", "destination")
    )
