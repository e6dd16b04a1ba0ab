"""Destination queries: daily sales, distinct buyers and co-purchase patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType, StringType

from fareledger.operators import baskets, networks, sketches, trends
from fareledger.schema import columns
from fareledger.sources import tables
from fareledger.sources.warehouse import Table, create_scratch_warehouse

BUYER_SKETCH_TABLE = Table(
    "buyer_sketches",
    columns(destination=StringType(), month_start=DateType(), buyers=BinaryType()),
)


def daily_ticket_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily net tickets per destination with 7-day, 28-day and year-to-date totals."""
    return trends.compute_daily_ticket_trend(tables.sales(spark, sf_dir))


def cancellation_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect days when a destination's cancellations far exceed its trailing 28-day baseline."""
    return trends.detect_cancellation_spikes(tables.sales(spark, sf_dir))


def frequent_destination_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find destination pairs and triples often bought by the same customers, for cross-selling."""
    return baskets.find_frequent_destination_sets(tables.sales(spark, sf_dir))


def destination_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute destination PageRank over transitions between customers' consecutive purchases."""
    return networks.compute_destination_page_rank(tables.sales(spark, sf_dir))


def approx_distinct_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch per destination and month, then estimate distinct buyers at every grain."""
    monthly_sketches = sketches.build_buyer_sketches(tables.sales(spark, sf_dir))
    return sketches.distinct_buyers(
        create_scratch_warehouse(spark).publish(BUYER_SKETCH_TABLE, monthly_sketches)
    )
