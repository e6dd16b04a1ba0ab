"""Null filling and age banding. Apart from deduplication, no rows are added, dropped or merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fareledger.functions.labels import NOT_INFORMED, age_band, fill_null_label
from fareledger.functions.tickets import APPROVED, CANCELED, has_status, all_not_null
from fareledger.schema import CUSTOMER_KEY


def fill_missing(df: DataFrame, column: str, label: str = NOT_INFORMED) -> DataFrame:
    """Cast a column to string and replace nulls with ``label``."""
    return df.withColumn(column, fill_null_label(col(column), label))


def get_filled_rows(df: DataFrame, column: str, label: str = NOT_INFORMED) -> DataFrame:
    """Return the cleaned rows where ``column`` equals the fill label, to validate a fill."""
    return df.filter(col(column) == label)


def fill_destination(sales: DataFrame) -> DataFrame:
    """Fill null destinations with a placeholder so those sales can still be grouped into legs."""
    return fill_missing(sales, "destination")


def normalise_statuses(sales: DataFrame, approved: str, canceled: str) -> DataFrame:
    """Map a source's approved and cancelled statuses to canonical values; others become null."""
    status = when(has_status(approved), APPROVED).when(has_status(canceled), CANCELED)
    return sales.withColumn("sale_status", status)


def with_age_band(customers: DataFrame) -> DataFrame:
    """Add ``age_band`` from the numeric ``age``."""
    return customers.withColumn("age_band", age_band(col("age")))


def customer_dim(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: every record with its age band, and its age as a string."""
    return fill_missing(with_age_band(customers), "age")


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per non-null customer key, with the earliest signup date and maximum age.

    Join this instead of the raw records wherever duplicate ids must not cause join fan-out.
    """
    return (
        customers.filter(all_not_null(*CUSTOMER_KEY))
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min("signup_date").alias("signup_date"), F.max("age").alias("age"))
    )
