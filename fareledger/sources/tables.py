"""Readers for the source tables, each stored as ``<folder>/<name>.parquet``.

Schemas are explicit, so opening a table does not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger import schema


def _read_table(
    spark: SparkSession, folder: str, name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{folder}/{name}.parquet")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ticket_sales``: one row per ticket sale record, typed but not cleaned."""
    return _read_table(spark, folder, "ticket_sales", schema.SALES)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``buyers``: one row per customer record."""
    return _read_table(spark, folder, "buyers", schema.CUSTOMERS)


def read_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ticket_feed``: one row per delivery of a new or corrected sale record."""
    return _read_table(spark, folder, "ticket_feed", schema.SALES_FEED)


def read_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``buyer_feed``: one row per delivery of a new or updated customer record."""
    return _read_table(spark, folder, "buyer_feed", schema.CUSTOMER_FEED)


def read_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ticket_csv_lines``: the archived sales CSV files, one row per line."""
    return _read_table(spark, folder, "ticket_csv_lines", schema.CSV_LINES)


def read_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``buyer_csv_lines``: the archived customer CSV files, one row per line."""
    return _read_table(spark, folder, "buyer_csv_lines", schema.CSV_LINES)
