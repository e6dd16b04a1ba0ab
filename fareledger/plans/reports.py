"""The purchase report and related dashboard summaries."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.operators import reporting
from fareledger.operators.classification import purchase_fact
from fareledger.operators.cleaning import customer_dim
from fareledger.operators.history import find_hot_customers
from fareledger.operators.reporting import FIRST_REPORT_YEAR
from fareledger.sources import tables


def purchase_report(
    spark: SparkSession, sf_dir: str, first_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Build the main report: classified purchases since ``first_year``, with customer age bands."""
    sales = tables.sales(spark, sf_dir)
    dim = customer_dim(tables.customers(spark, sf_dir))
    hot_keys = find_hot_customers(sales)
    return reporting.purchase_report(
        purchase_fact(sales, hot_keys), dim, first_year, hot_keys
    )


def purchases_since_year(
    spark: SparkSession, sf_dir: str, first_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Return fact rows from ``first_year`` onward, classified using the full history."""
    return reporting.filter_since_year(
        purchase_fact(tables.sales(spark, sf_dir)), first_year
    )


def fact_with_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all fact rows, including those with a null date, with the customer's age band."""
    sales = tables.sales(spark, sf_dir)
    dim = customer_dim(tables.customers(spark, sf_dir))
    hot_keys = find_hot_customers(sales)
    return reporting.with_customer_age_band(
        purchase_fact(sales, hot_keys), dim, hot_keys
    )


def report_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the report by age band, purchase type and class, with all cube subtotals."""
    return reporting.compute_report_subtotals(purchase_report(spark, sf_dir))


def top_destinations_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten best-selling destinations for each age band in the report."""
    return reporting.get_top_destinations_by_age_band(purchase_report(spark, sf_dir))


def monthly_class_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly mix of purchase classes with a year-over-year comparison."""
    return reporting.compute_monthly_class_mix(
        purchase_fact(tables.sales(spark, sf_dir))
    )


def destination_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare destinations by new customers, repeat purchases and cancellations."""
    return reporting.build_destination_scorecard(
        purchase_fact(tables.sales(spark, sf_dir))
    )
