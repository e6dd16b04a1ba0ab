"""Data-quality queries for the sales, customer and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareledger.operators import classification, cleaning, quality, repair
from fareledger.sources import tables


def null_profile_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type and null count of each sales column before cleaning."""
    return quality.profile_nulls(tables.sales(spark, sf_dir))


def null_profile_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type and null count of each customer column before cleaning."""
    return quality.profile_nulls(tables.customers(spark, sf_dir))


def audit_filled_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose missing age was filled with a placeholder."""
    return cleaning.get_filled_rows(
        cleaning.customer_dim(tables.customers(spark, sf_dir)), "age"
    )


def audit_filled_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales whose destination is the missing-value placeholder after cleaning."""
    cleaned_sales = cleaning.fill_destination(tables.sales(spark, sf_dir))
    return cleaning.get_filled_rows(cleaned_sales, "destination")


def repeated_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate sale ids (which inflate counts) and customer ids (which fan out report rows)."""

    def find_duplicates(dataset: str, df: DataFrame, key: str) -> DataFrame:
        return quality.find_duplicate_keys(df, key).select(
            lit(dataset).alias("dataset"), "*"
        )

    return find_duplicates("sales", tables.sales(spark, sf_dir), "sale_id").unionByName(
        find_duplicates("customers", tables.customers(spark, sf_dir), "customer_id")
    )


def sales_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sales that violate the integrity assumptions of the classification and the report."""
    return quality.audit_integrity(
        tables.sales(spark, sf_dir), tables.customers(spark, sf_dir)
    )


def fact_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile monthly ticket counts between the raw sales and the fact table."""
    sales = tables.sales(spark, sf_dir)
    return quality.reconcile_fact(sales, classification.purchase_fact(sales))


def unclassified_purchase_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unclassified fact row with the reason it has no purchase class."""
    return quality.explain_unclassified_rows(
        classification.build_purchase_rollup(tables.sales(spark, sf_dir))
    )


def destination_spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each destination spelling to its most frequent variant."""
    return quality.build_canonical_spelling_map(tables.sales(spark, sf_dir))


def repaired_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated sales with normalised codes, destination spellings and month labels."""
    return repair.repair_sales(tables.sales(spark, sf_dir))


def repair_class_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how repairing the sales would change the size of each purchase class."""
    return repair.compute_repair_impact(tables.sales(spark, sf_dir))


def feed_delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute delivery lag and duplicate delivery counts for each day's sale records."""
    return quality.compute_delivery_lag(tables.read_sales_feed(spark, sf_dir))
