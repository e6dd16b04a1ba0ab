"""End-to-end warehouse load from landed CSV files to the report, plus a query for each stage."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count_if, isnull

from fareledger.functions.tickets import APPROVED, CANCELED
from fareledger.operators import classification, cleaning, csv_quality, reporting
from fareledger.sources import tables
from fareledger.sources.csv import (
    CUSTOMERS_CSV,
    SALES_CSV,
    CsvLayout,
    read_csv,
    read_csv_by_header,
)
from fareledger.sources.landing import land_files, read_numbered_lines, require_landed
from fareledger.sources.scratch import (
    Workspace,
    materialize,
    new_scratch_path,
    workspace,
)
from fareledger.sources.versions import VersionedFolder
from fareledger.sources.warehouse import (
    CUSTOMER_TABLE,
    FACT_TABLE,
    Warehouse,
    resolve_warehouse,
)

log = logging.getLogger(__name__)

CsvReader = Callable[[SparkSession, str, CsvLayout], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """The report built from the published tables, and each input's column types and null counts."""

    report: DataFrame
    profiles: dict[str, list[Row]]


def _write_and_profile(
    dataset: str, rows: DataFrame, work: Workspace
) -> tuple[DataFrame, list[Row]]:
    """Materialize ``rows``, profiling each column's type and null count during the write."""
    null_count_exprs = {name: count_if(isnull(name)) for name in rows.columns}
    stored_df, null_counts = work.store_measured(rows, **null_count_exprs)
    profile = [
        Row(column_name=name, data_type=data_type, null_count=null_counts[name])
        for name, data_type in rows.dtypes
    ]
    for column_profile in profile:
        log.info("%s.%s (%s): %d nulls", dataset, *column_profile)
    return stored_df, profile


def load_warehouse(
    spark: SparkSession,
    sales_path: str,
    customers_path: str,
    database: str,
    first_year: int = reporting.FIRST_REPORT_YEAR,
    *,
    location: str | None = None,
    file_format: str = "parquet",
    read: CsvReader = read_csv_by_header,
    approved_status: str = APPROVED,
    canceled_status: str = CANCELED,
) -> LoadResult:
    """Read both CSV inputs, classify every purchase, replace both tables and build the report.

    Column order and line endings are detected per file; pass ``read=read_csv`` for exports known
    to match the declared layout. No table is modified unless both inputs have landed and all their
    headers are valid. The CSV is parsed once and staged in scratch storage, so later passes benefit
    from column pruning. The load is idempotent and safe to rerun after success or failure.
    """
    for path in (sales_path, customers_path):
        require_landed(spark, path)
    sales = read(spark, sales_path, SALES_CSV)
    customers = read(spark, customers_path, CUSTOMERS_CSV)
    warehouse = Warehouse(spark, database, location, file_format)
    profiles = {}
    with workspace(spark) as staging:
        sales, profiles["sales"] = _write_and_profile("sales", sales, staging)
        customers, profiles["customers"] = _write_and_profile(
            "customers", customers, staging
        )
        sales = cleaning.normalise_statuses(sales, approved_status, canceled_status)
        fact = warehouse.publish(FACT_TABLE, classification.purchase_fact(sales))
        dim = warehouse.publish(CUSTOMER_TABLE, cleaning.customer_dim(customers))
    return LoadResult(reporting.purchase_report(fact, dim, first_year), profiles)


@dataclass(frozen=True)
class LandingAuditResult:
    """Per-file audit results returned by ``check_landing``."""

    manifest: DataFrame
    column_types: DataFrame
    faults_per_file: DataFrame


def quarantine(malformed_lines: DataFrame, folder: str) -> DataFrame:
    """Write malformed lines to a new versioned subfolder for later repair and read them back."""
    spark = malformed_lines.sparkSession
    versions = VersionedFolder(spark, folder)
    version_path = versions.write(versions.latest() + 1, malformed_lines)
    return spark.read.schema(malformed_lines.schema).parquet(version_path)


def check_landing(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    quarantine_folder: str,
    line_ending: str = "\n",
) -> LandingAuditResult:
    """Audit the files at ``path`` before loading and quarantine any malformed lines."""
    require_landed(spark, path)
    lines = materialize(read_numbered_lines(spark, path, line_ending), "lines")
    malformed_lines = quarantine(
        csv_quality.faulty_lines(lines, layout), quarantine_folder
    )
    return LandingAuditResult(
        csv_quality.file_manifest(lines, layout),
        csv_quality.infer_column_types(lines, layout),
        malformed_lines.groupBy("file_name", "fault").count(),
    )


def _land_in_scratch(lines: DataFrame) -> str:
    folder = new_scratch_path(lines.sparkSession, "landing")
    land_files(lines, folder)
    return folder


def warehouse_load_from_csv(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Restore the archived CSV files, run the full warehouse load and return its report."""
    sales_path = _land_in_scratch(tables.read_sales_lines(spark, sf_dir))
    customers_path = _land_in_scratch(tables.read_customer_lines(spark, sf_dir))
    target = resolve_warehouse(spark, database)
    return load_warehouse(
        spark,
        sales_path,
        customers_path,
        target.database,
        location=target.location,
        read=read_csv,
    ).report


def ingest_sales_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived sales files and parse them into typed ticket rows."""
    return read_csv(
        spark, _land_in_scratch(tables.read_sales_lines(spark, sf_dir)), SALES_CSV
    )


def ingest_customers_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived customer files and parse them into typed customer rows."""
    return read_csv(
        spark,
        _land_in_scratch(tables.read_customer_lines(spark, sf_dir)),
        CUSTOMERS_CSV,
    )


def _audit_sales_and_customers(
    spark: SparkSession, sf_dir: str, audit: csv_quality.Audit
) -> DataFrame:
    sales_audit = audit(tables.read_sales_lines(spark, sf_dir), SALES_CSV)
    return sales_audit.unionByName(
        audit(tables.read_customer_lines(spark, sf_dir), CUSTOMERS_CSV)
    )


def landing_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the landed files with their sizes and row counts."""
    return _audit_sales_and_customers(spark, sf_dir, csv_quality.file_manifest)


def infer_csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's column types to detect drift from the declared schema."""
    return _audit_sales_and_customers(spark, sf_dir, csv_quality.infer_column_types)


def csv_faulty_lines(
    spark: SparkSession, sf_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that would load with lost or misaligned values."""
    malformed_lines = _audit_sales_and_customers(
        spark, sf_dir, csv_quality.faulty_lines
    )
    return quarantine(
        malformed_lines, quarantine_folder or new_scratch_path(spark, "quarantine")
    )


def publish_purchase_fact(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Classify all sales, replace the fact table and read it back."""
    fact = classification.purchase_fact(tables.sales(spark, sf_dir))
    return resolve_warehouse(spark, database).publish(FACT_TABLE, fact)


def publish_customer_dim(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Clean all customer records, replace the customer dimension table and read it back."""
    dim = cleaning.customer_dim(tables.customers(spark, sf_dir))
    return resolve_warehouse(spark, database).publish(CUSTOMER_TABLE, dim)
