"""Queries that apply the change feeds to stored tables, in batches or as streams.

Each query writes its tables to a new scratch directory and replays the feed in batches. Streaming
jobs are stopped after every batch and resumed from their checkpoints.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from fareledger import schema
from fareledger.incremental.fact import FactTable
from fareledger.incremental.live import LiveWarehouse
from fareledger.incremental.records import SalesTable
from fareledger.operators import changes
from fareledger.operators.classification import purchase_fact
from fareledger.operators.cleaning import customer_dim
from fareledger.operators.csv_quality import faulty_lines
from fareledger.operators.reporting import FIRST_REPORT_YEAR, purchase_report
from fareledger.sources import tables
from fareledger.sources.csv import SALES_CSV, parse_lines
from fareledger.sources.landing import land_files, read_lines
from fareledger.sources.scratch import materialized, new_scratch_path
from fareledger.sources.warehouse import (
    CUSTOMER_TABLE,
    FACT_TABLE,
    Table,
    Warehouse,
    resolve_warehouse,
    create_scratch_warehouse,
)
from fareledger.streaming.ingest import ResendFilter, SalesCsvIngest
from fareledger.streaming.job import StreamJob
from fareledger.streaming.ledger import ClassChangeNotices, LiveFact, LiveTotals
from fareledger.streaming.monitors import (
    DailyClose,
    HourlyAgeBandSales,
    QuickCancellations,
)
from fareledger.streaming.replay import (
    replay,
    waves_by_arrival,
    split_by_hash,
    split_by_range,
)

AGE_BAND_HISTORY_TABLE = Table(
    "age_band_history",
    schema.columns(
        customer_id=LongType(),
        version_no=IntegerType(),
        age_band=StringType(),
        valid_from=TimestampNTZType(),
        valid_to=TimestampNTZType(),
    ),
)


def upsert_sales_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the sales table and return each row with its source delivery ID."""
    sales_table = SalesTable(spark, new_scratch_path(spark, "sales"))
    sales_table.start_from(tables.sales(spark, sf_dir))
    for batch in waves_by_arrival(tables.read_sales_feed(spark, sf_dir)):
        sales_table.apply(batch)
    return sales_table.read().drop("recorded_at")


def upsert_customer_dim(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the customer dimension, upsert signups and profile updates, and return it."""
    warehouse = resolve_warehouse(spark, database)
    warehouse.publish(CUSTOMER_TABLE, customer_dim(tables.customers(spark, sf_dir)))
    live_warehouse = LiveWarehouse(warehouse)
    for batch in waves_by_arrival(tables.read_customer_feed(spark, sf_dir)):
        live_warehouse.apply_customers(batch)
    return warehouse.read(CUSTOMER_TABLE)


def build_report_from_warehouse(
    spark: SparkSession,
    database: str,
    first_year: int = FIRST_REPORT_YEAR,
    location: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the purchase report from the stored fact and customer tables, without reading sales."""
    warehouse = Warehouse(spark, database, location, file_format)
    for table in (FACT_TABLE, CUSTOMER_TABLE):
        warehouse.require_loaded(table)
    LiveWarehouse(warehouse).register()
    return purchase_report(
        warehouse.read(FACT_TABLE), warehouse.read(CUSTOMER_TABLE), first_year
    )


def warehouse_refresh_and_report(
    spark: SparkSession,
    sf_dir: str,
    database: str | None = None,
    first_year: int = FIRST_REPORT_YEAR,
) -> DataFrame:
    """Publish both tables, apply both feeds to them in batches, and report without reloading."""
    warehouse = resolve_warehouse(spark, database)
    sales = tables.sales(spark, sf_dir)
    live_warehouse = LiveWarehouse.load(
        warehouse, sales, customer_dim(tables.customers(spark, sf_dir))
    )
    for batch in waves_by_arrival(tables.read_sales_feed(spark, sf_dir)):
        live_warehouse.apply_sales(sales, batch)
    for batch in waves_by_arrival(tables.read_customer_feed(spark, sf_dir)):
        live_warehouse.apply_customers(batch)
    return build_report_from_warehouse(spark, warehouse.database, first_year)


def withdraw_loaded_file(
    spark: SparkSession,
    sf_dir: str,
    file_name: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load all sales files, roll one back, and return the fact table.

    ``file_name`` defaults to the file with the most invalid lines.
    """
    lines = tables.read_sales_lines(spark, sf_dir)
    warehouse = resolve_warehouse(spark, database)
    if file_name is None:
        error_counts = faulty_lines(lines, SALES_CSV).groupBy("file_name").count()
        worst_file = error_counts.orderBy(desc("count"), "file_name").first()
        file_name = worst_file and worst_file.file_name
    with materialized(parse_lines(lines, SALES_CSV, "file_name")) as sales:
        warehouse.publish(FACT_TABLE, purchase_fact(sales))
        if file_name is not None:
            LiveWarehouse(warehouse).withdraw_file(sales, file_name)
    return warehouse.read(FACT_TABLE)


def refresh_fact(
    store: str, starting_sales: DataFrame, batches: Iterable[DataFrame]
) -> DataFrame:
    """Apply feed batches to the sales and fact tables under ``store`` and return the fact table.

    The first run initializes the store from ``starting_sales``. Later runs first complete any work
    left by an interrupted run. Reapplying a batch is a no-op.
    """
    spark = starting_sales.sparkSession
    sales_table = SalesTable(spark, f"{store}/sales")
    fact_table = FactTable(spark, f"{store}/fact")
    sales_table.start_from(starting_sales)
    fact_table.follow(sales_table)
    for batch in batches:
        sales_table.apply(batch)
        fact_table.follow(sales_table)
    return fact_table.fact()


def incremental_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored fact table, reclassifying only the customers affected by each batch."""
    batches = waves_by_arrival(tables.read_sales_feed(spark, sf_dir))
    return refresh_fact(
        new_scratch_path(spark, "ledger"), tables.sales(spark, sf_dir), batches
    )


def customer_age_band_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store customer age bands as SCD Type 2, preserving history that an overwrite would lose."""
    history = changes.build_age_band_history(
        tables.customers(spark, sf_dir), tables.read_customer_feed(spark, sf_dir)
    )
    return create_scratch_warehouse(spark).publish(AGE_BAND_HISTORY_TABLE, history)


def age_band_at_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each sale to its buyer's age band as of the purchase date and their current band."""
    latest_updates = changes.get_latest_deliveries(
        tables.read_sales_feed(spark, sf_dir), "sale_id"
    )
    sales = tables.sales(spark, sf_dir).select(
        "sale_id", "customer_id", "purchase_date"
    )
    history = changes.build_age_band_history(
        tables.customers(spark, sf_dir), tables.read_customer_feed(spark, sf_dir)
    )
    current_sales = changes.upsert_records(sales, latest_updates, "sale_id")
    return changes.with_age_band_at_purchase(current_sales, history)


def purchase_class_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact rows that the feed inserts, deletes, reclassifies or recounts."""
    return changes.compute_fact_changes(
        tables.sales(spark, sf_dir), tables.read_sales_feed(spark, sf_dir)
    )


def _replay_sales_feed(job: StreamJob, sf_dir: str) -> DataFrame:
    return replay(job, waves_by_arrival(tables.read_sales_feed(job.spark, sf_dir)))


def stream_sales_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each sales file once, as it arrives, and return the cleaned ticket table."""
    job = SalesCsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    landing_dir = new_scratch_path(spark, "landing")
    for batch in split_by_hash(tables.read_sales_lines(spark, sf_dir), ["file_name"]):
        land_files(batch, landing_dir)
        job.run(read_lines(spark.readStream, landing_dir))
    return job.result()


def stream_drop_resent_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the sales feed by dropping redelivered records."""
    return _replay_sales_feed(
        ResendFilter(spark, new_scratch_path(spark, "resends")), sf_dir
    )


def stream_purchase_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table from scratch by streaming all ticket rows in ``sale_id`` order."""
    sales = tables.sales(spark, sf_dir)
    job = LiveFact(spark, new_scratch_path(spark, "live-fact"))
    return replay(job, split_by_range(sales, sales["sale_id"]))


def stream_customer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's totals after streaming new sales, cancellations and corrections."""
    job = LiveTotals(
        spark, new_scratch_path(spark, "live-totals"), tables.sales(spark, sf_dir)
    )
    return _replay_sales_feed(job, sf_dir)


def stream_class_change_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a notification for marketing whenever a streamed sale changes a purchase's class."""
    job = ClassChangeNotices(
        spark, new_scratch_path(spark, "notices"), tables.sales(spark, sf_dir)
    )
    return _replay_sales_feed(job, sf_dir)


def stream_hourly_age_band_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count approvals and cancellations in the feed per hour and age band."""
    job = HourlyAgeBandSales(
        spark, new_scratch_path(spark, "hourly"), tables.customers(spark, sf_dir)
    )
    return _replay_sales_feed(job, sf_dir)


def stream_quick_cancellations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bookings cancelled within an hour of approval, a sign of checkout issues or abuse."""
    return _replay_sales_feed(
        QuickCancellations(spark, new_scratch_path(spark, "alerts")), sf_dir
    )


def stream_daily_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily sales totals with a 06:00 next-day cutoff and count late-arriving rows."""
    return _replay_sales_feed(
        DailyClose(spark, new_scratch_path(spark, "daily-close")), sf_dir
    )
