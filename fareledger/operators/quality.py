"""Data quality checks on the typed tables: nulls, duplicates, integrity and unclassified rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from fareledger.functions.dates import month_label, month_start, seconds_between
from fareledger.functions.text import normalize_text
from fareledger.functions.tickets import (
    APPROVED,
    CANCELED,
    has_status,
    all_not_null,
    status_flags,
    sum_or_zero,
)
from fareledger.operators.bookings import status_counts
from fareledger.operators.classification import with_purchase_class
from fareledger.operators.cleaning import deduplicate_customers
from fareledger.operators.groups import with_totals
from fareledger.operators.skew import find_hot_keys
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, PURCHASE_KEY
from fareledger.sources.scratch import materialize


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the data type and null count of every column, computed in a single pass."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(isnull(f"`{name.replace('`', '``')}`")).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys and flag whether their rows conflict or are exact duplicates."""

    def count_by_key(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .groupBy(col(key).alias("key_value"))
            .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        )

    keyed_df = df.filter(all_not_null(key))
    # Nearly all rows are distinct, so map-side aggregation would buffer an entire input split.
    return (
        find_hot_keys(keyed_df, [key])
        .route(keyed_df, ordinary=count_by_key, hot=count_by_key)
        .filter(col("row_count") > 1)
        .withColumn("is_conflict", col("distinct_rows") > 1)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("ticket_rows")))


def _run_row_checks(sales: DataFrame) -> DataFrame:
    total_rows = count("*")
    has_keys = all_not_null("sale_id", *BOOKING_KEY, "purchase_date", "purchase_type")
    month_matches = equal_null("purchase_month", month_label("purchase_date"))
    return sales.agg(
        total_rows.alias("total_rows"),
        count_if(~has_keys).alias("missing_key"),
        (total_rows - count_if(has_status(APPROVED, CANCELED))).alias("unknown_status"),
        count_if(all_not_null("purchase_date") & ~month_matches).alias(
            "month_mismatch"
        ),
    )


def _run_customer_checks(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sales with an unknown customer or a purchase date before signup.

    Sales are pre-aggregated by customer and day, which bounds the number of rows per join key.
    """
    unique_customers = deduplicate_customers(customers).withColumn(
        "is_known", lit(True)
    )
    return (
        sales.filter(all_not_null(*CUSTOMER_KEY))
        .groupBy(*CUSTOMER_KEY, "purchase_date")
        .agg(count("*").alias("ticket_rows"))
        .join(unique_customers, list(CUSTOMER_KEY), "left")
        .agg(
            _count_rows_where(isnull("is_known")).alias("unknown_customer"),
            _count_rows_where(col("purchase_date") < col("signup_date")).alias(
                "before_signup"
            ),
        )
    )


def _run_booking_checks(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(all_not_null(*BOOKING_KEY))
        .groupBy(*BOOKING_KEY)
        .agg(count("*").alias("ticket_rows"), *status_counts())
        .agg(
            _count_rows_where(col("canceled") > col("approved")).alias("over_canceled")
        )
    )


def audit_integrity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the sales violating each classification assumption. A row may fail several checks."""
    metrics = (
        _run_row_checks(sales)
        .unionByName(_run_customer_checks(sales, customers), allowMissingColumns=True)
        .unionByName(_run_booking_checks(sales), allowMissingColumns=True)
    )
    return (
        metrics.agg(*(sum_or_zero(name).alias(name) for name in metrics.columns))
        .unpivot("total_rows", None, "check_name", "failing_rows")
        .select("check_name", "failing_rows", "total_rows")
    )


def reconcile_fact(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile monthly ticket counts between the source sales and the fact table.

    Discrepancies come from legs with a null key, whose counts are unknown, and from legs that span
    months, whose counts are all assigned to one date.
    """
    flags = status_flags()
    source_counts = sales.select(
        "purchase_date",
        flags["approved"].alias("source_approved"),
        (-flags["canceled"]).alias("source_canceled"),
    )
    fact_counts = fact.select(
        "purchase_date",
        col("approved_tickets").alias("fact_approved"),
        col("canceled_tickets").alias("fact_canceled"),
    )
    combined = source_counts.unionByName(fact_counts, allowMissingColumns=True)
    gaps = {
        f"{name}_gap": col(f"source_{name}") - col(f"fact_{name}") for name in flags
    }
    return (
        combined.groupBy(month_start("purchase_date").alias("month_start"))
        .agg(*(sum_or_zero(name).alias(name) for name in combined.columns[1:]))
        .withColumns(gaps)
    )


def explain_unclassified_rows(rollup: DataFrame) -> DataFrame:
    """Return each unclassified row from ``build_purchase_rollup`` with a reason code."""
    reason = (
        when(isnull("customer_id"), "no_customer")
        .when(isnull("total_purchases"), "no_known_status")
        .when(isnull("booking_ref"), "no_booking_ref")
        .otherwise("live_leg_of_canceled_booking")
    )
    unclassified = with_purchase_class(rollup).filter(isnull("purchase_class"))
    return unclassified.select(*PURCHASE_KEY, reason.alias("reason"))


def build_canonical_spelling_map(sales: DataFrame) -> DataFrame:
    """Map each destination spelling to the most frequent one with the same normalized text."""
    spellings = materialize(
        sales.filter(all_not_null("destination"))
        .groupBy("destination")
        .agg(count("*").alias("ticket_rows"))
        .withColumn("folded", normalize_text(col("destination"))),
        "spellings",
    )
    spelling_map = with_totals(
        spellings,
        find_hot_keys(spellings, ["folded"]),
        canonical=min_by("destination", struct(-col("ticket_rows"), "destination")),
        spellings=count("*"),
    )
    return spelling_map.select(
        "destination", "folded", "canonical", "ticket_rows", "spellings"
    )


def compute_delivery_lag(feed: DataFrame) -> DataFrame:
    """Compute a feed's record count, redelivery count and delivery lag per event date.

    Lag is measured to a record's first delivery. The metrics show how long to wait for
    late-arriving data before closing a period.
    """
    record_cols = [
        name for name in feed.columns if name not in ("delivery_id", "received_at")
    ]
    lag = seconds_between(col("recorded_at"), col("first_received"))
    return (
        feed.groupBy(*record_cols)
        .agg(
            F.min("received_at").alias("first_received"), count("*").alias("deliveries")
        )
        .groupBy(col("recorded_at").cast("date").alias("recorded_on"))
        .agg(
            count("*").alias("records"),
            F.sum(col("deliveries") - 1).alias("resends"),
            count_if(lag > 5 * 60).alias("over_5_minutes"),
            count_if(lag > 6 * 3600).alias("over_6_hours"),
            count_if(lag > 24 * 3600).alias("over_1_day"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
