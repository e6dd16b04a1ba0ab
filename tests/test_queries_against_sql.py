"""Compare every query expressible in SQL against its DuckDB reference result."""

import pytest

from fareledger.plans import (
    audits,
    audits_sql,
    customers,
    customers_sql,
    destinations,
    destinations_sql,
    feeds,
    feeds_sql,
    lifecycle,
    lifecycle_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    loading.warehouse_load_from_csv: loading_sql.REPORT_FROM_CSV,
    loading.ingest_sales_csv: loading_sql.INGESTED_SALES,
    loading.ingest_customers_csv: loading_sql.INGESTED_CUSTOMERS,
    loading.landing_manifest: loading_sql.LANDING_MANIFEST,
    loading.infer_csv_column_types: loading_sql.INFERRED_COLUMN_TYPES,
    loading.csv_faulty_lines: loading_sql.FAULTY_LINES,
    loading.publish_purchase_fact: lifecycle_sql.PURCHASE_FACT,
    loading.publish_customer_dim: lifecycle_sql.CUSTOMER_DIMENSION,
    lifecycle.age_band: lifecycle_sql.AGE_BAND,
    lifecycle.fill_missing_age: lifecycle_sql.FILL_MISSING_AGE,
    lifecycle.customer_dimension: lifecycle_sql.CUSTOMER_DIMENSION,
    lifecycle.fill_missing_destination: lifecycle_sql.FILL_MISSING_DESTINATION,
    lifecycle.leg_counts: lifecycle_sql.LEG_COUNTS,
    lifecycle.leg_counts_attached: lifecycle_sql.LEG_COUNTS_ATTACHED,
    lifecycle.ticket_counts: lifecycle_sql.TICKET_COUNTS,
    lifecycle.purchase_sequence: lifecycle_sql.PURCHASE_SEQUENCE,
    lifecycle.first_sale_per_customer: lifecycle_sql.FIRST_SALE_PER_CUSTOMER,
    lifecycle.first_booking_refs: lifecycle_sql.FIRST_BOOKING_REFS,
    lifecycle.first_purchase_flag: lifecycle_sql.FIRST_PURCHASE_FLAG,
    lifecycle.approved_per_booking: lifecycle_sql.APPROVED_PER_BOOKING,
    lifecycle.canceled_per_booking: lifecycle_sql.CANCELED_PER_BOOKING,
    lifecycle.booking_balance: lifecycle_sql.BOOKING_BALANCE,
    lifecycle.booking_outcomes: lifecycle_sql.BOOKING_OUTCOMES,
    lifecycle.customer_totals: lifecycle_sql.CUSTOMER_TOTALS,
    lifecycle.total_purchases_attached: lifecycle_sql.TOTAL_PURCHASES_ATTACHED,
    lifecycle.purchase_rollup: lifecycle_sql.PURCHASE_ROLLUP,
    lifecycle.purchase_classification: lifecycle_sql.PURCHASE_FACT,
    lifecycle.sql_customer_ticket_totals: lifecycle_sql.CUSTOMER_TICKET_TOTALS,
    lifecycle.sql_purchase_timeline: lifecycle_sql.PURCHASE_TIMELINE,
    lifecycle.sql_distinct_totals: lifecycle_sql.DISTINCT_TOTALS,
    reports.purchase_report: reports_sql.PURCHASE_REPORT,
    reports.purchases_since_year: reports_sql.PURCHASES_SINCE_YEAR,
    reports.fact_with_age_band: reports_sql.FACT_WITH_AGE_BAND,
    reports.report_subtotals: reports_sql.REPORT_SUBTOTALS,
    reports.top_destinations_by_age_band: reports_sql.TOP_DESTINATIONS_BY_AGE_BAND,
    reports.monthly_class_mix: reports_sql.MONTHLY_CLASS_MIX,
    reports.destination_scorecard: reports_sql.DESTINATION_SCORECARD,
    audits.null_profile_sales: audits_sql.NULL_PROFILE_SALES,
    audits.null_profile_customers: audits_sql.NULL_PROFILE_CUSTOMERS,
    audits.audit_filled_age: audits_sql.FILLED_AGES,
    audits.audit_filled_destination: audits_sql.FILLED_DESTINATIONS,
    audits.repeated_key_audit: audits_sql.REPEATED_KEYS,
    audits.sales_integrity_audit: audits_sql.SALES_INTEGRITY,
    audits.fact_reconciliation: audits_sql.FACT_RECONCILIATION,
    audits.unclassified_purchase_reasons: audits_sql.UNCLASSIFIED_PURCHASE_REASONS,
    audits.feed_delivery_lag: audits_sql.FEED_DELIVERY_LAG,
    destinations.daily_ticket_trend: destinations_sql.DAILY_TICKET_TREND,
    destinations.cancellation_spikes: destinations_sql.CANCELLATION_SPIKES,
    destinations.frequent_destination_sets: destinations_sql.FREQUENT_DESTINATION_SETS,
    customers.cancellation_matching: customers_sql.CANCELLATION_MATCHING,
    customers.rebooking_after_cancellation: customers_sql.REBOOKING_AFTER_CANCELLATION,
    customers.first_cancellation_recovery: customers_sql.FIRST_CANCELLATION_RECOVERY,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.signup_conversion: customers_sql.SIGNUP_CONVERSION,
    customers.monthly_customer_flows: customers_sql.MONTHLY_CUSTOMER_FLOWS,
    customers.month_end_customer_stages: customers_sql.MONTH_END_CUSTOMER_STAGES,
    customers.rolling_active_customers: customers_sql.ROLLING_ACTIVE_CUSTOMERS,
    customers.repurchase_intervals: customers_sql.REPURCHASE_INTERVALS,
    customers.approx_repurchase_gap_quantiles: customers_sql.REPURCHASE_GAP_QUANTILES,
    customers.repurchase_survival: customers_sql.REPURCHASE_SURVIVAL,
    customers.customer_value_scores: customers_sql.CUSTOMER_VALUE_SCORES,
    customers.customer_concentration: customers_sql.CUSTOMER_CONCENTRATION,
    feeds.upsert_sales_feed: feeds_sql.MERGED_SALES,
    feeds.upsert_customer_dim: feeds_sql.MERGED_CUSTOMER_DIMENSION,
    feeds.incremental_fact_refresh: feeds_sql.MERGED_PURCHASE_FACT,
    feeds.customer_age_band_history: feeds_sql.AGE_BAND_HISTORY,
    feeds.purchase_class_changes: feeds_sql.PURCHASE_CLASS_CHANGES,
    feeds.stream_sales_csv_ingest: feeds_sql.CLEANED_CSV_SALES,
    feeds.stream_drop_resent_sales: feeds_sql.FEED_WITHOUT_RESENDS,
    feeds.stream_purchase_fact: lifecycle_sql.PURCHASE_FACT,
    feeds.stream_customer_totals: feeds_sql.MERGED_CUSTOMER_TOTALS,
    feeds.stream_hourly_age_band_sales: feeds_sql.HOURLY_AGE_BAND_SALES,
    feeds.stream_quick_cancellations: feeds_sql.QUICK_CANCELLATIONS,
    feeds.stream_daily_close: feeds_sql.DAILY_CLOSE,
    feeds.warehouse_refresh_and_report: feeds_sql.REFRESHED_REPORT,
    feeds.withdraw_loaded_file: feeds_sql.FACT_WITHOUT_FAULTIEST_FILE,
    feeds.age_band_at_purchase: feeds_sql.AGE_BAND_AT_PURCHASE,
    lifecycle.sql_step_views: lifecycle_sql.STEP_VIEWS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, split_keys, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])
