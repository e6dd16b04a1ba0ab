"""Check the physical plans of the most performance-critical queries."""

import re

from fareledger import purchase_fact
from fareledger.operators import bookings, cancellations, history, quality, reporting
from fareledger.session import settings
from fareledger.sources import tables
from fareledger.sources.scratch import materialize
from tests.support import get_physical_plan


def test_fact_uses_one_scan_one_shuffle_one_sort_and_no_join(spark, sample_dir):
    plan = get_physical_plan(purchase_fact(tables.sales(spark, sample_dir)))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort [")] == [
        1,
        1,
        1,
    ]
    assert "Join" not in plan and "Python" not in plan


def test_hot_keys_add_one_pruned_scan_and_one_broadcast(
    spark, odd_dir, split_keys, monkeypatch
):
    materialized_plans = []

    def materialize_spy(df, label):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        final_plan = get_physical_plan(purchase_fact(tables.sales(spark, odd_dir)))
    assert [
        plan.count("ticket_sales.parquet") for plan in (*materialized_plans, final_plan)
    ] == [1, 1]
    assert re.search(
        r"PushedFilters: [^\n]*(In|EqualTo)\(customer_id", materialized_plans[0]
    )
    assert final_plan.count("Join") == final_plan.count("BroadcastExchange") == 1


def test_match_cancellations_uses_one_shuffle_and_no_join(spark, sample_dir):
    plan = get_physical_plan(
        cancellations.match_cancellations(tables.sales(spark, sample_dir))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_null_profile_scans_once(spark, sample_dir):
    plan = get_physical_plan(quality.profile_nulls(tables.sales(spark, sample_dir)))
    assert plan.count("FileScan") == 1


def test_year_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        reporting.filter_since_year(tables.sales(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(purchase_date,2024-01-01)" in plan


def test_customer_totals_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(bookings.customer_totals(tables.sales(spark, sample_dir)))
    assert (
        "ReadSchema: struct<customer_id:bigint,booking_ref:string,sale_status:string>"
        in plan
    )
