"""Test that sketches meet their error bounds and sampling preserves full customer histories."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from fareledger import purchase_fact
from fareledger.operators import sketches
from fareledger.plans import customers, destinations, destinations_sql
from fareledger.sources import tables
from tests.support import to_multiset, run_sql, tuples


def test_distinct_buyer_estimates_are_within_tolerance_at_every_grouping_level(
    spark, tables_dir
):
    exact_rows = run_sql(tables_dir, destinations_sql.EXACT_DISTINCT_BUYERS).to_pylist()
    expected = {
        (row["destination"], row["month_start"]): row["distinct_buyers"]
        for row in exact_rows
    }
    estimates_df = destinations.approx_distinct_buyers(spark, tables_dir)
    estimates = {row[:2]: row[2] for row in tuples(estimates_df)}
    assert estimates == pytest.approx(expected, rel=0.03, abs=1)


def assert_heavy_hitters_found(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.customer_id: row.estimated_rows for row in heavy_hitters}
    assert {row.total_rows for row in heavy_hitters} == {total}
    assert {
        customer for customer, n in exact_counts.items() if n > 0.002 * total
    } <= set(estimates)
    for customer, estimate in estimates.items():
        assert exact_counts[customer] >= 0.001 * total
        assert abs(estimate - exact_counts[customer]) <= 0.001 * total


def test_finds_all_heavy_hitter_customers(spark, tables_dir):
    customer_ids_df = tables.sales(spark, tables_dir).select("customer_id").dropna()
    exact_counts = Counter(customer for (customer,) in tuples(customer_ids_df))
    heavy_hitters = customers.approx_heavy_customers(spark, tables_dir).collect()
    assert_heavy_hitters_found(heavy_hitters, exact_counts)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    customer_id = (
        when(row_id % 480 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(row_id)
    )
    sales_df = spark.range(0, 300_000, 1, 5).select(customer_id.alias("customer_id"))
    exact_counts = Counter(sales_df.toArrow()["customer_id"].to_pylist())
    assert_heavy_hitters_found(
        sketches.find_heavy_hitter_customers(sales_df).collect(), exact_counts
    )


def test_sample_preserves_full_histories_for_ten_percent_of_customers(
    spark, sample_dir
):
    sales_df = tables.sales(spark, sample_dir)
    sample_df = customers.customer_history_sample(spark, sample_dir)
    all_rows = to_multiset(sales_df)
    sampled_rows = to_multiset(sample_df)
    all_ids = {row[1] for row in all_rows} - {None}
    sampled_ids = {row[1] for row in sampled_rows}
    assert sampled_ids <= all_ids
    assert abs(len(sampled_ids) - len(all_ids) / 10) <= math.sqrt(len(all_ids))
    assert sampled_rows == {
        row: n for row, n in all_rows.items() if row[1] in sampled_ids
    }
    assert to_multiset(purchase_fact(sample_df)) == to_multiset(
        sketches.sample_customers(purchase_fact(sales_df))
    )
