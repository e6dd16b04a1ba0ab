"""Test that work scales with change size, is not recomputed, and runs in tasks of bounded size."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from fareledger import schema
from fareledger.incremental.tables import CounterTable, MergeTable
from fareledger.operators import (
    changes,
    classification,
    joins,
    quality,
    repair,
    skew,
    standings,
)
from fareledger.operators.history import find_hot_customers
from fareledger.operators.legs import to_partial_aggregates
from fareledger.plans import feeds
from fareledger.session import settings
from fareledger.sources import csv
from fareledger.sources.scratch import materialize
from tests.support import (
    to_multiset,
    make_delivery,
    create_feed_df,
    get_max_partition_fraction,
    get_physical_plan,
    make_sale,
    task_totals,
    write_tables,
)

SIZE = 20_000


@pytest.fixture
def tickets(spark):
    """Return approved ticket sales, two per booking and four per customer."""
    row_id = col("id")
    return (
        spark.range(SIZE)
        .select(
            row_id.alias("sale_id"),
            floor(row_id / 4).alias("customer_id"),
            floor(row_id / 2).cast("string").alias("booking_ref"),
            lit("OUT").alias("purchase_type"),
            lit("SALE_APPROVED").alias("sale_status"),
        )
        .to(schema.SALES)
    )


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("words", "most_passing"), [(joins.MAX_SIEVE_WORDS, 1_500), (2, SIZE)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    df = spark.range(SIZE).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 1000").select(col("key").cast("int"))
    with mock.patch.object(joins, "MAX_SIEVE_WORDS", words):
        bloom_filter = joins.BloomFilter(keys_df, 1_000)
    candidate_rows = to_multiset(bloom_filter.passing(df))
    assert (
        to_multiset(keys_df) <= candidate_rows
        and candidate_rows.total() <= most_passing
    )
    assert candidate_rows + to_multiset(bloom_filter.rejected(df)) == to_multiset(df)


def test_large_lookup_is_exact_without_bucket_filter(spark, tmp_path, tickets):
    table = MergeTable(spark, str(tmp_path), schema.SALES, ["sale_id"])
    table.start_from(tickets)
    expected_df = tickets.filter("sale_id % 2 = 0")
    actual_df = table.lookup(expected_df.select("sale_id"))
    assert "sale_id_bucket" not in get_physical_plan(actual_df)
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_load_and_refresh_classify_full_history_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "waves_by_arrival", lambda feed: [feed])
    input_dir = write_tables(
        tmp_path, ticket_sales=[make_sale(1, 1, "A", "2024-01-01")]
    )
    spy = mock.Mock(wraps=classification.with_history)
    monkeypatch.setattr(classification, "with_history", spy)
    report_df = feeds.warehouse_refresh_and_report(spark, input_dir)
    assert spy.call_count == 1
    assert to_multiset(report_df.select("purchase_class")) == {
        ("Primeira Compra(Única)",): 1
    }


def test_build_customer_states_uses_one_shuffle_and_one_sort(tickets):
    states_df = standings.build_customer_states(
        to_partial_aggregates(tickets), find_hot_customers(tickets)
    )
    assert [
        get_physical_plan(states_df).count(node) for node in ("Exchange", "Sort [")
    ] == [1, 1]
    assert to_multiset(states_df.select("settled", "purchases")) == {(2, 2): SIZE // 4}


def test_read_after_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, tickets):
    table = MergeTable(spark, str(tmp_path), schema.SALES, schema.BOOKING_KEY)
    table.start_from(tickets)
    table.merge(1, tickets.filter("sale_id = 0"))
    with task_totals(spark) as metrics:
        rows = to_multiset(table.read())
    assert metrics["rows_shuffled"] < SIZE / 10
    assert rows == to_multiset(tickets.filter("sale_id != 1"))


def test_upsert_does_not_shuffle_unchanged_records(spark, tickets):
    updates_df = tickets.filter("sale_id < 100").withColumn("destination", lit("X"))
    with task_totals(spark) as metrics:
        merged_rows = to_multiset(
            changes.upsert_records(tickets, updates_df, "sale_id")
        )
    assert metrics["rows_shuffled"] < SIZE / 10
    assert merged_rows == to_multiset(tickets.filter("sale_id >= 100")) + to_multiset(
        updates_df
    )


def test_classification_shuffles_partial_aggregates_and_states_once_each(tickets):
    partials_df = materialize(to_partial_aggregates(tickets), "tallies")
    hot_customers = find_hot_customers(tickets)
    states_df = materialize(
        standings.build_customer_states(partials_df, hot_customers), "standings"
    )
    fact_df = standings.classify_from_states(
        partials_df, states_df, hot_customers
    ).select(*schema.PURCHASE_FACT.names)
    assert get_physical_plan(fact_df).count("Exchange") == 2
    assert to_multiset(fact_df) == to_multiset(classification.purchase_fact(tickets))


def test_csv_header_detection_does_not_sort_lines(spark, tmp_path):
    header = ",".join(reversed(csv.CUSTOMERS_CSV.headers))
    (tmp_path / "reversed.csv").write_text(f"\n \n{header}\n30,,,1\n")
    (tmp_path / "blank.csv").write_text("\n \n")
    with mock.patch.object(csv, "materialize", wraps=materialize) as spy:
        customers_df = csv.read_csv_by_header(spark, str(tmp_path), csv.CUSTOMERS_CSV)
    assert "Sort" not in get_physical_plan(spy.call_args.args[0])
    assert to_multiset(customers_df) == {(1, None, None, 30): 1}


def test_compute_fact_changes_does_not_shuffle_unaffected_sales(spark, tickets):
    feed_df = create_feed_df(
        spark,
        [make_delivery(1, "2025-01-06T10:00", make_sale(SIZE, 1, "A", "2025-01-06"))],
    )
    with task_totals(spark) as metrics:
        changed_rows = to_multiset(
            changes.compute_fact_changes(tickets, feed_df).select(
                "change_kind", "new_class"
            )
        )
    assert metrics["rows_shuffled"] < SIZE / 10
    assert changed_rows == {("inserted", "Recompra"): 1}


def test_counter_table_computes_deltas_once(spark, tmp_path, tickets):
    deltas_df = tickets.groupBy((col("sale_id") % 2).alias("key")).count()
    deltas_df = deltas_df.withColumn("count", nullif("count", lit(0)))
    table = CounterTable(spark, str(tmp_path), deltas_df.schema, ["key"])
    table.start_from(deltas_df)
    with task_totals(spark) as metrics:
        table.add(1, deltas_df)
    assert SIZE <= metrics["rows_read"] < 2 * SIZE
    assert to_multiset(table.read()) == {(0, SIZE): 1, (1, SIZE): 1}


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower rows per task so the tickets need 40 tasks, more than the session's partition count."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", SIZE // 40)
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "200"}):
        yield


def test_classification_partitions_scale_with_input_size(tickets, small_tasks):
    fact_df = classification.purchase_fact(tickets)
    assert get_max_partition_fraction(fact_df) < 0.05
    assert fact_df.count() == SIZE // 2


@pytest.fixture
def copied_tickets(spark, tickets):
    """Return every ticket twice, plus 1,000 extra duplicates of the first ticket."""
    hot_key_df = tickets.filter("sale_id = 0").crossJoin(spark.range(1_000).select())
    return materialize(tickets.union(tickets).union(hot_key_df), "copies")


def test_deduplication_partitions_scale_with_input_size(
    tickets, copied_tickets, small_tasks
):
    repaired_df = repair.repair_sales(copied_tickets)
    assert get_max_partition_fraction(repaired_df) < 0.05
    assert to_multiset(repaired_df) == to_multiset(tickets)


def test_duplicate_key_check_partitions_scale_with_input_size(
    copied_tickets, small_tasks
):
    duplicates_df = quality.find_duplicate_keys(copied_tickets, "sale_id")
    assert get_max_partition_fraction(duplicates_df) < 0.05
    assert to_multiset(duplicates_df.drop("key_value")) == {
        (2, 1, False): SIZE - 1,
        (1_002, 1, False): 1,
    }
