"""Test that incremental tables match a full reload regardless of batching, replays or crashes."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, LongType, StringType

from fareledger import customer_dim, purchase_fact, schema
from fareledger.incremental import tables
from fareledger.incremental.fact import FactTable
from fareledger.incremental.live import LiveWarehouse
from fareledger.incremental.records import CustomerTable, SalesTable
from fareledger.incremental.tables import AppendTable, CounterTable, MergeTable
from fareledger.incremental.totals import TotalsTable
from fareledger.plans.feeds import refresh_fact
from fareledger.session import settings
from fareledger.sources.warehouse import FACT_TABLE, create_scratch_warehouse
from tests import brute_force, odd_tables
from tests.stops import Stop, stopping_before_commit
from tests.support import (
    CANCELED,
    PENDING,
    to_multiset,
    make_delivery,
    create_feed_df,
    create_df,
    make_sale,
    create_sales_df,
    task_totals,
    tuples,
)

KEY_VALUE_SCHEMA = schema.columns(key=StringType(), value=LongType())
CHANGE_SCHEMA = schema.columns(*KEY_VALUE_SCHEMA, is_removed=BooleanType())
MONDAY = "2025-01-06T10:00"
TUESDAY = "2025-01-07T10:00"


def test_merge_replaces_all_rows_for_key_and_keeps_old_versions_readable(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5)]
    table.start_from(create_df(spark, KEY_VALUE_SCHEMA, initial_rows))
    table.merge(
        1,
        create_df(
            spark, CHANGE_SCHEMA, [("a", 6, False), (None, 7, None), ("c", None, True)]
        ),
    )
    table.merge(2, create_df(spark, KEY_VALUE_SCHEMA, [("a", 8), ("a", 9), ("c", 10)]))
    table.merge(2, create_df(spark, KEY_VALUE_SCHEMA, [("b", 0)]))
    common_rows = [("b", 3), ("b", 3), (None, 7)]
    assert to_multiset(table.read(0)) == Counter(initial_rows)
    assert to_multiset(table.read(1)) == Counter([*common_rows, ("a", 6)])
    assert to_multiset(table.read()) == Counter(
        [*common_rows, ("a", 8), ("a", 9), ("c", 10)]
    )
    assert tuples(table.lookup(spark.range(6, 9, 2).toDF("value"))) == [("a", 8)]


def test_compaction_preserves_counts_and_drops_zero_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_FROM_INCREMENTS", 2)
    table = CounterTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version, deltas in enumerate(
        [[("a", 1), ("b", 2)], [("a", -1)], [("b", 5)]], start=1
    ):
        table.add(version, create_df(spark, KEY_VALUE_SCHEMA, deltas))
    assert tuples(table.read()) == [("b", 7)]
    obsolete_folders = table.obsolete_folders(keep_from=3)
    assert len(obsolete_folders) == 2
    obsolete_names = {folder.rpartition("/")[2] for folder in obsolete_folders}
    assert not any(
        path.split("/")[-2] in obsolete_names for path in table.read().inputFiles()
    )


def test_small_increments_are_compacted_only_at_max_increments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_FROM_INCREMENTS", 1)
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 3)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.start_from(spark.range(50_000).toDF("value"))
    base_counts = []
    for version in (1, 2, 3):
        table.append(version, create_df(spark, KEY_VALUE_SCHEMA, [("new", version)]))
        base_counts.append(len(list((tmp_path / "bases").iterdir())))
    assert base_counts == [1, 1, 2]
    assert table.read().count() == 50_003


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_keeps_latest_recorded_version_in_any_batch_order(
    spark, tmp_path, order
):
    unchanged_sale = make_sale(2, 1, "kept", "2024-01-01")
    null_id_sale = make_sale(None, 1, "no id", None)
    latest_sale = make_sale(1, None, "winner", None)
    new_sale = make_sale(3, 1, "added", "2025-01-06")
    batches = [
        [
            make_delivery(9, MONDAY, make_sale(1, 1, "late", None), "2025-02-01"),
            make_delivery(1, MONDAY, null_id_sale),
        ],
        [
            make_delivery(5, TUESDAY, latest_sale),
            make_delivery(4, TUESDAY, make_sale(1, 1, "tie", None)),
        ],
    ]
    batches[1].append(make_delivery(2, MONDAY, new_sale))
    table = SalesTable(spark, str(tmp_path))
    table.start_from(
        create_sales_df(
            spark,
            [make_sale(1, 1, "old", None)] * 2
            + [unchanged_sale, unchanged_sale, null_id_sale],
        )
    )
    for batch_index in order:
        table.apply(create_feed_df(spark, batches[batch_index]))
    assert to_multiset(table.read().drop("recorded_at")) == {
        (*latest_sale, 5): 1,
        (*new_sale, 2): 1,
        (*unchanged_sale, None): 2,
        (*null_id_sale, None): 1,
    }
    assert table.written_in(3).isEmpty()
    assert tuples(table.set_aside.read().select("delivery_id")) == [(1,)]


def test_customer_update_can_set_age_to_null(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.start_from(
        customer_dim(create_df(spark, schema.CUSTOMERS, [(1, None, None, 30)]))
    )
    table.apply(
        create_df(
            spark,
            schema.CUSTOMER_FEED,
            [make_delivery(1, MONDAY, (1, None, None, None))],
        )
    )
    assert tuples(table.read().select("age", "age_band")) == [
        ("Não Informado", "Não Classificado")
    ]


INITIAL_SALES = [
    make_sale(1, 1, "second purchase follows", "2024-01-01"),
    make_sale(2, 2, "moves later", "2024-01-01"),
    make_sale(3, 2, "becomes first", "2024-02-01"),
    make_sale(4, 3, "moves to another customer", "2024-01-01"),
    make_sale(5, 4, "backdated booking follows", "2024-01-01"),
    make_sale(6, 5, "gets settled", "2024-01-01", PENDING),
    make_sale(7, None, "gets a second ticket", "2024-01-01"),
    *(make_sale(100 + n, 7, f"counter {n}", "2024-01-01") for n in range(20)),
]
CORRECTIONS = [
    make_delivery(delivery_id, MONDAY, ticket)
    for delivery_id, ticket in enumerate(
        [
            make_sale(11, 1, "second", "2025-01-06"),
            make_sale(2, 2, "moves later", "2024-03-01"),
            make_sale(4, 6, "moves to another customer", "2024-01-01"),
            make_sale(12, 4, "backdated", "2023-01-01", CANCELED),
            make_sale(13, 5, "cancelled", "2025-01-06", CANCELED),
            make_sale(14, None, "gets a second ticket", "2024-01-01"),
            make_sale(15, 7, "counter today", "2025-01-06"),
        ]
    )
]
CORRECTED_FACT = brute_force.purchase_fact(
    brute_force.upsert_sales(INITIAL_SALES, CORRECTIONS)
)


def test_refresh_reclassifies_history_without_rewriting_unaffected_rows(
    spark, tmp_path
):
    batches = [create_feed_df(spark, CORRECTIONS)]
    fact_df = refresh_fact(
        str(tmp_path), create_sales_df(spark, INITIAL_SALES), batches
    )
    assert to_multiset(fact_df) == CORRECTED_FACT
    written_df = FactTable(spark, f"{tmp_path}/fact").written_in(1)
    assert tuples(written_df.filter("customer_id = 7").select("booking_ref")) == [
        ("counter today",)
    ]


def test_refresh_recovers_from_crash_before_each_commit(spark, tmp_path):
    def run_refresh():
        batches = [create_feed_df(spark, CORRECTIONS)]
        return refresh_fact(
            str(tmp_path), create_sales_df(spark, INITIAL_SALES), batches
        )

    for commit_dir in (
        "standings/bases",
        "sales/increments",
        "standings/increments",
        "fact/increments",
    ):
        with stopping_before_commit(commit_dir), pytest.raises(Stop):
            run_refresh()
    assert to_multiset(run_refresh()) == CORRECTED_FACT


def test_fact_matches_full_reload_after_every_batch_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_FROM_INCREMENTS", 2)
    rng = Random(3)
    initial_sales = [odd_tables.random_sale(rng, customers=150) for _ in range(300)]
    feed = odd_tables.random_feed(
        rng, [odd_tables.random_sale(rng, customers=150) for _ in range(300)]
    )
    batches = [
        create_feed_df(spark, feed[offset : offset + 110]) for offset in (0, 110, 220)
    ]
    refresh_fact(str(tmp_path), create_sales_df(spark, initial_sales), batches)
    fact_table = FactTable(spark, f"{tmp_path}/fact")
    for version in range(4):
        expected_sales = brute_force.upsert_sales(initial_sales, feed[: 110 * version])
        assert to_multiset(fact_table.fact(version)) == brute_force.purchase_fact(
            expected_sales
        )
    assert all("/bases/" in path for path in fact_table.read(2).inputFiles())


def test_updates_can_decrease_totals_and_remove_customers(spark, tmp_path):
    sales_table = SalesTable(spark, f"{tmp_path}/sales")
    totals_table = TotalsTable(spark, f"{tmp_path}/totals")
    sales_table.start_from(
        create_sales_df(spark, [make_sale(1, 1, "A", None), make_sale(2, 2, "B", None)])
    )
    changes = [make_sale(1, 3, "A", None), make_sale(3, 2, "B", None, CANCELED)]
    sales_table.apply(
        create_feed_df(
            spark, [make_delivery(n, MONDAY, row) for n, row in enumerate(changes)]
        )
    )
    totals_table.follow(sales_table)
    assert set(tuples(totals_table.read(0))) == {(1, 1, 1), (2, 1, 1)}
    assert set(tuples(totals_table.read())) == {(3, 1, 1), (2, 1, 0)}


def test_small_batch_avoids_full_table_scan_and_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_GROUP", 500)
    row_count, id_col = 300_000, col("id")
    initial_df = spark.range(row_count).select(
        when(id_col % 4 > 0, id_col).alias("sale_id"),
        when(id_col % 3 == 0, 7).otherwise(id_col % 50_000).alias("customer_id"),
        id_col.cast("string").alias("booking_ref"),
        lit("SALE_APPROVED").alias("sale_status"),
    )
    initial_df = initial_df.to(schema.SALES)
    refresh_fact(str(tmp_path), initial_df, [])
    id_pairs = [(9, 7), (None, 7), (10, 8), *((row_count + n, n) for n in range(7))]
    tickets = [
        make_sale(sale_id, customer, "new", "2025-01-06")
        for sale_id, customer in id_pairs
    ]
    batch_df = create_feed_df(
        spark, [make_delivery(n, MONDAY, ticket) for n, ticket in enumerate(tickets)]
    )
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, task_totals(spark) as metrics:
        fact_df = refresh_fact(str(tmp_path), initial_df, [batch_df])
    assert 0 < metrics["rows_read"] < row_count / 10
    assert metrics["rows_shuffled"] < row_count / 100
    assert fact_df.filter("booking_ref = 'new'").count() == 9


def test_file_rollback_restores_purchase_and_is_idempotent(spark):
    good_file_sales = [make_sale(1, 1, "A", "2024-02-01"), make_sale(2, 2, "B", None)]
    bad_file_sales = [
        make_sale(3, 1, "A", "2024-02-01", CANCELED),
        make_sale(4, 1, "first", "2024-01-01"),
        good_file_sales[1],
    ]
    loaded_df = create_sales_df(spark, good_file_sales).withColumn(
        "file_name", lit("good")
    )
    loaded_df = loaded_df.union(
        create_sales_df(spark, bad_file_sales).withColumn("file_name", lit("wrong"))
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.publish(FACT_TABLE, purchase_fact(loaded_df))
    for _ in range(2):
        LiveWarehouse(warehouse).withdraw_file(loaded_df, "wrong")
        assert to_multiset(warehouse.read(FACT_TABLE)) == brute_force.purchase_fact(
            good_file_sales
        )
