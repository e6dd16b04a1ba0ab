"""Test exactly-once processing in streaming jobs with late-arriving data and restarts."""

import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from fareledger import schema
from fareledger.plans import feeds
from fareledger.session import settings
from fareledger.sources import tables
from fareledger.sources.csv import SALES_CSV
from fareledger.sources.landing import read_lines
from fareledger.streaming.ingest import ResendFilter, SalesCsvIngest
from fareledger.streaming.ledger import ClassChangeNotices, LiveFact, LiveTotals
from fareledger.streaming.monitors import (
    DailyClose,
    HourlyAgeBandSales,
    QuickCancellations,
)
from fareledger.streaming.replay import waves_by_arrival, split_by_hash, split_by_range
from tests import brute_force
from tests.stops import stopping_before_commit
from tests.support import (
    CANCELED,
    Sale,
    to_multiset,
    make_delivery,
    create_feed_df,
    create_df,
    get_max_partition_fraction,
    make_sale,
    create_sales_df,
    tuples,
)

TICKET = make_sale(1, 1, "A", "2025-01-06")
REFUND = make_sale(2, 1, "A", "2025-01-06", CANCELED)


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Return a two-batch runner that fails the second before ``table`` commits, then restarts."""

    def run(job_factory, first_batch_df, second_batch_df, table):
        input_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")

        def run_job():
            job = job_factory(spark, job_dir)
            job.run(spark.readStream.schema(first_batch_df.schema).parquet(input_dir))
            return job

        first_batch_df.write.parquet(input_dir)
        run_job()
        second_batch_df.write.mode("append").parquet(input_dir)
        with stopping_before_commit(table), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            run_job()
        return run_job()

    return run


def test_ingests_each_file_once_across_restart_regardless_of_file_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = SalesCsvIngest(spark, str(tmp_path / "job"))
    (query,) = job.start(
        read_lines(spark.readStream, str(landing_dir)), every="1 second"
    )
    try:
        (landing_dir / "a.csv").write_text(f"{SALES_CSV.header_line}\n1\n1\n")
        query.processAllAvailable()
    finally:
        query.stop()
    (landing_dir / "b.csv").write_text("2\n")
    os.utime(landing_dir / "b.csv", (1e9, 1e9))
    job.run(read_lines(spark.readStream, str(landing_dir)))
    assert to_multiset(job.result().select("file_name", "sale_id", "destination")) == {
        ("a.csv", 1, "Não Informado"): 2,
        ("b.csv", 2, "Não Informado"): 1,
    }


def test_deduplicator_drops_late_duplicates_and_keeps_new_versions(
    spark, run_with_a_stop
):
    null_sale = Sale(*[None] * 8)
    first_batch = [
        make_delivery(n, "2025-01-06T10:00", row)
        for n, row in enumerate([TICKET, TICKET, null_sale])
    ]
    second_batch = [
        make_delivery(4, "2025-01-06T10:00", null_sale, "2025-02-27"),
        make_delivery(5, "2025-01-06T10:01", TICKET),
    ]
    job = run_with_a_stop(
        ResendFilter,
        create_feed_df(spark, first_batch),
        create_feed_df(spark, second_batch),
        "records",
    )
    assert to_multiset(job.result()) == Counter(
        {row[2:] for row in first_batch + second_batch}
    )


def test_late_tickets_update_counts_and_reclassify_existing_rows(
    spark, run_with_a_stop
):
    first_batch = [
        make_sale(5, 1, "A", "2024-02-01"),
        make_sale(6, 1, "B", "2024-03-01"),
        make_sale(7, 2, "C", None),
    ]
    second_batch = [
        make_sale(4, 1, "B", "2024-01-01"),
        make_sale(8, 2, "C", None, CANCELED),
        first_batch[0],
    ]
    job = run_with_a_stop(
        LiveFact,
        create_sales_df(spark, first_batch),
        create_sales_df(spark, second_batch),
        "fact/increments",
    )
    assert to_multiset(job.table.fact(1)) == brute_force.purchase_fact(first_batch)
    assert to_multiset(job.result()) == brute_force.purchase_fact(
        first_batch + second_batch
    )


def test_totals_count_a_replayed_batch_once(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda spark, job_dir: LiveTotals(
            spark, job_dir, create_sales_df(spark, [TICKET])
        ),
        create_feed_df(
            spark, [make_delivery(1, "2025-01-06T10:00", make_sale(3, 1, "B", None))]
        ),
        create_feed_df(spark, [make_delivery(2, "2025-01-07T10:00", REFUND)]),
        "totals/increments",
    )
    assert tuples(job.result()) == [(1, 2, 1)]


def test_class_change_notices_are_emitted_exactly_once(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda spark, job_dir: ClassChangeNotices(
            spark, job_dir, create_sales_df(spark, [TICKET])
        ),
        create_feed_df(
            spark,
            [make_delivery(1, "2025-01-07T10:00", make_sale(3, 1, "B", "2025-01-07"))],
        ),
        create_feed_df(spark, [make_delivery(2, "2025-01-08T10:00", REFUND)]),
        "notices/increments",
    )
    assert to_multiset(
        job.result().select("batch_no", "booking_ref", "old_class", "new_class")
    ) == {
        (1, "A", "Primeira Compra(Única)", "Primeira Compra"): 1,
        (2, "A", "Primeira Compra", "Primeira Compra(Cancelada)"): 1,
        (2, "B", "Recompra", "Compra Única(Recompra)"): 1,
    }


def test_class_change_notices_match_diffs_between_full_reloads(spark, odd_dir):
    sales = [Sale(*row) for row in tuples(tables.sales(spark, odd_dir))]
    deliveries, expected = [], Counter()
    old_classes = {row[:6]: row[8] for row in brute_force.purchase_fact(sales)}
    for batch_no, batch_df in enumerate(
        waves_by_arrival(tables.read_sales_feed(spark, odd_dir)), start=1
    ):
        deliveries += tuples(batch_df)
        fact_rows = brute_force.purchase_fact(
            brute_force.upsert_sales(sales, deliveries)
        )
        new_classes = {row[:6]: row[8] for row in fact_rows}
        changed_keys = (
            key
            for key in old_classes.keys() & new_classes.keys()
            if old_classes[key] != new_classes[key]
        )
        expected.update(
            (*key, old_classes[key], new_classes[key], batch_no) for key in changed_keys
        )
        old_classes = new_classes
    assert expected
    assert to_multiset(feeds.stream_class_change_notices(spark, odd_dir)) == expected


def test_late_delivery_is_counted_in_its_event_time_window(spark, run_with_a_stop):
    customers_df = create_df(
        spark, schema.CUSTOMERS, [(1, None, None, 20), (1, None, None, 45)]
    )
    second_batch = [
        make_delivery(2, "2025-01-06T10:59:59", TICKET, "2025-01-16"),
        make_delivery(3, "2025-01-06T10:00", REFUND, "2025-01-16"),
        make_delivery(4, "2025-01-06T11:00", make_sale(3, 2, "B", None)),
    ]
    job = run_with_a_stop(
        lambda spark, job_dir: HourlyAgeBandSales(spark, job_dir, customers_df),
        create_feed_df(spark, [make_delivery(1, "2025-01-06T10:59:59", TICKET)]),
        create_feed_df(spark, second_batch),
        "counts/increments",
    )
    assert to_multiset(job.result()) == {
        (datetime(2025, 1, 6, 10), "40-49", 1, 1): 1,
        (datetime(2025, 1, 6, 11), None, 1, 0): 1,
    }


def test_cancellation_alerts_match_late_approvals_with_inclusive_bounds(
    spark, run_with_a_stop
):
    event_times = [
        "06T23:29:59",
        "06T23:30",
        "07T00:00:00.900",
        "07T00:30",
        "07T00:30:00.001",
    ]
    refunds = [
        make_delivery(n, f"2025-01-{time}", REFUND)
        for n, time in enumerate(event_times)
    ]
    late_approvals = [
        make_delivery(n, "2025-01-06T23:30", TICKET, "2025-01-16") for n in (8, 9)
    ]
    job = run_with_a_stop(
        QuickCancellations,
        create_feed_df(spark, refunds),
        create_feed_df(spark, [*late_approvals, (10, *refunds[1][1:])]),
        "alerts/increments",
    )
    assert sorted(tuples(job.result().select("seconds_between"))) == [
        (0,),
        (1800,),
        (3600,),
    ]


def test_pairs_for_skewed_booking_hour_are_distributed_across_partitions(
    spark, tmp_path
):
    event_times = [
        f"2025-01-06T10:{second // 60:02}:{second % 60:02}" for second in range(1_500)
    ]
    events_df = create_feed_df(
        spark,
        [
            make_delivery(0, time, row)
            for time in event_times
            for row in (TICKET, REFUND)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = QuickCancellations(spark, str(tmp_path))._pairs(events_df, events_df)
        assert pairs_df.count() == 1_500 * 1_501 // 2
        assert get_max_partition_fraction(pairs_df) < 0.25


def test_delivery_at_daily_cutoff_goes_to_late_output_without_changing_totals(
    spark, run_with_a_stop
):
    late_delivery = make_delivery(2, "2025-01-06T00:00", REFUND, "2025-01-07T06:00")
    job = run_with_a_stop(
        DailyClose,
        create_feed_df(
            spark, [make_delivery(1, "2025-01-06T23:59", TICKET, "2025-01-07T05:59:59")]
        ),
        create_feed_df(spark, [late_delivery]),
        "days/increments",
    )
    assert tuples(job.result()) == [(date(2025, 1, 6), 1, 1, 1, 0)]
    assert tuples(job.late_deliveries()) == [late_delivery]


def test_replay_batches_contain_every_row_exactly_once(spark, odd_dir):
    feed_df = tables.read_sales_feed(spark, odd_dir)
    for batches in (
        waves_by_arrival(feed_df),
        split_by_range(feed_df, feed_df["sale_id"]),
        split_by_hash(feed_df, ["customer_id"]),
    ):
        multisets = [to_multiset(batch_df) for batch_df in batches]
        assert all(multisets) and sum(multisets, Counter()) == to_multiset(feed_df)
