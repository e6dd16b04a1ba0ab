"""Boundary tests for the analytical operators, with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from math import comb

import pytest

from fareledger.operators import (
    baskets,
    cancellations,
    retention,
    rhythm,
    trends,
    value,
)
from tests.support import (
    CANCELED,
    PENDING,
    to_multiset,
    get_max_partition_fraction,
    get_physical_plan,
    make_sale,
    create_sales_df,
    tuples,
)

YEAR_END = date(2024, 12, 31)


def test_rebooking_window_includes_same_day_and_day_14(spark):
    tickets = [
        make_sale(1, customer, "gone", "2024-01-10", CANCELED) for customer in (1, 2, 3)
    ]
    tickets += [make_sale(2, 1, "b", "2024-01-10"), make_sale(3, 1, "B", "2024-01-10")]
    tickets += [make_sale(4, 2, "C", "2024-01-24")]
    tickets += [make_sale(5, 3, "D", "2024-01-09"), make_sale(6, 3, "E", "2024-01-25")]
    rebookings_df = cancellations.find_rebookings(create_sales_df(spark, tickets))
    assert set(
        tuples(rebookings_df.select("customer_id", "rebooked_ref", "days_to_rebook"))
    ) == {
        (1, "B", 0),
        (2, "C", 14),
        (3, None, None),
    }


def test_approval_matches_at_most_one_cancellation(spark):
    tickets = [make_sale(1, 1, "A", "2024-01-05")]
    tickets += [make_sale(n, 1, "A", f"2024-01-0{n}", CANCELED) for n in (3, 7)]
    matches_df = cancellations.match_cancellations(create_sales_df(spark, tickets))
    assert set(
        tuples(matches_df.select("canceled_sale_id", "is_matched", "days_to_cancel"))
    ) == {
        (3, True, -2),
        (7, False, None),
    }


@pytest.mark.parametrize(("canceled", "is_spike"), [(8, False), (9, True)])
def test_spike_requires_more_than_three_stddevs_above_mean(spark, canceled, is_spike):
    baseline_dates = (date(2024, 1, 1) + timedelta(days) for days in range(0, 28, 2))
    tickets = [make_sale(1, 1, "A", str(day), CANCELED) for day in baseline_dates] * 4
    tickets += [make_sale(1, 1, "A", "2024-01-29", CANCELED)] * canceled
    spikes = tuples(trends.detect_cancellation_spikes(create_sales_df(spark, tickets)))
    assert spikes == (
        [("X", date(2024, 1, 29), canceled, 2.0, 2.0)] if is_spike else []
    )


def test_same_day_purchases_have_zero_repurchase_interval(spark):
    purchase_dates = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-01",
        "2024-01-04",
        "2024-01-14",
    ]
    tickets = [make_sale(n, 1, str(n), day) for n, day in enumerate(purchase_dates)]
    assert tuples(
        rhythm.compute_repurchase_intervals(create_sales_df(spark, tickets))
    ) == [(1, 5, date(2024, 1, 1), date(2024, 1, 14), 0, 10, 3.25, 1.5)]


def test_survival_handles_censoring_and_can_reach_zero(spark):
    tickets = [
        make_sale(1, 1, "A", "2024-12-29"),
        make_sale(2, 1, "too late", "2025-01-01"),
    ]
    tickets += [make_sale(3, 2, "A", "2024-06-01"), make_sale(4, 2, "B", "2024-06-01")]
    tickets += [make_sale(5, 3, "A", "2024-06-01"), make_sale(6, 3, "B", "2024-06-11")]
    assert sorted(
        tuples(
            rhythm.compute_repurchase_survival(
                create_sales_df(spark, tickets), YEAR_END
            )
        )
    ) == [
        (2024, 0, 3, 1, 0, pytest.approx(2 / 3)),
        (2024, 2, 2, 0, 1, pytest.approx(2 / 3)),
        (2024, 10, 1, 1, 0, 0.0),
    ]


def test_later_cancellation_does_not_change_earlier_month_end_stages(spark):
    tickets = [make_sale(1, 1, "A", None), make_sale(2, 1, "B", "2024-01-31")]
    tickets += [
        make_sale(3, None, "C", "2024-02-10", PENDING),
        make_sale(4, 1, "A", "2024-05-01", CANCELED),
    ]
    assert sorted(
        tuples(retention.compute_month_end_stages(create_sales_df(spark, tickets)))
    ) == [
        (date(2024, 1, 31), "single", "repeat", 1),
        (date(2024, 2, 29), "repeat", "repeat", 1),
        (date(2024, 5, 31), "repeat", "single", 1),
    ]


def test_equal_values_get_equal_scores(spark):
    tickets = [make_sale(1, customer, "A", "2024-12-31") for customer in range(5)]
    tickets += [make_sale(2, 4, "B", "2024-01-01")]
    scores_df = value.compute_value_scores(create_sales_df(spark, tickets), YEAR_END)
    assert to_multiset(scores_df.select("recency_score", "frequency_score")) == {
        (1, 1): 4,
        (1, 5): 1,
    }


def test_large_basket_contributes_to_frequent_itemsets(spark):
    destinations = [f"place {n:03d}" for n in range(300)]
    tickets = [make_sale(1, 0, "A", None, to=dest) for dest in destinations]
    tickets += [make_sale(1, 1, "A", None, to=dest) for dest in destinations[:4]]
    tickets += [
        make_sale(1, 2 + n, "A", None, to=dest) for n, dest in enumerate(destinations)
    ]
    itemsets_df = baskets.find_frequent_destination_sets(
        create_sales_df(spark, tickets), min_customers=2
    )
    expected = [(*pair, None, 2) for pair in combinations(destinations[:4], 2)]
    expected += [(*triple, 2) for triple in combinations(destinations[:4], 3)]
    assert to_multiset(itemsets_df.drop("support", "lift")) == Counter(expected)


@pytest.mark.parametrize("max_broadcast_pairs", [0, baskets.MAX_BROADCAST_PAIRS])
def test_large_basket_triples_span_partitions_without_shuffle_after_generation(
    spark, split_keys, monkeypatch, max_broadcast_pairs
):
    destinations = [f"place {n:02d}" for n in range(60)]
    captured_dfs = []
    original_fn = baskets._candidate_triples
    monkeypatch.setattr(baskets, "MAX_BROADCAST_PAIRS", max_broadcast_pairs)
    monkeypatch.setattr(
        baskets,
        "_candidate_triples",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    tickets = [
        make_sale(1, customer, "A", None, to=dest)
        for customer in (0, 1)
        for dest in destinations
    ]
    itemsets_df = baskets.find_frequent_destination_sets(
        create_sales_df(spark, tickets), min_customers=2
    )
    assert itemsets_df.filter(
        "destination_c IS NOT NULL AND customers = 2"
    ).count() == comb(60, 3)
    assert get_max_partition_fraction(captured_dfs[0]) < 0.5
    assert (
        get_physical_plan(captured_dfs[0]).partition("Exchange")[0].count("Generate")
        == 2
    )
