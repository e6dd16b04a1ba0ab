"""Test the purchase fact, customer dimension and report against manual and brute-force results."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fareledger import customer_dim, purchase_fact, purchase_report, schema
from fareledger.functions.labels import age_band
from fareledger.operators import views
from fareledger.operators.cleaning import normalise_statuses
from fareledger.operators.history import get_first_booking_refs
from fareledger.operators.skew import HOT_KEY_ROWS_SETTING
from fareledger.plans import lifecycle, lifecycle_sql
from fareledger.session import settings
from fareledger.sources import tables
from tests import brute_force
from tests.support import (
    APPROVED,
    CANCELED,
    PENDING,
    Sale,
    assert_matches_sql,
    to_multiset,
    create_df,
    make_sale,
    create_sales_df,
    tuples,
)

# Each case holds one customer's tickets and expected fact rows: (booking, approved, canceled, class).
CASES = {
    "one booking of two tickets": (
        [make_sale(1, 1, "A", "2024-01-10"), make_sale(2, 1, "A", "2024-01-10")],
        [("A", 2, 0, "Primeira Compra(Única)")],
    ),
    "everything cancelled": (
        [
            make_sale(3, 2, "A", "2024-01-11"),
            make_sale(4, 2, "A", "2024-01-11", CANCELED),
        ],
        [("A", 1, -1, "Sem Compra")],
    ),
    "a cancelled booking can be the first": (
        [
            make_sale(5, 3, "A", "2023-12-31", CANCELED),
            make_sale(6, 3, "B", "2024-01-01", to=None),
            make_sale(7, 3, "C", "2024-02-01", CANCELED),
        ],
        [
            ("A", 0, -1, "Primeira Compra(Cancelada)"),
            ("B", 1, 0, "Compra Única(Recompra)"),
            ("C", 0, -1, "Compra Cancelada(Recompra)"),
        ],
    ),
    "the sale id decides within a day": (
        [
            make_sale(9, 4, "A", "2024-01-05"),
            make_sale(8, 4, "B", "2024-01-05"),
            make_sale(10, 4, "C", "2024-03-05", CANCELED),
        ],
        [
            ("A", 1, 0, "Recompra"),
            ("B", 1, 0, "Primeira Compra"),
            ("C", 0, -1, "Compra Cancelada"),
        ],
    ),
    "a repeat buyer whose first booking was cancelled": (
        [
            make_sale(11, 5, "A", "2024-01-06", CANCELED),
            make_sale(12, 5, "B", "2024-02-06"),
            make_sale(13, 5, "C", "2024-03-06"),
        ],
        [
            ("A", 0, -1, "Primeira Compra(Cancelada)"),
            ("B", 1, 0, "Recompra"),
            ("C", 1, 0, "Recompra"),
        ],
    ),
    "a live leg of a booking that does not stand has no class": (
        [
            make_sale(14, 6, "A", "2024-01-07"),
            make_sale(15, 6, "A", "2024-01-07", CANCELED, "Y", "BACK"),
        ],
        [("A", 1, 0, None), ("A", 0, -1, "Sem Compra")],
    ),
    "nothing settled": (
        [make_sale(16, 7, "A", "2024-01-08", PENDING)],
        [("A", 0, 0, None)],
    ),
    "a leg's counts sit on the day of its first ticket": (
        [make_sale(17, 8, "A", "2024-01-09"), make_sale(18, 8, "A", "2024-01-12")],
        [
            ("A", 2, 0, "Primeira Compra(Única)"),
            ("A", 0, 0, "Primeira Compra(Cancelada)"),
        ],
    ),
    "a leg without a type has unknown counts": (
        [make_sale(19, 9, "A", "2024-01-13", kind=None)],
        [("A", None, None, "Primeira Compra(Cancelada)")],
    ),
    "rows without a booking code are never netted": (
        [
            make_sale(20, 10, None, "2024-01-14"),
            make_sale(21, 10, None, "2024-01-14", CANCELED),
            make_sale(22, 10, "B", "2024-02-14"),
        ],
        [(None, 0, 0, None), ("B", 1, 0, "Recompra")],
    ),
    "an unknown customer": (
        [make_sale(23, None, "A", "2024-01-15")],
        [("A", None, None, None)],
    ),
    "customer 0 is not the unknown one": (
        [make_sale(24, 0, "Z", "2024-01-16")],
        [("Z", 1, 0, "Primeira Compra(Única)")],
    ),
    "an undated booking comes first": (
        [make_sale(25, 11, "A", "2024-01-17"), make_sale(26, 11, "B", None)],
        [("A", 1, 0, "Recompra"), ("B", 1, 0, "Primeira Compra")],
    ),
}
ALL_TICKETS = [ticket for tickets, _ in CASES.values() for ticket in tickets]


@pytest.fixture(scope="module")
def fact_of_all_cases(spark):
    return tuples(purchase_fact(create_sales_df(spark, ALL_TICKETS)))


@pytest.mark.parametrize("name", CASES)
def test_fact_matches_expected_rows(fact_of_all_cases, name):
    tickets, expected = CASES[name]
    customer_rows = [
        row for row in fact_of_all_cases if row[0] == tickets[0].customer_id
    ]
    assert Counter((row[1], *row[6:]) for row in customer_rows) == Counter(expected)


TICKETS = st.builds(
    Sale,
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, 0, 1, 2, 3]),
    st.sampled_from([None, "A", "B", "b"]),
    st.sampled_from([None, date(2023, 12, 31), date(2024, 1, 1)]),
    st.sampled_from([None, "01/2024"]),
    st.sampled_from(["OUT", "BACK", None]),
    st.sampled_from(["X", None, "Não Informado"]),
    st.sampled_from([APPROVED, CANCELED, PENDING, None]),
)


@given(st.lists(TICKETS, min_size=10, max_size=60), st.sampled_from(["1", "6", "1000"]))
@example_settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
def test_fact_matches_brute_force_for_any_hot_key_threshold(
    spark, tickets, hot_key_rows
):
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert to_multiset(
            purchase_fact(create_sales_df(spark, tickets))
        ) == brute_force.purchase_fact(tickets)


def test_normalises_custom_status_values(spark, fact_of_all_cases):
    status_map = {APPROVED: "paid", CANCELED: "refunded", PENDING: APPROVED}
    remapped_tickets = [
        ticket._replace(sale_status=status_map[ticket.sale_status])
        for ticket in ALL_TICKETS
    ]
    normalised_df = normalise_statuses(
        create_sales_df(spark, remapped_tickets), "paid", "refunded"
    )
    assert to_multiset(purchase_fact(normalised_df)) == Counter(fact_of_all_cases)


def test_age_band_bounds_are_inclusive(spark):
    ages_by_band = {
        "1-17": [-1, 0, 17],
        "18-29": [18, 29],
        "30-39": [30, 39],
        "40-49": [40, 49],
        "50-60": [50, 60],
        "+60": [61, 999],
    }
    expected = {(str(age), band) for band, ages in ages_by_band.items() for age in ages}
    records = [
        (1, None, None, age) for age in (None, *(int(age) for age, _ in expected))
    ]
    dim_df = customer_dim(create_df(spark, schema.CUSTOMERS, records)).select(
        "age", "age_band"
    )
    assert set(tuples(dim_df)) == {*expected, ("Não Informado", "Não Classificado")}


def test_fractional_age_between_bands_is_unclassified(spark):
    bands_df = spark.range(1).select(
        *(age_band(lit(age)) for age in (17.5, 18.5, 60.5))
    )
    assert tuples(bands_df) == [("Não Classificado", "18-29", "+60")]


def test_report_filters_after_classification_and_fans_out_per_customer_record(spark):
    tickets = [
        make_sale(1, 1, "old", "2023-12-31"),
        make_sale(2, 1, "new", "2024-01-01"),
        make_sale(3, 1, "undated", None),
        make_sale(4, 2, "no record", "2042-01-01"),
        make_sale(5, None, "no id", "2024-06-01"),
    ]
    records = [
        (1, None, None, 20),
        (1, None, None, 20),
        (1, None, None, 70),
        (None, None, None, 5),
    ]
    fact_df = purchase_fact(create_sales_df(spark, tickets))
    dim_df = customer_dim(create_df(spark, schema.CUSTOMERS, records))
    assert to_multiset(
        purchase_report(fact_df, dim_df).select(
            "booking_ref", "age_band", "purchase_class"
        )
    ) == {
        ("new", "18-29", "Recompra"): 2,
        ("new", "+60", "Recompra"): 1,
        ("no record", None, "Primeira Compra(Única)"): 1,
        ("no id", None, None): 1,
    }
    assert tuples(purchase_report(fact_df, dim_df, 2025).select("booking_ref")) == [
        ("no record",)
    ]


def test_report_preserves_join_fan_out_for_skewed_dimension_key(spark, split_keys):
    fact_df = purchase_fact(
        create_sales_df(spark, [make_sale(n, n, "A", "2024-01-01") for n in (1, 2)])
    )
    records = [(1, None, None, 20)] * 500 + [(1, None, None, 70)]
    report_df = purchase_report(
        fact_df, customer_dim(create_df(spark, schema.CUSTOMERS, records))
    )
    assert to_multiset(report_df.select("customer_id", "age_band")) == {
        (1, "18-29"): 500,
        (1, "+60"): 1,
        (2, None): 1,
    }


def test_first_booking_list_is_empty_when_first_ref_is_null(spark):
    tickets = [
        make_sale(1, 1, None, "2024-01-01"),
        make_sale(2, 1, "A", "2024-01-02"),
        make_sale(3, 2, "B", None),
    ]
    assert dict(tuples(get_first_booking_refs(create_sales_df(spark, tickets)))) == {
        1: [],
        2: ["B"],
    }


def test_step_views_accumulate_columns_and_match_reference_sql(spark, odd_dir):
    views.register_step_views(tables.sales(spark, odd_dir))
    assert spark.table(views.TOTAL_PURCHASES_VIEW).columns[8:] == [
        "approved_tickets",
        "canceled_tickets",
        "is_first_purchase",
        "total_purchases",
    ]
    for query, sql in (
        (views.customer_ticket_totals, lifecycle_sql.CUSTOMER_TICKET_TOTALS),
        (views.purchase_timeline, lifecycle_sql.PURCHASE_TIMELINE),
        (views.distinct_totals, lifecycle_sql.DISTINCT_TOTALS),
    ):
        assert_matches_sql(query(spark), odd_dir, sql)


def test_timeline_is_sorted_with_nulls_first(spark, odd_dir, split_keys):
    rows = tuples(lifecycle.sql_purchase_timeline(spark, odd_dir))
    sort_keys = [
        (-1 if customer is None else customer, day or date.min)
        for customer, day, _ in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_queries_preserve_all_step_view_columns(spark, odd_dir):
    view_names = (
        views.TICKET_COUNTS_VIEW,
        views.FIRST_PURCHASE_VIEW,
        views.TOTAL_PURCHASES_VIEW,
    )
    for query in (lifecycle.sql_purchase_timeline, lifecycle.sql_distinct_totals):
        query(spark, odd_dir)
        assert [len(spark.table(name).columns) for name in view_names] == [10, 11, 12]
