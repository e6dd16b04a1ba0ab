"""Compare spelling variant grouping and sales repair against a pure Python reference."""

import re
import unicodedata
from collections import Counter

from fareledger.operators.repair import repair_sales
from fareledger.plans import audits
from fareledger.sources import tables
from tests import brute_force
from tests.brute_force import group_by
from tests.support import (
    CANCELED,
    Sale,
    to_multiset,
    make_sale,
    create_sales_df,
    tuples,
)


def fold(text):
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(char for char in decomposed if not 0x300 <= ord(char) <= 0x36F)
    return re.sub(" +", " ", unaccented).strip(" ")


def group_spelling_variants(tickets):
    counts = Counter(
        ticket.destination for ticket in tickets if ticket.destination is not None
    )
    for normalized, variants in group_by(counts, fold).items():
        canonical = min(variants, key=lambda variant: (-counts[variant], variant))
        yield from (
            (variant, normalized, canonical, counts[variant], len(variants))
            for variant in variants
        )


def repair_tickets(tickets):
    canonical_by_variant = {
        variant: canonical
        for variant, normalized, canonical, *_ in group_spelling_variants(tickets)
        if normalized
    }

    def normalize_code(text):
        return (text or "").strip(" ").upper().replace(
            "SALE_CANCELLED", CANCELED
        ) or None

    repaired = [
        t._replace(
            booking_ref=normalize_code(t.booking_ref),
            purchase_month=(
                f"{t.purchase_date:%m/%Y}" if t.purchase_date else t.purchase_month
            ),
            purchase_type=normalize_code(t.purchase_type),
            destination=canonical_by_variant.get(t.destination),
            sale_status=normalize_code(t.sale_status),
        )
        for t in tickets
    ]
    return [
        *{t for t in repaired if t.sale_id is not None},
        *(t for t in repaired if t.sale_id is None),
    ]


def load_tickets(spark, data_dir):
    return [Sale(*row) for row in tuples(tables.sales(spark, data_dir))]


def test_spelling_variants_map_to_most_frequent_spelling(spark, tables_dir):
    expected = Counter(group_spelling_variants(load_tickets(spark, tables_dir)))
    assert (
        to_multiset(audits.destination_spelling_groups(spark, tables_dir)) == expected
    )


def test_repaired_sales_match_reference_implementation(spark, tables_dir):
    expected = Counter(repair_tickets(load_tickets(spark, tables_dir)))
    assert to_multiset(audits.repaired_sales(spark, tables_dir)) == expected


def test_repair_deduplicates_sale_variants_unless_id_is_null(spark):
    clean_sale = make_sale(1, 1, "AB", "2024-01-05", CANCELED, "São Luís")
    dirty_sale = make_sale(
        1, 1, "ab ", "2024-01-05", "sale_cancelled", "SAO  LUIS", "out"
    )
    null_id_sale = clean_sale._replace(sale_id=None)
    tickets = [
        clean_sale,
        dirty_sale._replace(purchase_month="2024-01"),
        null_id_sale,
        null_id_sale,
    ]
    assert to_multiset(repair_sales(create_sales_df(spark, tickets))) == {
        clean_sale: 1,
        null_id_sale: 2,
    }


def test_repair_impact_compares_classifications_before_and_after(spark, odd_dir):
    tickets = load_tickets(spark, odd_dir)
    grouped_facts = [
        group_by(brute_force.purchase_fact(rows), lambda row: row[8])
        for rows in (tickets, repair_tickets(tickets))
    ]

    def compute_totals(rows):
        return len(rows), sum((row[6] or 0) + (row[7] or 0) for row in rows)

    labels = grouped_facts[0].keys() | grouped_facts[1].keys()
    expected = {
        (
            label,
            *compute_totals(grouped_facts[0][label]),
            *compute_totals(grouped_facts[1][label]),
        )
        for label in labels
    }
    assert set(tuples(audits.repair_class_impact(spark, odd_dir))) == expected
