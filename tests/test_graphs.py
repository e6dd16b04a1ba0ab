"""Test linked customer groups against union-find and PageRank against a direct linear solve."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import LongType

from fareledger.operators import graphs, networks
from fareledger.plans import customers, destinations, destinations_sql
from fareledger.schema import columns
from fareledger.sources import tables
from tests.brute_force import group_by
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    run_sql,
    make_sale,
    create_sales_df,
    tuples,
)

EDGE_SCHEMA = columns(source=LongType(), target=LongType())
WEIGHTED_EDGE_SCHEMA = columns(*EDGE_SCHEMA, weight=LongType())


def compute_connected_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def compute_pagerank(edges, damping=0.85):
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_handles_long_chain_star_and_self_loop(spark, split_keys):
    chain = Random(0).sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:], strict=False), (200, 201), (201, 200)]
    edges += [(leaf, 199) for leaf in range(100, 140)]
    components_df = graphs.connected_components(
        create_df(spark, EDGE_SCHEMA, [*edges, (300, 300)])
    )
    assert to_multiset(components_df) == Counter(
        compute_connected_components(edges).items()
    )


def test_linked_groups_match_union_find(spark, tables_dir):
    rows = tuples(tables.sales(spark, tables_dir).select("customer_id", "booking_ref"))
    rows_by_booking_ref = group_by(
        (row for row in rows if row[0] is not None), lambda row: row[1]
    )
    groups = compute_connected_components(
        (customer, customer if ref is None else booking_rows[0][0])
        for booking_rows in rows_by_booking_ref.values()
        for customer, ref in booking_rows
    )
    group_sizes = Counter(groups.values())
    expected = Counter(
        (customer, group, group_sizes[group]) for customer, group in groups.items()
    )
    assert to_multiset(customers.linked_customer_groups(spark, tables_dir)) == expected


def test_widely_shared_booking_ref_links_customers_transitively(spark, split_keys):
    tickets = [make_sale(1, customer, "shared", None) for customer in range(10, 60)]
    tickets += [make_sale(1, customer, "other", None) for customer in (59, 3)]
    tickets += [make_sale(1, customer, None, None) for customer in (10, 1)]
    groups_df = networks.find_linked_customer_groups(create_sales_df(spark, tickets))
    assert to_multiset(groups_df.drop("customer_id")) == {(3, 51): 51, (1, 1): 1}


def test_page_rank_handles_high_degree_node(spark, split_keys):
    edges = [(0, leaf, leaf) for leaf in range(1, 20)] + [(1, 0, 1)]
    scores_df = graphs.page_rank(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), 0.2, 1e-5
    )
    assert dict(tuples(scores_df)) == pytest.approx(
        compute_pagerank(edges, 0.2), abs=1e-5
    )


def test_page_rank_handles_weights_and_dangling_nodes(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (2, 1, 1), (4, 1, 2)]
    scores_df = graphs.page_rank(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), 0.5, 1e-6
    )
    assert dict(tuples(scores_df)) == pytest.approx(
        compute_pagerank(edges, 0.5), abs=1e-6
    )


def test_transitions_span_slice_boundaries_for_hot_customer_key(
    spark, sample_dir, split_keys
):
    transitions_df = networks.count_destination_transitions(
        tables.sales(spark, sample_dir)
    )
    assert_matches_sql(transitions_df, sample_dir, destinations_sql.DESTINATION_MOVES)


def test_destination_rank_matches_stationary_distribution(spark, tables_dir):
    transitions = run_sql(tables_dir, destinations_sql.DESTINATION_MOVES).to_pylist()
    edges = [tuple(transition.values()) for transition in transitions]
    ranks = destinations.destination_rank(spark, tables_dir).collect()
    scores = {row.destination: row.score for row in ranks}
    assert scores == pytest.approx(compute_pagerank(edges), rel=1e-9)
    for row in ranks:
        assert row.moves_in == sum(
            n for _, target, n in edges if target == row.destination
        )
        assert row.moves_out == sum(
            n for source, _, n in edges if source == row.destination
        )
