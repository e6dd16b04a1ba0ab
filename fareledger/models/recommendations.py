"""Destination recommendations based on the visits of similar customers.

Customers are clustered by preference using a mixture of multinomials fitted by hard
expectation-maximisation. Each cluster ranks every destination, and a customer is recommended their
cluster's top unvisited ones. The cost is linear in the number of visits: customers are never
cross-joined with each other or with destinations, and no candidate destination is pruned up front.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    desc,
    isnull,
    lit,
    posexplode,
    transform,
    zip_with,
)

from fareledger.functions.tickets import APPROVED, has_status, all_not_null
from fareledger.models.evidence import scaled_log_likelihood, most_likely_class
from fareledger.operators.groups import with_row_number
from fareledger.operators.history import find_hot_customers
from fareledger.operators.skew import HotKeys, find_hot_keys, salted_join
from fareledger.schema import CUSTOMER_KEY
from fareledger.sources.scratch import materialize

# Pseudo-count that smooths each cluster's destination distribution towards the global one.
_PRIOR_VISITS = 50


class _PreferenceClustering:
    """Hard EM steps. A *membership* DataFrame maps customers to a zero-based cluster ``group``."""

    def __init__(self, visits: DataFrame, count: int):
        self.visits = visits
        self.count = count
        self.busy = find_hot_customers(visits)
        self.popular = find_hot_keys(visits, ["destination"])
        self._all_visits = visits.count()

    def seed(self) -> DataFrame:
        """Initialise one cluster per top destination, containing all of its visitors."""
        top_destinations = (
            self.visits.groupBy("destination")
            .count()
            .orderBy(desc("count"), "destination")
            .take(self.count)
        )
        names = lit([row.destination for row in top_destinations]).cast("array<string>")
        group = (array_position(names, col("destination")) - 1).alias("group")
        return self.visits.select(*CUSTOMER_KEY, group).filter(col("group") >= 0)

    def tastes(self, membership: DataFrame) -> DataFrame:
        """Compute each destination's smoothed ``visitors`` count per cluster (M-step)."""
        group_counts = [count_if(col("group") == group) for group in range(self.count)]
        member_visits = salted_join(self.visits, membership, self.busy, "inner")
        prior = count_if(isnull("group")) * _PRIOR_VISITS / self._all_visits
        preferences = (
            member_visits.unionByName(self.visits, allowMissingColumns=True)
            .groupBy("destination")
            .agg(array(*group_counts).alias("counts"), prior.alias("prior"))
            .select(
                "destination",
                transform("counts", lambda n: n + col("prior")).alias("visitors"),
            )
        )
        return materialize(preferences, "tastes")

    def assign(self, preferences: DataFrame) -> DataFrame:
        """Assign each customer to the maximum-likelihood cluster for their visits (E-step)."""
        size_aggs = (F.sum(col("visitors")[group]) for group in range(self.count))
        group_sizes = lit(list(preferences.agg(*size_aggs).fillna(1).first()))
        scores = zip_with(
            "visitors", group_sizes, lambda n, size: scaled_log_likelihood(n / size)
        )
        log_likelihoods = preferences.select("destination", scores.alias("evidence"))
        membership = (
            salted_join(self.visits, log_likelihoods, self.popular, "inner")
            .groupBy(*CUSTOMER_KEY)
            .agg(most_likely_class("evidence", [0] * self.count).alias("group"))
        )
        return materialize(membership, "membership")


def _rank_destinations_by_group(preferences: DataFrame) -> DataFrame:
    counts = preferences.select(
        "destination", posexplode("visitors").alias("group", "visitors")
    )
    order_by = (desc("visitors"), "destination")
    ranked = with_row_number(counts, find_hot_keys(counts, ["group"]), "rank", order_by)
    return materialize(ranked.drop("visitors"), "lists")


def _get_top_unvisited_ranks(
    visited: DataFrame, hot_customers: HotKeys, top_k: int
) -> DataFrame:
    """Return the ranks of each customer's ``top_k`` unvisited destinations.

    The n-th unvisited rank is n plus the number of visited ranks preceded by fewer than n
    unvisited ranks.
    """
    unvisited_before = col("rank") - col("visit_no")
    unvisited_ranks = (n + count_if(unvisited_before < n) for n in range(1, top_k + 1))
    return (
        with_row_number(visited, hot_customers, "visit_no", ["rank"])
        .groupBy(*CUSTOMER_KEY, "group")
        .agg(array(*unvisited_ranks).alias("ranks"))
        .select(*CUSTOMER_KEY, "group", posexplode("ranks").alias("position", "rank"))
    )


def recommend_destinations(
    sales: DataFrame,
    cutoff: date,
    top_k: int = 5,
    groups: int = 32,
    num_iterations: int = 1,
) -> DataFrame:
    """Recommend up to ``top_k`` new destinations per customer, based on visits before the cutoff.

    ``num_iterations`` is the number of EM iterations and must be at least 1.
    """
    is_past_approval = has_status(APPROVED) & (col("purchase_date") < cutoff)
    visits = sales.filter(is_past_approval & all_not_null(*CUSTOMER_KEY, "destination"))
    visits = materialize(
        visits.select(*CUSTOMER_KEY, "destination").distinct(), "visits"
    )
    model = _PreferenceClustering(visits, groups)
    membership = model.seed()
    for _ in range(num_iterations):
        membership = model.assign(model.tastes(membership))
    ranked = _rank_destinations_by_group(model.tastes(membership))

    member_visits = salted_join(visits, membership, model.busy, "inner")
    hot_keys = find_hot_keys(member_visits, ["group", "destination"])
    visited = salted_join(member_visits, ranked, hot_keys, "inner").drop("destination")
    top_ranks = materialize(
        _get_top_unvisited_ranks(visited, model.busy, top_k), "free-ranks"
    )
    return salted_join(
        top_ranks, ranked, find_hot_keys(top_ranks, ["group", "rank"]), "inner"
    ).select(*CUSTOMER_KEY, (col("position") + 1).alias("choice_no"), "destination")
