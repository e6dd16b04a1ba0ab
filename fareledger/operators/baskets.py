"""Apriori-style frequent itemset mining over the destinations each customer buys.

An itemset can only be frequent if all its subsets are. Baskets are therefore pruned to frequent
destinations before pairs are counted, and only frequent pairs are extended to triples. No basket is
dropped or truncated because of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from fareledger.functions.tickets import APPROVED, has_status, all_not_null
from fareledger.operators.skew import find_hot_keys, salted_join, get_shuffle_partitions
from fareledger.schema import CUSTOMER_KEY
from fareledger.sources.scratch import materialize

MAX_BROADCAST_PAIRS = 2_000_000


def _extend_itemsets(sets: DataFrame, member: str) -> DataFrame:
    """Explode ``rest`` into the ``member`` column, keeping only subsequent items in ``rest``."""
    return (
        sets.select("*", posexplode("rest").alias("position", member))
        .withColumn("rest", F.slice("rest", col("position") + 2, size("rest")))
        .drop("position")
    )


def _candidate_triples(singles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate each basket's candidate triples from frequent pairs, in the task that counts them.

    Rows are repartitioned by item ``a`` and the basket items that form frequent pairs with it.
    Candidates are also pruned on ``(b, c)`` if the pairs are few enough to broadcast; otherwise
    the later support filter removes them.
    """
    paired_items = pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    triples = (
        singles.join(materialize(paired_items, "partners"), "a")
        .select("a", "customers", array_intersect("rest", "partners").alias("rest"))
        .repartition(get_shuffle_partitions(singles), "a", "rest")
        .transform(_extend_itemsets, "b")
        .select("a", "b", explode("rest").alias("c"), "customers")
    )
    if pairs.count() > MAX_BROADCAST_PAIRS:
        return triples
    return triples.join(
        broadcast(pairs.select("a", "b").toDF("b", "c")), ["b", "c"], "semi"
    )


def _add_itemset_metrics(
    sets: DataFrame, items: DataFrame, num_baskets: int
) -> DataFrame:
    """Replace item ids with destination names, and add support and lift."""
    for member in "abc":
        item_lookup = items.select("item", struct("destination", "customers"))
        sets = sets.join(item_lookup.toDF(member, f"item_{member}"), member, "left")

    def support(count_col: str) -> Column:
        return coalesce(col(count_col) / num_baskets, lit(1.0))

    expected = (
        support("item_a.customers")
        * support("item_b.customers")
        * support("item_c.customers")
    )
    names = array_sort(array(*(f"item_{member}.destination" for member in "abc")))
    return sets.select(
        *(
            names[index].alias(f"destination_{member}")
            for index, member in enumerate("abc")
        ),
        "customers",
        support("customers").alias("support"),
        (support("customers") / expected).alias("lift"),
    )


def find_frequent_destination_sets(
    sales: DataFrame, min_customers: int = 10, inverse_min_support: int = 1000
) -> DataFrame:
    """Find frequent destination pairs and triples.

    An itemset needs at least ``min_customers`` customers and a support of at least
    ``1 / inverse_min_support``.

    The number of frequent destinations is at most ``inverse_min_support`` times the mean basket
    size. This bounds the size and cost of every basket, however many tickets its customer has.
    Identical baskets are processed once. Pairs and triples are aggregated map-side, so only their
    counts are shuffled; between the two steps, each basket item is shuffled with the items after it.
    """
    visits = materialize(
        sales.filter(has_status(APPROVED) & all_not_null(*CUSTOMER_KEY, "destination"))
        .select(*CUSTOMER_KEY, "destination")
        .distinct(),
        "visits",
    )
    num_baskets = visits.select(*CUSTOMER_KEY).distinct().count()
    is_frequent = (col("customers") >= min_customers) & (
        col("customers") * inverse_min_support >= num_baskets
    )

    def find_frequent(sets: DataFrame, *members: str) -> DataFrame:
        return (
            sets.groupBy(*members)
            .agg(F.sum("customers").alias("customers"))
            .filter(is_frequent)
        )

    items = find_frequent(visits.withColumn("customers", lit(1)), "destination")
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )
    distinct_baskets = materialize(
        salted_join(visits, items, find_hot_keys(visits, ["destination"]), "inner")
        .groupBy(*CUSTOMER_KEY)
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("customers")),
        "baskets",
    )
    singles = _extend_itemsets(distinct_baskets, "a")
    pairs = materialize(
        find_frequent(singles.withColumn("b", explode("rest")), "a", "b"), "pairs"
    )
    triples = find_frequent(
        _candidate_triples(singles.filter(size("rest") > 1), pairs), "a", "b", "c"
    )
    return _add_itemset_metrics(
        triples.unionByName(pairs, allowMissingColumns=True), items, num_baskets
    )
