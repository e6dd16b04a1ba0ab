"""Connected components and PageRank on edge lists with ``source`` and ``target`` columns.

Each iteration is checkpointed to scratch storage to truncate the lineage, so a lost executor costs
at most one iteration. A checkpoint is deleted as soon as the next one is complete.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    some,
    stack,
    when,
)

from fareledger.operators.groups import with_totals
from fareledger.operators.skew import HotKeys, find_hot_keys, salted_join
from fareledger.sources.scratch import IterativeWorkspace, workspace


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("source", "target")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_totals(_symmetrise_edges(edges), hot_keys, smallest=F.min("target"))
        .filter(col("target") > col("source"))
        .select(
            col("target").alias("source"), least("source", "smallest").alias("target")
        )
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_smallest = col("target") == col("smallest")
    return with_totals(edges, hot_keys, smallest=F.min("target")).select(
        when(is_smallest, col("source")).otherwise(col("target")).alias("source"),
        col("smallest").alias("target"),
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = some(col("target") < col("source")) & (count("*") > 1)
    nodes = (
        _symmetrise_edges(edges).groupBy("source").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes takes about
    log n iterations.
    """
    endpoints = ("source", "target")
    checkpoints = IterativeWorkspace(edges.sparkSession)
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest(*endpoints).alias("source"), least(*endpoints).alias("target")
    )
    edges = checkpoints.store(oriented_edges.distinct())
    while not _is_forest_of_stars(edges):
        hot_keys = find_hot_keys(_symmetrise_edges(edges), ["source"])
        with workspace(edges.sparkSession) as scratch:
            large_star_edges = _large_star(edges, hot_keys)
            large_star_edges = (
                scratch.store(large_star_edges) if hot_keys else large_star_edges
            )
            edges = checkpoints.store(
                _small_star(large_star_edges, hot_keys).distinct()
            )
    return edges.select(
        explode(array("source", "target")).alias("node"),
        col("target").alias("component"),
    ).distinct()


def _iteration_range(damping: float, tolerance: float) -> range:
    """Return enough iterations to converge, as each scales the error by at most ``damping``.

    Without this cap, floating-point error on a very large graph could keep the measured change
    above ``tolerance``.
    """
    return range(math.ceil(math.log(tolerance / 2, damping)))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank score of each ``node`` from edges with a ``weight`` column.

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node,
    it teleports to a random node. Iteration stops when the L1 change in scores is within
    ``tolerance``. Each iteration is a single write, which also collects the metrics for the next
    one. The edge list is read more than once, so it should be materialized.
    """
    checkpoints = IterativeWorkspace(edges.sparkSession)
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    state, metrics = checkpoints.store_measured(
        nodes.withColumn("inflow", lit(0.0)), n=count("*")
    )
    num_nodes = metrics["n"] or 1
    score = col("inflow") + 1 / num_nodes
    out_edges = edges.withColumnRenamed("source", "node")
    hot_keys = find_hot_keys(out_edges, ["node"])
    with workspace(edges.sparkSession) as scratch:
        transitions = scratch.store(
            with_totals(out_edges, hot_keys, total=F.sum("weight")).select(
                "node",
                "target",
                (damping * col("weight") / col("total")).alias("share"),
            )
        )
        for _ in _iteration_range(damping, tolerance):
            contributions = salted_join(transitions, state, hot_keys, "inner").select(
                col("target").alias("node"), (col("share") * score).alias("inflow")
            )
            state, metrics = checkpoints.store_measured(
                state.select(
                    "node", lit(0.0).alias("inflow"), col("inflow").alias("previous")
                )
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.sum("inflow").alias("inflow"), F.sum("previous").alias("previous")
                ),
                followed=F.sum("inflow"),
                moved=F.sum(F.abs(col("inflow") - col("previous"))),
            )
            score = col("inflow") + (1 - (metrics["followed"] or 0)) / num_nodes
            # The teleport term changes by no more than the inflows do, hence the factor of 2.
            if 2 * (metrics["moved"] or 0) <= tolerance:
                break
    return state.select("node", score.alias("score"))
