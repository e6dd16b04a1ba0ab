"""Build a generalized suffix array with longest common prefix (LCP) lengths in pure Spark SQL.

The input has one row per symbol: its ``sequence``, its ``position`` in that sequence, the suffix
length ``remaining``, and the symbol itself as the initial ``rank``. Each pass ranks longer prefixes
by the ranks of their parts (Manber and Myers, 1993). As in Dementiev et al., "Better External
Memory Suffix Array Construction" (2008), each pass performs several doublings to reduce shuffles.

Only distinct prefixes are sorted, so very frequent prefixes do not skew the sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from fareledger.sources.scratch import Workspace

# A rank holds the sorted partition's id in its high bits and the row number in this many low bits.
_ROW_BITS = 33


def _rank_longer_prefixes(suffixes: DataFrame, depth: int, n_parts: int) -> DataFrame:
    """Rank prefixes of length ``n_parts * depth`` from the ranks of those of length ``depth``."""
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    part_columns = [f"part_{n}" for n in range(n_parts)]
    extended = suffixes.select(
        "sequence",
        "position",
        "remaining",
        *(
            lead("rank", n * depth, -1).over(sequence_window).alias(name)
            for n, name in enumerate(part_columns)
        ),
    )
    ranks = (
        extended.groupBy(*part_columns)
        .agg(count("*").alias("ties"))
        .orderBy(*part_columns)
        .withColumn("rank", monotonically_increasing_id())
    )
    return (
        extended.join(ranks, part_columns)
        .withColumn("parts", array(*part_columns))
        .drop(*part_columns)
    )


def with_preceding_value(ranked: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among rows with a lower ``rank``.

    ``ranked`` must be materialized. Each sorted partition is processed independently, and values
    are carried across partition boundaries by broadcasting one row per partition.
    """
    rows = ranked.withColumns({"_block": shiftright("rank", _ROW_BITS), name: value})
    preceding_frame = (Window.unboundedPreceding, -1)
    last_in_block = max_by(name, when(col(name).isNotNull(), col("rank")))
    boundary_values = rows.groupBy("_block").agg(
        last(last_in_block, ignorenulls=True)
        .over(Window.orderBy("_block").rowsBetween(*preceding_frame))
        .alias("_carried")
    )
    block_window = (
        Window.partitionBy("_block").orderBy("rank").rowsBetween(*preceding_frame)
    )
    return (
        rows.join(broadcast(boundary_values), "_block")
        .withColumn(
            name, coalesce(last(name, ignorenulls=True).over(block_window), "_carried")
        )
        .drop("_block", "_carried")
    )


def _extend_common_prefixes(
    pairs: DataFrame, level: DataFrame, depth: int
) -> DataFrame:
    """Extend ``lcp`` by ``depth`` symbols for each consecutive matching part that follows it."""
    for side in ("suffix", "previous"):
        parts = level.select(
            "sequence", "position", col("parts").alias(f"{side}_parts")
        )
        join_keys = {
            "sequence": col(f"{side}.sequence"),
            "position": col(f"{side}.position") + col("lcp"),
        }
        pairs = (
            pairs.withColumns(join_keys)
            .join(parts, list(join_keys), "left")
            .drop(*join_keys)
        )
    matches = zip_with(
        "suffix_parts", "previous_parts", lambda a, b: (a == b) & (a >= 0)
    )
    n_matching = coalesce(
        array_position(array_append(matches, False), False) - 1, lit(0)
    )
    return pairs.withColumn("lcp", (col("lcp") + n_matching * depth).cast("int")).drop(
        "suffix_parts", "previous_parts"
    )


def build_suffix_array(
    symbols: DataFrame, work: Workspace, doublings_per_pass: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return all suffixes with their final ``rank``, and each rank's ``lcp`` with the previous one.

    Symbols must be non-negative. Ranks are not consecutive, and equal suffixes share a rank.
    """
    n_parts = 2**doublings_per_pass
    levels = []
    suffixes = symbols
    depth = 1
    unresolved_ties = True
    while unresolved_ties:
        suffixes, metrics = work.store_measured(
            _rank_longer_prefixes(suffixes, depth, n_parts),
            undecided=count_if(
                (col("ties") > 1) & (col("remaining") > depth * n_parts)
            ),
        )
        levels.append((suffixes, depth))
        depth = depth * n_parts
        unresolved_ties = metrics["undecided"]

    suffix = struct("sequence", "position")
    distinct = work.store(suffixes.groupBy("rank").agg(F.min(suffix).alias("suffix")))
    pairs = with_preceding_value(distinct, "previous", col("suffix")).withColumn(
        "lcp", lit(0)
    )
    for level, depth in reversed(levels):
        pairs = _extend_common_prefixes(pairs, level, depth)
    return suffixes.drop("parts", "ties"), work.store(pairs.select("rank", "lcp"))
