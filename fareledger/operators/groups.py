"""Skew-tolerant window functions for groups that may be too large for one task.

``apply_per_group`` runs the same transform over ordinary and hot groups, passing it a
``WindowedGroups`` or a ``RangePartitionedGroups`` object. The former uses plain windows. The latter
returns the same values without shuffling an entire group to one task.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from fareledger.operators.joins import null_safe_join
from fareledger.operators.skew import HotKeys
from fareledger.sources.scratch import materialize

Order = Sequence[Column | str]


class WindowedGroups:
    """Window functions over groups that each fit in one task. Null keys are grouped together."""

    def __init__(self, keys: Sequence[str]):
        self.keys = tuple(keys)

    def split_by(self, *keys: str) -> Self:
        """Return a copy with additional grouping keys, which must have low cardinality."""
        return type(self)((*self.keys, *keys))

    def with_totals(self, rows: DataFrame, **totals: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in totals.items()}
        )

    def with_row_number(self, rows: DataFrame, name: str, order: Order) -> DataFrame:
        """Add a 1-based row number within each group. Ties get consecutive numbers."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn(name, row_number().over(window).cast("bigint"))

    def with_previous(
        self, rows: DataFrame, name: str, value_col: str, order: Order
    ) -> DataFrame:
        """Add ``value_col`` lagged by one row, which is null for the first row of each group."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn(name, lag(value_col).over(window))


class RangePartitionedGroups(WindowedGroups):
    """Equivalent window functions for a bounded number of arbitrarily large groups.

    Ordered functions range-partition the groups into sorted, task-sized partitions, compute within
    each one, and carry over offsets or boundary values from preceding partitions. Each broadcast
    has at most one row per hot key plus one per shuffle partition, regardless of data size.
    """

    def with_totals(self, rows: DataFrame, **totals: Column) -> DataFrame:
        totals_df = rows.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in totals.items())
        )
        return null_safe_join(rows, broadcast(totals_df), self.keys)

    def with_row_number(self, rows: DataFrame, name: str, order: Order) -> DataFrame:
        partitioned = self._slice(rows, order)
        row_count = count("*")
        preceding_count = F.sum(row_count).over(self._across_slices()) - row_count
        offsets = partitioned.groupBy(*self.keys, "_slice").agg(
            (preceding_count + 1 - F.min("_position")).alias("_offset")
        )
        return (
            null_safe_join(partitioned, broadcast(offsets), (*self.keys, "_slice"))
            .withColumn(name, col("_position") + col("_offset"))
            .drop("_slice", "_position", "_offset")
        )

    def with_previous(
        self, rows: DataFrame, name: str, value_col: str, order: Order
    ) -> DataFrame:
        partitioned = self._slice(rows, order)
        boundaries = partitioned.groupBy(*self.keys, "_slice").agg(
            F.min("_position").alias("_start"),
            lag(max_by(value_col, "_position"))
            .over(self._across_slices())
            .alias("_carried"),
        )
        partition_window = Window.partitionBy(*self.keys, "_slice").orderBy("_position")
        is_partition_start = col("_position") == col("_start")
        previous = when(is_partition_start, col("_carried")).otherwise(
            lag(value_col).over(partition_window)
        )
        return (
            null_safe_join(partitioned, broadcast(boundaries), (*self.keys, "_slice"))
            .withColumn(name, previous)
            .drop("_slice", "_position", "_start", "_carried")
        )

    def _across_slices(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _slice(self, rows: DataFrame, order: Order) -> DataFrame:
        """Range-partition and sort the rows, adding ``_slice`` and ``_position``.

        ``_slice`` is the partition id, and ``_position`` is consecutive within a partition. The
        input partition id breaks ties, so even identical rows can be split across partitions.
        Spark resamples the range bounds on every evaluation, so the result is materialized.
        """
        sort_key = (*self.keys, *order, "_origin")
        partitioned = (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*sort_key)
            .sortWithinPartitions(*sort_key)
            .withColumn("_slice", spark_partition_id())
            .withColumn("_position", monotonically_increasing_id())
            .drop("_origin")
        )
        return materialize(partitioned, "slices")


def apply_per_group(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, WindowedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, groups)`` to rows grouped by ``hot_keys.keys``, handling skew."""
    return hot_keys.route(
        rows,
        ordinary=lambda df: transform(df, WindowedGroups(hot_keys.keys)),
        hot=lambda df: transform(df, RangePartitionedGroups(hot_keys.keys)),
    )


def with_row_number(
    rows: DataFrame, hot_keys: HotKeys, name: str, order: Order
) -> DataFrame:
    """Add a 1-based row number within each group, handling skew."""
    return apply_per_group(
        rows, hot_keys, lambda df, groups: groups.with_row_number(df, name, order)
    )


def with_totals(rows: DataFrame, hot_keys: HotKeys, **totals: Column) -> DataFrame:
    """Add group-level aggregates to every row, handling skew."""
    return apply_per_group(
        rows, hot_keys, lambda df, groups: groups.with_totals(df, **totals)
    )
