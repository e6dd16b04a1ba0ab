"""Hot key detection and data skew mitigation.

A sales counter, an agency or the null customer can account for a third of all rows. Operators detect
these *hot keys* first and use a more expensive plan only for them. This affects performance only:
every row is processed, and the result does not depend on which keys are treated as hot.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# Approximate maximum rows a task groups and sorts, regardless of the session's partition count.
ROWS_PER_TASK = 400_000

# A key is hot above half an average shuffle partition or ROWS_PER_TASK, provided it has enough rows
# to justify the more expensive plan. The setting overrides this rule with a fixed row threshold.
MIN_HOT_KEY_ROWS = 100_000
HOT_KEY_ROWS_SETTING = "spark.fareledger.hotKeyRows"

# Caps the per-key data that is collected or broadcast. Keys beyond this limit use the regular plan,
# and each accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4
_REPLICAS_PER_CHUNK = 10_000
_ROWS_PER_SALT = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The most frequent values of a set of key columns.

    ``shares`` maps each hot key's hash to its fraction of all rows.
    ``could_be_hot`` is a prefilter on raw values which, unlike a hash, supports predicate pushdown.
    ``total_rows`` is the estimated row count across all keys.
    """

    keys: tuple[str, ...]
    key_hash: Column
    shares: Mapping[int, float]
    could_be_hot: Column
    total_rows: float

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key; never null."""
        return self.key_hash.isin(*self.shares)

    def route(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to hot-key rows and ``ordinary`` to the rest, then union the results.

        The transforms must be logically equivalent. ``ordinary`` receives rows partitioned by the
        keys, so all its aggregations and windows that include those keys reuse one shuffle.
        ``hot`` receives its rows without repartitioning.
        """
        if not self:
            return ordinary(self._partitioned(rows))
        is_hot = self.could_be_hot & self.is_hot
        ordinary_rows = self._partitioned(rows.filter(~is_hot))
        return ordinary(ordinary_rows).unionByName(hot(rows.filter(is_hot)))

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys, letting Spark coalesce small inputs to one partition per core."""
        num_partitions = math.ceil(self.total_rows / ROWS_PER_TASK)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        if num_partitions <= min(num_cores, get_shuffle_partitions(rows)):
            return rows.repartition(*self.keys)
        return rows.repartition(num_partitions, *self.keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys, including null, with enough rows to overload a task.

    Triggers one job, which reads only the key columns and shuffles a small sample of their hashes.
    """
    threshold_override = rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
    min_rows = int(threshold_override or MIN_HOT_KEY_ROWS)
    min_share = 0 if threshold_override else 0.5 / get_shuffle_partitions(rows)
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, min_rows)
    fraction = sample_threshold / min_rows
    # Cast first: hashes are type-dependent, and the other side of a join may use other key types.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    first_key_is_integral = isinstance(rows.schema[keys[0]].dataType, IntegralType)
    leading_id = col(keys[0]) if first_key_is_integral else lit(0)
    sample_counts = (
        rows.select(key_hash.alias("key_hash"), leading_id.alias("id"))
        .sample(fraction=fraction, seed=0)
        .rollup("key_hash")
        .agg(count("*").alias("times"), F.min("id").alias("id"))
        .filter(col("times") > sample_threshold)
        .orderBy(desc("times"), "key_hash")
        .take(1 + MAX_HOT_KEYS)
    )
    # The first row is the rollup's grand total.
    total_rows = sample_counts[0].times / fraction if sample_counts else 0
    hot_threshold = min(min_share * total_rows, ROWS_PER_TASK)
    hot = [row for row in sample_counts[1:] if row.times / fraction > hot_threshold]
    hot_ids = {row.id for row in hot}
    could_be_hot = leading_id.isNotNull() & leading_id.isin(*hot_ids - {None})
    if None in hot_ids:
        could_be_hot |= leading_id.isNull()
    shares = {row.key_hash: row.times / sample_counts[0].times for row in hot}
    return HotKeys(tuple(keys), key_hash, shares, could_be_hot, total_rows)


def salted_join(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Left, inner or semi join on ``hot_keys.keys``, salting hot keys to spread them across tasks.

    The salt is derived from the source partition id. Unlike a row hash, this also separates exact
    duplicates; unlike a random number, it is stable across task retries. Salts are allocated in
    proportion to each key's row share, so the lookup grows by only a few keys per shuffle partition
    and a broadcastable lookup stays small.
    """
    if not hot_keys:
        return rows.join(lookup, list(hot_keys.keys), how)
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    num_salts_by_hash = map_from_arrays(
        lit(list(hot_keys.shares)).cast("array<bigint>"),
        lit([math.ceil(share * total_salts) for share in hot_keys.shares.values()]),
    )
    num_salts = when(hot_keys.is_hot, num_salts_by_hash[hot_keys.key_hash]).otherwise(1)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        rows.withColumn("_salt", spark_partition_id() % num_salts)
        .join(
            lookup.withColumn("_salt", exploded_salts), [*hot_keys.keys, "_salt"], how
        )
        .drop("_salt")
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Inner join on many-to-many keys, using salting to spread the fan-out across tasks.

    The inputs are too small to be detected as skewed even when the output is. Left rows are
    therefore counted per key and salted by a hash of ``salt_by``, with a few rows per salt. Right
    rows are replicated for every salt.
    """
    num_partitions = get_shuffle_partitions(left)
    salted_keys = [*keys, "_salt"]
    num_salts = least(
        ceil(count("*") / _ROWS_PER_SALT), lit(_ROWS_PER_SALT * num_partitions)
    )
    salt_counts = left.groupBy(*keys).agg(num_salts.alias("_salts"))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        rows = (
            rows.join(salt_counts, list(keys)).withColumn("_salt", salt).drop("_salts")
        )
        return rows.repartition(num_partitions, *salted_keys)

    salted_left = with_salt(left, pmod(xxhash64(salt_by), "_salts"))
    replicated_right = with_salt(right, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_left.join(replicated_right, salted_keys).drop("_salt")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, splitting large counts across tasks."""
    chunk_offsets = sequence(lit(0), col(count_col) - 1, lit(_REPLICAS_PER_CHUNK))
    chunk_size = least(col(count_col) - col("_first"), lit(_REPLICAS_PER_CHUNK))
    return (
        rows.withColumn("_first", explode(chunk_offsets))
        .repartition(get_shuffle_partitions(rows))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_first", "_copy")
    )
