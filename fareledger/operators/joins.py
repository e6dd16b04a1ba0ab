"""Null-safe joins, in which null keys match each other as they do in ``groupBy``.

Spark broadcasts the right side only if it is small enough. Otherwise both sides are reshuffled,
even one that comes from an aggregation, which adaptive query execution needs to split a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum rows a Bloom filter broadcasts. Each is a 64-bit word, in which a key sets three bits.
MAX_SIEVE_WORDS = 2**20
_KEYS_PER_WORD = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a null-safe match in ``other``."""
    return null_safe_join(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has no null-safe match in ``other``."""
    return null_safe_join(rows, other.select(*keys), keys, "left_anti")


def join_on_non_null_key(
    rows: DataFrame, other: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or anti join on one key. Rows with a null key bypass the join to avoid skew."""
    joined = rows.filter(isnotnull(key)).join(other, key, how)
    return rows.filter(isnull(key)).unionByName(joined, allowMissingColumns=True)


class BloomFilter:
    """A Bloom filter built from ``keys_df``, used to prefilter rows before a shuffle join.

    There are no false negatives, even for null keys. The false positive rate is about 1% and rises
    beyond a few million keys. Pass an upper bound on the number of keys as ``count`` to reduce the
    broadcast size.
    """

    def __init__(self, keys_df: DataFrame, count: int | None = None):
        num_words = MAX_SIEVE_WORDS if count is None else count // _KEYS_PER_WORD + 1
        # Cast first: hashes depend on data types, and the probe side's key types may differ.
        key_hash = xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in keys_df.schema)
        )
        word_index = pmod(
            shiftright(key_hash, 18), lit(min(num_words, MAX_SIEVE_WORDS))
        )
        offsets = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function("shiftleft", one, offset) for offset in offsets
        )
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        self._words = broadcast(
            keys_df.groupBy(word_index.alias("_word")).agg(
                bitwise_not(bit_or(mask)).alias("_unset")
            )
        )
        self._passes = (word_index == col("_word")) & (
            col("_unset").bitwiseAND(mask) == 0
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return rows.join(self._words, self._passes, "left_semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(self._words, self._passes, "left_anti")
