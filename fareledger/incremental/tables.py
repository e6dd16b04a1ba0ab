"""Incrementally updated Parquet tables with merge-on-read semantics.

A table is a *base* snapshot plus numbered *increments*, merged at read time. Corrections touch ids
across the whole table, so copy-on-write would rewrite nearly every file for each batch. Increments
are compacted into a new base once they reach the count and size thresholds.

Keyed tables are sorted by a hash *bucket* of each key column and written in small row groups. A
lookup filters on the buckets of its keys, so Parquet skips row groups that contain none of them.

Writes are idempotent per version, and earlier versions remain readable. A job that derives version
n of its tables from version n - 1 can therefore be safely rerun after failing at any point.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from fareledger.operators.joins import BloomFilter, semi_join, null_safe_join
from fareledger.operators.skew import Transform, find_hot_keys, salted_join
from fareledger.schema import columns
from fareledger.sources import files
from fareledger.sources.scratch import materialized
from fareledger.sources.versions import VersionedFolder

COMPACT_FROM_INCREMENTS = 8
COMPACTION_THRESHOLD_RATIO = 0.1
# Every read opens all increments, so cap their number even when they are tiny.
MAX_INCREMENTS = 256

ROWS_PER_GROUP = 8_192
# Dictionary encoding these columns would cost a dictionary per row group for little or no gain.
_HIGH_CARDINALITY_COLUMNS = (
    "sale_id",
    "customer_id",
    "booking_ref",
    "delivery_id",
    "recorded_at",
)
# Bounds the number of values a lookup collects to the driver per key column.
NUM_BUCKETS = 2**14
# A longer IN list is slow to plan and to evaluate per row group, and prunes few of them.
MAX_LISTED_BUCKETS = NUM_BUCKETS // 4


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def _parquet_source_sql(folders: Sequence[str]) -> str:
    """Build a SQL table reference for the Parquet files in folders that share a parent."""
    parent = folders[0].rpartition("/")[0]
    names = (path.rpartition("/")[2] for path in folders)
    return f"parquet.`{parent.replace('`', '``')}/{{{','.join(names)}}}`"


class AppendTable:
    """An append-only table. Version 0 holds the initial rows and is empty by default."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._increment_schema = schema
        self._bases = VersionedFolder(spark, f"{path}/bases")
        self._increments = VersionedFolder(spark, f"{path}/increments")

    @property
    def version(self) -> int:
        """The latest committed version."""
        return max(self._increments.latest(), self._bases.latest())

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._bases.committed() or self._increments.committed())

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial rows as version 0, unless the table already exists."""
        if not self.exists:
            self._write(self._bases, 0, rows.to(self.schema))

    def append(self, version: int, rows: DataFrame) -> None:
        """Write the increment for a version, then compact if needed."""
        self._write(self._increments, version, rows.to(self._increment_schema))
        if self._is_due_for_compaction():
            self.compact()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        base, increments = self._folders(version)
        return self._scan([*base, *increments], self.schema)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in a version."""
        return self._scan([self._increments.committed()[version]], self.schema)

    def compact(self) -> None:
        """Compact the increments into a new base, so reads no longer need to merge them."""
        self._write(self._bases, self.version, self.read())

    def obsolete_folders(self, keep_from: int) -> list[str]:
        """List folders unused by versions ``keep_from`` and later. Call only while no job runs."""
        base, increments = self._folders(keep_from)
        stores = (self._bases, self._increments)
        retained = [
            path for s in stores for n, path in s.committed().items() if n >= keep_from
        ]
        return [
            path
            for s in stores
            for path in s.folders_except([*base, *increments, *retained])
        ]

    def _write(self, store: VersionedFolder, version: int, rows: DataFrame) -> None:
        store.write(version, rows)

    def _folders(self, version: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the base, if any, and the later increments that make up a version."""
        limit = float("inf") if version is None else version
        bases = {n: path for n, path in self._bases.committed().items() if n <= limit}
        base_version = max(bases, default=0)
        increments = self._increments.committed().items()
        return list(bases.values())[-1:], [
            path for n, path in increments if base_version < n <= limit
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.range(0).select().to(schema).filter(lit(False))

    def _is_due_for_compaction(self) -> bool:
        base, increments = self._folders(None)
        if len(increments) < COMPACT_FROM_INCREMENTS:
            return False
        if len(increments) >= MAX_INCREMENTS:
            return True
        base_size, increments_size = (
            sum(files.size_in_bytes(self.spark, folder) for folder in folders)
            for folders in (base, increments)
        )
        return increments_size >= COMPACTION_THRESHOLD_RATIO * base_size


class MergeTable(AppendTable):
    """A keyed table where a change replaces or deletes all rows of a key. Keys may be null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)
        self._increment_schema = columns(
            *schema, version=LongType(), is_removed=BooleanType()
        )
        bucket_fields = {f"{key}_bucket": IntegerType() for key in keys}
        self._stored_schema = columns(*self._increment_schema, **bucket_fields)

    def merge(self, version: int, changes: DataFrame) -> None:
        """Upsert rows by key. A row with ``is_removed`` set to true is a tombstone for its key."""
        self.append(version, changes.withColumn("version", lit(version)))

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> None:
        """Upsert ``rows`` and delete any of ``keys`` that have no replacement row."""
        tombstones = keys.withColumn("is_removed", lit(True))
        self.merge(version, rows.unionByName(tombstones, allowMissingColumns=True))

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version if version is None else version
        base, increments = self._folders(version)
        if not (base and increments):
            return self._reconcile(version, lambda rows: rows)
        # Most base rows never change; the Bloom filter lets them bypass the shuffle.
        bloom_filter = BloomFilter(
            self._scan(increments, self.schema).select(*self.keys)
        )
        unchanged = bloom_filter.rejected(self._scan(base, self.schema))
        return unchanged.unionByName(self._reconcile(version, bloom_filter.passing))

    def lookup(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows that match a row of ``lookup_df`` on all of its columns.

        Lookups on key columns prune the table with ``candidates`` before any shuffle. A partial
        key must not be null.
        """
        join_cols = lookup_df.columns
        lookup_df = self._typed(lookup_df)
        if not set(join_cols) <= set(self.keys):
            return semi_join(self.read(version), lookup_df, join_cols)
        candidates = self.candidates(lookup_df, version)
        if set(join_cols) == set(self.keys):
            return semi_join(candidates, lookup_df.distinct(), join_cols)
        return salted_join(
            candidates,
            lookup_df.distinct(),
            find_hot_keys(candidates, join_cols),
            "semi",
        )

    def candidates(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching on key columns, plus a few false positives for a join to drop.

        Bucket filters prune the scan, and a size-bounded Bloom filter drops nearly all other rows.
        """
        if not any(self._folders(version)):
            return self.read(version)
        key_cols = lookup_df.columns
        lookup_df = self._typed(lookup_df)
        bucket_aggs = (
            collect_set(_hash_bucket([name], NUM_BUCKETS)) for name in key_cols
        )
        count, *buckets = lookup_df.agg(F.count("*"), *bucket_aggs).first()
        filters = (
            expr(f"{name}_bucket IN ({','.join(map(str, [-1, *bucket_ids]))})")
            for name, bucket_ids in zip(key_cols, buckets, strict=True)
            if len(bucket_ids) <= MAX_LISTED_BUCKETS
        )
        in_buckets = reduce(and_, filters, lit(True))
        bloom_filter = BloomFilter(lookup_df, count)
        return self._reconcile(
            version, lambda rows: bloom_filter.passing(rows.filter(in_buckets))
        )

    def written_in(self, version: int) -> DataFrame:
        return self._surviving(self._increment(version))

    def keys_changed_in(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted in a version, once per row written."""
        return self._increment(version).select(*self.keys)

    def as_sql(self, column_names: Sequence[str]) -> str:
        """Build a view query for the given columns of the latest version. Requires a base."""
        base, increments = self._folders(None)
        selected = ", ".join(column_names)
        keys = ", ".join(self.keys)
        if not increments:
            return f"SELECT {selected} FROM {_parquet_source_sql(base)}"
        same_key = " AND ".join(f"stored.{key} <=> latest.{key}" for key in self.keys)
        return f"""
            WITH changes AS (SELECT * FROM {_parquet_source_sql(increments)}),
                 latest AS (SELECT {keys}, max(version) AS version FROM changes GROUP BY {keys})
            SELECT {selected} FROM {_parquet_source_sql(base)} stored ANTI JOIN latest ON {same_key}
            UNION ALL
            SELECT {selected}
            FROM changes stored SEMI JOIN latest ON {same_key} AND stored.version = latest.version
            WHERE is_removed IS NOT TRUE
        """

    def _write(self, store: VersionedFolder, version: int, rows: DataFrame) -> None:
        buckets = {
            f"{key}_bucket": _hash_bucket([key], NUM_BUCKETS) for key in self.keys
        }
        rows = rows.withColumns(buckets)
        if store is self._bases:
            # Unlike a plain repartition, rebalance splits a hot key's bucket across tasks.
            rows = rows.hint("rebalance", next(iter(buckets)))
        options = {"parquet.block.row.count.limit": ROWS_PER_GROUP}
        options |= {
            f"parquet.enable.dictionary#{name}": False
            for name in _HIGH_CARDINALITY_COLUMNS
        }
        # A single numeric sort key lets Spark use radix sort instead of comparing rows.
        sort_key = reduce(
            lambda high, low: high * NUM_BUCKETS + low, map(col, list(buckets)[:2])
        )
        store.write(version, rows.sortWithinPartitions(sort_key), **options)

    def _typed(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.to(columns(*(self.schema[name] for name in lookup_df.columns)))

    def _increment(self, version: int) -> DataFrame:
        return self._scan(
            [self._increments.committed()[version]], self._increment_schema
        )

    def _reconcile(self, version: int | None, key_filter: Transform) -> DataFrame:
        """Return the latest rows for each key, without tombstones. Base rows have null versions."""
        base, increments = self._folders(version)
        folders = [*base, *increments]
        rows = key_filter(self._scan(folders, self._stored_schema))
        if len(folders) > 1:
            changes = key_filter(self._scan(folders[1:], self._stored_schema))
            last_changes = changes.groupBy(*self.keys).agg(
                F.max("version").alias("last_change")
            )
            rows = self._with_last_change(rows, last_changes).filter(
                isnull("last_change") | (col("version") == col("last_change"))
            )
        return self._surviving(rows)

    def _with_last_change(self, rows: DataFrame, last_changes: DataFrame) -> DataFrame:
        return null_safe_join(rows, last_changes, self.keys)

    def _surviving(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col("is_removed").eqNullSafe(True)).select(
            *self.schema.names
        )


class CounterTable(MergeTable):
    """A table of counts by key, updated incrementally by adding deltas."""

    def add(self, version: int, deltas: DataFrame) -> None:
        """Add deltas to the previous version's counts, deleting keys whose counts all reach 0."""
        count_cols = [name for name in self.schema.names if name not in self.keys]
        all_zero = reduce(and_, (col(name) == 0 for name in count_cols))
        with materialized(deltas) as materialized_deltas:
            totals = (
                self.lookup(materialized_deltas.select(*self.keys), version - 1)
                .unionByName(materialized_deltas)
                .groupBy(*self.keys)
                .agg(*(F.sum(name).alias(name) for name in count_cols))
            )
            self.merge(version, totals.withColumn("is_removed", all_zero))
