"""Sales and customer tables, updated incrementally from their change feeds."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.types import StringType, StructType

from fareledger import schema
from fareledger.functions.tickets import all_not_null
from fareledger.incremental.tables import MergeTable
from fareledger.operators.changes import RECENCY_ORDER, get_latest_deliveries
from fareledger.operators.cleaning import customer_dim
from fareledger.operators.joins import join_on_non_null_key
from fareledger.sources.scratch import materialized


class RecordTable(MergeTable):
    """Records keyed by id, with delivery metadata that is null for the initial snapshot.

    A delivery is upserted only if it is newer than the stored one, so applying the feed is
    idempotent and independent of batching and order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        record_schema: StructType,
        feed_schema: StructType,
    ):
        recency_fields = (schema.DELIVERY[name] for name in RECENCY_ORDER)
        super().__init__(
            spark, path, schema.columns(*record_schema, *recency_fields), [key]
        )
        self.key = key
        self.set_aside = MergeTable(
            spark, f"{path}/set_aside", feed_schema, ["delivery_id"]
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert a batch as the next version. Quarantine rows with a null key in ``set_aside``."""
        self.set_aside.merge(
            self.set_aside.version + 1, deliveries.filter(isnull(self.key))
        )
        # Any delivery supersedes initial rows, whose all-null metadata lets the scan skip them.
        existing = (
            self.candidates(deliveries.filter(all_not_null(self.key)).select(self.key))
            .filter(isnotnull("delivery_id"))
            .select(
                col(self.key).alias("stored_key"),
                struct(*RECENCY_ORDER).alias("stored_stamp"),
            )
        )
        is_stale = [
            col(self.key) == col("stored_key"),
            struct(*RECENCY_ORDER) <= col("stored_stamp"),
        ]
        upserts = get_latest_deliveries(deliveries, self.key).join(
            existing, is_stale, "left_anti"
        )
        self.merge(self.version + 1, self._to_records(upserts))

    def _to_records(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def _with_last_change(self, df: DataFrame, last_changes: DataFrame) -> DataFrame:
        return join_on_non_null_key(df, last_changes, self.key)


class BookingTicketIndex(MergeTable):
    """A secondary index that stores a copy of the source table's tickets, keyed by booking."""

    def __init__(self, source: MergeTable, path: str, ticket_schema: StructType):
        super().__init__(source.spark, path, ticket_schema, schema.BOOKING_KEY)
        self.source = source

    def start(self) -> DataFrame:
        """Initialize the index from the source's initial snapshot if needed; return version 0."""
        self.start_from(self.source.read(0))
        return self.read(0)

    @contextmanager
    def touched_in(self, version: int) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield all tickets of the bookings changed in a source version, as ``(before, after)``.

        A correction that moves a ticket affects both its old and its new booking. This method also
        updates the index, so call ``start`` first and then process the versions in order.
        """
        changed_keys = self.source.keys_changed_in(version)
        new_tickets = self.source.written_in(version).select(*self.schema.names)
        old_tickets = self.source.lookup(changed_keys, version - 1).select(
            *self.schema.names
        )
        with (
            materialized(
                new_tickets.union(old_tickets).select(*self.keys).distinct()
            ) as affected_bookings,
            materialized(self.lookup(affected_bookings, version - 1)) as before,
        ):
            unchanged_tickets = join_on_non_null_key(
                before, changed_keys, *self.source.keys, "anti"
            )
            self.replace(
                version, affected_bookings, unchanged_tickets.unionByName(new_tickets)
            )
            yield before, self.written_in(version)


class SalesTable(RecordTable):
    """Raw sale records, with a booking index that stores the columns of ``ticket_schema``."""

    def __init__(
        self, spark: SparkSession, path: str, ticket_schema: StructType = schema.SALES
    ):
        super().__init__(spark, path, "sale_id", schema.SALES, schema.SALES_FEED)
        self.bookings = BookingTicketIndex(self, f"{path}/bookings", ticket_schema)


class FileLineageTable(MergeTable):
    """Sale records tagged with their source file, so that a file's load can be rolled back."""

    def __init__(self, spark: SparkSession, path: str):
        ticket_schema = schema.columns(*schema.SALES, file_name=StringType())
        super().__init__(spark, path, ticket_schema, ["file_name"])
        self.bookings = BookingTicketIndex(self, f"{path}/bookings", ticket_schema)

    def withdraw(self, file_name: str) -> None:
        """Delete a file's rows in the next version. Identical rows from other files are kept."""
        file_key = self.spark.range(1).select(lit(file_name).alias("file_name"))
        self.merge(self.version + 1, file_key.withColumn("is_removed", lit(True)))


class CustomerTable(RecordTable):
    """The cleaned customer dimension. The age band is recomputed on each update."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "customer_id", schema.CUSTOMER_DIM, schema.CUSTOMER_FEED
        )

    def _to_records(self, deliveries: DataFrame) -> DataFrame:
        return customer_dim(deliveries)
