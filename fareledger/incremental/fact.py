"""Incremental maintenance of the fact table, with the same result as a full reload.

A new ticket can reclassify purchases made years ago, so the table cannot be append-only. Each batch
re-aggregates the affected bookings, updates their customers' state, and fully reclassifies only the
customers flagged ``is_reopened``. A hot customer's historical rows are neither re-aggregated nor
rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null
from pyspark.sql.types import LongType

from fareledger.incremental.records import FileLineageTable, SalesTable
from fareledger.incremental.tables import MergeTable
from fareledger.operators import standings
from fareledger.operators.classification import purchase_rows, with_purchase_class
from fareledger.operators.history import find_hot_customers
from fareledger.operators.joins import anti_join, null_safe_join
from fareledger.operators.legs import PARTIAL_AGGREGATE_COLUMNS, to_partial_aggregates
from fareledger.schema import (
    BOOKING_KEY,
    CUSTOMER_KEY,
    PURCHASE_KEY,
    PURCHASE_FACT,
    columns,
)
from fareledger.sources.scratch import materialized

_FACT_WITH_COUNTS_SCHEMA = columns(
    *PURCHASE_FACT,
    sale_id=LongType(),
    ticket_rows=LongType(),
    approved=LongType(),
    canceled=LongType(),
)


def build_fact_with_counts(sales: DataFrame) -> DataFrame:
    """Build the ``purchase_fact`` rows with the extra columns that ``FactTable`` stores."""
    return with_purchase_class(purchase_rows(sales)).select(
        *_FACT_WITH_COUNTS_SCHEMA.names
    )


class FactTable(MergeTable):
    """Classified purchase rows. Update with either ``follow`` or ``add_tickets``, not both.

    Rows are replaced by booking key and include their partial aggregates, so they can be
    reclassified without rereading the tickets.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _FACT_WITH_COUNTS_SCHEMA, BOOKING_KEY)
        self.standings = MergeTable(
            spark, f"{path}/standings", standings.CUSTOMER_STATE_SCHEMA, CUSTOMER_KEY
        )

    def fact(self, version: int | None = None) -> DataFrame:
        """Read the table with the output schema of ``purchase_fact``."""
        return self.read(version).select(*PURCHASE_FACT.names)

    def follow(self, sales: SalesTable | FileLineageTable) -> None:
        """Apply pending versions of the sales table in order, resuming where the last run ended."""
        if not self.standings.exists:
            tickets = sales.bookings.start()
            if not self.exists:
                self.start_from(build_fact_with_counts(tickets))
            initial_fact = self.read(0)
            self.standings.start_from(
                standings.build_customer_states(
                    initial_fact, find_hot_customers(initial_fact)
                )
            )
        for version in range(self.version + 1, sales.version + 1):
            with sales.bookings.touched_in(version) as (before, after):
                self._exchange_bookings(
                    version, to_partial_aggregates(before), to_partial_aggregates(after)
                )

    def add_tickets(self, version: int, tickets: DataFrame) -> None:
        """Merge new ticket rows of any date. Do nothing if this version is already committed."""
        if version <= self.version:
            return
        # A micro-batch is fully rescanned on every use; a materialized copy allows column pruning.
        with (
            materialized(to_partial_aggregates(tickets)) as added,
            materialized(
                self.lookup(added.select(*BOOKING_KEY)).select(
                    *PARTIAL_AGGREGATE_COLUMNS
                )
            ) as before,
        ):
            self._exchange_bookings(version, before, before.unionByName(added))

    def reclassified_in(self, version: int) -> DataFrame:
        """Return the rows reclassified in ``version``, with ``old_class`` and ``new_class``."""
        new_classes = self.written_in(version).select(
            *PURCHASE_KEY, col("purchase_class").alias("new_class")
        )
        old_classes = self.candidates(
            new_classes.select(*BOOKING_KEY), version - 1
        ).select(*PURCHASE_KEY, col("purchase_class").alias("old_class"))
        joined = null_safe_join(old_classes, new_classes, PURCHASE_KEY, "inner")
        return joined.filter(~equal_null("old_class", "new_class"))

    def _exchange_bookings(
        self, version: int, before: DataFrame, after: DataFrame
    ) -> None:
        """Commit a version, given all old and new partial aggregates of its changed bookings."""
        customer_keys = before.unionByName(after).select(*CUSTOMER_KEY)
        stale_keys = before.select(*BOOKING_KEY).distinct()
        previous_states = self.standings.lookup(customer_keys, version - 1)
        hot_customers = find_hot_customers(customer_keys)
        with materialized(
            standings.update_customer_states(
                previous_states, before, after, hot_customers
            )
        ) as updated_states:
            rows_to_reclassify = self.lookup(
                updated_states.filter("is_reopened").select(*CUSTOMER_KEY)
            )
            unchanged = anti_join(rows_to_reclassify, stale_keys, BOOKING_KEY).select(
                *PARTIAL_AGGREGATE_COLUMNS
            )
            with materialized(unchanged) as unchanged_aggregates:
                self.standings.merge(
                    version,
                    standings.finalise_customer_states(
                        updated_states, unchanged_aggregates
                    ),
                )
                aggregates = after.unionByName(unchanged_aggregates)
                hot_customers = find_hot_customers(aggregates)
                classified = standings.classify_from_states(
                    aggregates, self.standings.written_in(version), hot_customers
                )
                self.replace(version, stale_keys, classified)
