"""Per-customer booking and purchase totals, updated incrementally from the sales table."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from fareledger.incremental.records import SalesTable
from fareledger.incremental.tables import CounterTable
from fareledger.operators.bookings import customer_totals
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, SALES, columns

# The ticket columns required to compute the totals.
TICKET_SCHEMA = columns(
    *(SALES[name] for name in ("sale_id", *BOOKING_KEY, "sale_status"))
)

_TOTALS_SCHEMA = columns(
    customer_id=LongType(), total_bookings=LongType(), total_purchases=LongType()
)


class TotalsTable(CounterTable):
    """The incrementally maintained result of ``customer_totals``.

    Totals are sums over bookings, so each batch subtracts the old contribution of the bookings it
    touches and adds the new one. A customer's other bookings are not reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _TOTALS_SCHEMA, CUSTOMER_KEY)

    def follow(self, sales: SalesTable) -> None:
        """Apply each unprocessed sales version in order, resuming where the last run stopped."""
        if not self.exists:
            self.start_from(customer_totals(sales.bookings.start()))
        negated = {name: -col(name) for name in ("total_bookings", "total_purchases")}
        for version in range(self.version + 1, sales.version + 1):
            with sales.bookings.touched_in(version) as (before, after):
                retractions = customer_totals(before).withColumns(negated)
                self.add(version, customer_totals(after).unionByName(retractions))
