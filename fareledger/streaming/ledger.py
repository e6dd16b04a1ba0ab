"""Streaming jobs that incrementally update the fact table and customer totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from fareledger.incremental.fact import FactTable
from fareledger.incremental.records import SalesTable
from fareledger.incremental.tables import AppendTable
from fareledger.incremental.totals import TICKET_SCHEMA, TotalsTable
from fareledger.schema import PURCHASE_KEY, SALES, columns
from fareledger.streaming.job import StreamJob, foreach_batch_writer

_NOTICE_SCHEMA = columns(
    *(SALES[name] for name in PURCHASE_KEY),
    old_class=StringType(),
    new_class=StringType(),
    batch_no=LongType(),
)


class LiveFact(StreamJob):
    """Classifies a stream of ticket rows. After each batch the table matches a full reload."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = FactTable(spark, f"{folder}/fact")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"fact": foreach_batch_writer(stream_df, self.table.add_tickets)}

    def result(self) -> DataFrame:
        return self.table.fact()


class LiveTotals(StreamJob):
    """Upserts the sales feed into ``starting_sales`` and updates each customer's totals."""

    def __init__(self, spark: SparkSession, folder: str, starting_sales: DataFrame):
        super().__init__(spark, folder)
        self.sales = SalesTable(spark, f"{folder}/sales", TICKET_SCHEMA)
        self.totals = TotalsTable(spark, f"{folder}/totals")
        self.sales.start_from(starting_sales)
        self.totals.follow(self.sales)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": foreach_batch_writer(stream_df, self._store)}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _store(self, _: int, batch_df: DataFrame) -> None:
        self.sales.apply(batch_df)
        self.totals.follow(self.sales)


class ClassChangeNotices(StreamJob):
    """Upserts the sales feed into ``starting_sales`` and emits a notice per reclassification.

    The notices form an outbox for marketing: one row per purchase row and batch in which its class
    changed, e.g. when a one-time buyer becomes a repeat buyer. Inserts and deletes emit no notice.
    """

    def __init__(self, spark: SparkSession, folder: str, starting_sales: DataFrame):
        super().__init__(spark, folder)
        self.sales = SalesTable(spark, f"{folder}/sales")
        self.fact = FactTable(spark, f"{folder}/fact")
        self.notices = AppendTable(spark, f"{folder}/notices", _NOTICE_SCHEMA)
        self.sales.start_from(starting_sales)
        self.fact.follow(self.sales)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"notices": foreach_batch_writer(stream_df, self._store)}

    def result(self) -> DataFrame:
        return self.notices.read()

    def _store(self, _: int, batch_df: DataFrame) -> None:
        self.sales.apply(batch_df)
        self.fact.follow(self.sales)
        for version in range(self.notices.version + 1, self.fact.version + 1):
            reclassified_df = self.fact.reclassified_in(version)
            self.notices.append(
                version, reclassified_df.withColumn("batch_no", lit(version))
            )
