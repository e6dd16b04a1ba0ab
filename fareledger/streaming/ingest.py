"""Exactly-once sales ingestion from landing CSV files and an at-least-once feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StringType, StructType

from fareledger.incremental.tables import AppendTable
from fareledger.operators.cleaning import fill_destination
from fareledger.operators.joins import semi_join, anti_join
from fareledger.schema import DELIVERY, SALES, columns
from fareledger.sources.csv import SALES_CSV, parse_lines
from fareledger.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    parquet_stream_writer,
)

# Deduplication key: a redelivered record differs only in its delivery id and arrival time.
SALE_VERSION = columns(DELIVERY["recorded_at"], *SALES)


class SalesCsvIngest(StreamJob):
    """Appends the cleaned rows of each landing file. Expects a ``landing.read_lines`` stream."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        tickets_df = fill_destination(parse_lines(stream_df, SALES_CSV, "file_name"))
        return {"tickets": parquet_stream_writer(tickets_df, f"{self.folder}/tickets")}

    def result(self) -> DataFrame:
        output_schema = columns(*columns(file_name=StringType()), *SALES)
        return self.spark.read.schema(output_schema).parquet(f"{self.folder}/tickets")


class DeduplicationStore(AppendTable):
    """Stores each distinct record of a stream once, however late it or its duplicates arrive.

    Duplicates share their ``recorded_at``, so a batch is compared only with stored records from
    the same dates. Files are sorted by date so Parquet statistics can skip the remaining history.
    """

    def __init__(self, spark: SparkSession, path: str, record_schema: StructType):
        super().__init__(spark, path, columns(*record_schema, recorded_on=DateType()))
        self._record = record_schema.names

    def admit(self, version: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch, append the new records as ``version`` and return them."""
        records_df = batch_df.select(
            *self._record, to_date("recorded_at").alias("recorded_on")
        )
        timestamps_df = records_df.select("recorded_at").distinct()
        existing_df = semi_join(
            self.near(records_df, version - 1), timestamps_df, ["recorded_at"]
        )
        new_df = anti_join(records_df.distinct(), existing_df, self._record)
        self.append(version, new_df.sortWithinPartitions("recorded_on"))
        return self.written_in(version)

    def near(self, records_df: DataFrame, version: int, days: int = 0) -> DataFrame:
        """Read the records as of ``version`` within ``days`` days of any date in ``records_df``."""
        date_col = col("recorded_on")
        date_range = explode(
            sequence(date_sub(date_col, days), date_add(date_col, days))
        )
        date_rows = records_df.select(date_col).distinct().select(date_range).collect()
        return self.read(version).filter(
            date_col.isin(sorted({row[0] for row in date_rows}))
        )


class ResendFilter(StreamJob):
    """Stores each version of a sale once to avoid double-counting tickets downstream."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = DeduplicationStore(spark, f"{folder}/records", SALE_VERSION)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"records": foreach_batch_writer(stream_df, self.records.admit)}

    def result(self) -> DataFrame:
        return self.records.read().select(*SALE_VERSION.names)
