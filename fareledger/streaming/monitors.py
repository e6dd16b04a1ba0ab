"""Operational metrics and alerts computed from the streaming sales feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, explode, floor, lit, sequence
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from fareledger.functions.dates import epoch_seconds, hour_start, seconds_between
from fareledger.functions.tickets import APPROVED, CANCELED, has_status, all_not_null
from fareledger.incremental.tables import AppendTable, CounterTable, MergeTable
from fareledger.operators.bookings import status_counts
from fareledger.operators.cleaning import deduplicate_customers, with_age_band
from fareledger.operators.joins import semi_join
from fareledger.operators.skew import salted_many_to_many_join
from fareledger.schema import BOOKING_KEY, CUSTOMER_KEY, SALES_FEED, columns
from fareledger.session import settings
from fareledger.sources.scratch import materialized
from fareledger.streaming.ingest import SALE_VERSION, DeduplicationStore
from fareledger.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    parquet_stream_writer,
)

_AGE_BANDS_SCHEMA = columns(customer_id=LongType(), age_band=StringType())
_HOURLY_COUNTS_SCHEMA = columns(
    hour_start=TimestampNTZType(),
    age_band=StringType(),
    approved=LongType(),
    canceled=LongType(),
)
_BOOKING_EVENT_SCHEMA = columns(
    *(SALES_FEED[name] for name in ("recorded_at", *BOOKING_KEY, "sale_status"))
)
_ALERT_SCHEMA = columns(
    *(SALES_FEED[name] for name in BOOKING_KEY),
    approved_at=TimestampNTZType(),
    canceled_at=TimestampNTZType(),
    seconds_between=LongType(),
)
_DAILY_METRICS_SCHEMA = columns(
    sale_day=DateType(),
    on_time_rows=LongType(),
    late_rows=LongType(),
    approved=LongType(),
    canceled=LongType(),
)


class HourlyAgeBandSales(StreamJob):
    """Counts deduplicated approvals and cancellations by event-time hour and age band.

    Age bands come from a snapshot of ``customers`` taken when the job first starts.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self.bands = MergeTable(
            spark, f"{folder}/bands", _AGE_BANDS_SCHEMA, CUSTOMER_KEY
        )
        self.records = DeduplicationStore(spark, f"{folder}/records", SALE_VERSION)
        self.counts = CounterTable(
            spark, f"{folder}/counts", _HOURLY_COUNTS_SCHEMA, ["hour_start", "age_band"]
        )
        self.bands.start_from(with_age_band(deduplicate_customers(customers)))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": foreach_batch_writer(
                stream_df.filter(has_status(APPROVED, CANCELED)), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.counts.read()

    def _store(self, version: int, batch_df: DataFrame) -> None:
        new_df = self.records.admit(version, batch_df)
        age_bands_df = self.bands.lookup(new_df.select(*CUSTOMER_KEY))
        # Aggregate before the join to reduce a hot customer key to one row per hour.
        increments_df = (
            new_df.groupBy(*CUSTOMER_KEY, hour_start("recorded_at").alias("hour_start"))
            .agg(*status_counts())
            .join(age_bands_df, list(CUSTOMER_KEY), "left")
            .groupBy(*self.counts.keys)
            .agg(
                F.sum("approved").alias("approved"), F.sum("canceled").alias("canceled")
            )
        )
        self.counts.add(version, increments_df)


class QuickCancellations(StreamJob):
    """Emits one alert per approval-cancellation pair of a booking within the ``within`` interval.

    Whichever event arrives last triggers the alert. Events are joined only within the same or the
    next time bucket, which avoids a full self-join for bookings with a long history. The join is
    salted to spread skewed buckets across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.within = within
        self.events = DeduplicationStore(
            spark, f"{folder}/events", _BOOKING_EVENT_SCHEMA
        )
        self.alerts = AppendTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = stream_df.filter(
            all_not_null(*BOOKING_KEY) & has_status(APPROVED, CANCELED)
        )
        return {"alerts": foreach_batch_writer(events_df, self._store)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, version: int, batch_df: DataFrame) -> None:
        new_df = self.events.admit(version, batch_df)
        candidates_df = self.events.near(new_df, version - 1, self.within.days + 1)
        existing_df = semi_join(
            candidates_df, new_df.select(*BOOKING_KEY).distinct(), BOOKING_KEY
        )
        new_cancellation_pairs_df = self._pairs(existing_df.unionByName(new_df), new_df)
        self.alerts.append(
            version,
            new_cancellation_pairs_df.unionByName(self._pairs(new_df, existing_df)),
        )

    def _slot(self, timestamp: Column) -> Column:
        return floor(epoch_seconds(timestamp) / self.within.total_seconds())

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join ``left_df`` approvals to ``right_df`` cancellations at most ``within`` later."""
        approved_at = col("approved_at")
        canceled_at = col("canceled_at")
        window_end = approved_at + lit(self.within)
        time_buckets = sequence(self._slot(approved_at), self._slot(window_end))
        approvals_df = (
            left_df.filter(has_status(APPROVED))
            .select(*BOOKING_KEY, col("recorded_at").alias("approved_at"))
            .withColumn("slot", explode(time_buckets))
        )
        cancellations_df = (
            right_df.filter(has_status(CANCELED))
            .select(*BOOKING_KEY, col("recorded_at").alias("canceled_at"))
            .withColumn("slot", self._slot(canceled_at))
        )
        return (
            salted_many_to_many_join(
                approvals_df, cancellations_df, [*BOOKING_KEY, "slot"], approved_at
            )
            .filter(canceled_at.between(approved_at, window_end))
            .withColumn("seconds_between", seconds_between(approved_at, canceled_at))
        )


class DailyClose(StreamJob):
    """Counts each day's records up to its cutoff and routes late arrivals to a separate sink.

    Lateness depends only on a record's event and arrival times, so replays are deterministic.
    The streaming state is one row per day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.grace = grace
        self.days = MergeTable(
            spark, f"{folder}/days", _DAILY_METRICS_SCHEMA, ["sale_day"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        sale_day = col("recorded_at").cast("date")
        cutoff = date_add(sale_day, 1).cast("timestamp_ntz") + lit(self.grace)
        is_on_time = col("received_at") < cutoff
        metrics_df = stream_df.groupBy(sale_day.alias("sale_day")).agg(
            count_if(is_on_time).alias("on_time_rows"),
            count_if(~is_on_time).alias("late_rows"),
            count_if(is_on_time & has_status(APPROVED)).alias("approved"),
            count_if(is_on_time & has_status(CANCELED)).alias("canceled"),
        )
        return {
            "days": foreach_batch_writer(metrics_df, self._store).outputMode("update"),
            "late": parquet_stream_writer(
                stream_df.filter(~is_on_time), f"{self.folder}/late"
            ),
        }

    def result(self) -> DataFrame:
        return self.days.read()

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        # Spark keeps a state store per shuffle partition; one row per day needs only a few.
        with settings(self.spark, {"spark.sql.shuffle.partitions": "4"}):
            return super().start(stream_df, every)

    def late_deliveries(self) -> DataFrame:
        """Return the records that missed their day's cutoff."""
        return self.spark.read.schema(SALES_FEED).parquet(f"{self.folder}/late")

    def _store(self, version: int, metrics_df: DataFrame) -> None:
        # Spark commits state only if the batch is evaluated, which a replayed merge would skip.
        with materialized(metrics_df) as materialized_df:
            self.days.merge(version, materialized_df)
