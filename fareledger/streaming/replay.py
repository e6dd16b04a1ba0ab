"""Replay a stored table in batches to backfill a streaming job or test it on historical data.

Each row of the table belongs to exactly one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fareledger.functions.dates import epoch_seconds
from fareledger.sources.scratch import new_scratch_path
from fareledger.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def _split_into_batches(
    df: DataFrame, batch_index: Column, num_batches: int
) -> list[DataFrame]:
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_by_range(
    df: DataFrame, range_col: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into equal-width ranges of a numeric column. Nulls go in the first batch."""
    range_col = range_col.cast("double")
    lower, upper = df.agg(F.min(range_col), F.max(range_col)).fillna(0).first()
    bucket = floor(try_divide((range_col - lower) * num_batches, lit(upper - lower)))
    return _split_into_batches(
        df, least(zeroifnull(bucket), lit(num_batches - 1)), num_batches
    )


def waves_by_arrival(
    feed_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a feed into equal-width ranges of ``received_at``, preserving late arrivals."""
    return split_by_range(feed_df, epoch_seconds("received_at"), num_batches)


def split_by_hash(
    df: DataFrame, keys: Sequence[str], num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows by the hash of ``keys``, keeping rows with equal keys in the same batch."""
    return _split_into_batches(df, pmod(xxhash64(*keys), lit(num_batches)), num_batches)


def replay(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Replay the batches in order, restarting the job for each, and return its result."""
    input_path = new_scratch_path(job.spark, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_path)
        job.run(job.spark.readStream.schema(batch_df.schema).parquet(input_path))
    return job.result()
