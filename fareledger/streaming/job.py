"""Base class and sinks for streaming jobs, each storing its tables and checkpoints in one folder.

The jobs do not use watermarks, because records can arrive days late and must still be processed.
History is kept in stored tables, which Spark can prune on read, to avoid unbounded state on the
executors.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that can be stopped at any point and resumed from its folder by any process."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name. Each has its own checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table."""

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(stream_df).items()
        ]

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(stream_df, every)
        try:
            active = queries
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=10)
                ]
        finally:
            for query in queries:
                query.stop()


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch(version, df)`` for each micro-batch.

    Versions start at 1. A replayed batch has the same version and data.
    """
    return stream_df.writeStream.foreachBatch(
        lambda df, batch_id: write_batch(batch_id + 1, df)
    )


def parquet_stream_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet writer that appends exactly once using the file sink's metadata log."""
    return stream_df.writeStream.format("parquet").option("path", path)
