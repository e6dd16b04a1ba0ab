"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. Each application
creates its own subfolder there and deletes only that subfolder on exit.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fareledger.session import settings
from fareledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fareledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if key not in _application_folders:
        _application_folders[key] = files.make_application_temp_folder(
            spark, get_shared_folder(spark)
        )
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation.

    This truncates the lineage and gives Spark accurate sizes for choosing join strategies.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


class Workspace:
    """A folder for the intermediate tables of one job step."""

    def __init__(self, folder: str):
        self.folder = folder

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the workspace and read them back to avoid recomputation."""
        return _write_and_read(rows, f"{self.folder}/{uuid4().hex[:12]}")

    def store_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        return self.store(rows.observe(observation, *metric_exprs)), observation.get


class IterativeWorkspace(Workspace):
    """A workspace where each table replaces the previous one. The last is retained until exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(_get_application_folder(spark))
        self._current: files.TempFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, files.TempFolder(
            rows.sparkSession, self.folder
        )
        stored_df = _write_and_read(rows, f"{self._current.path}/rows")
        if previous:
            previous.remove()
        return stored_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace in the shared folder, deleted with its tables when the context exits."""
    with files.temporary_folder(spark, _get_application_folder(spark)) as folder:
        yield Workspace(folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, so streaming jobs do not leak scratch files."""
    with workspace(rows.sparkSession) as staging:
        yield staging.store(rows)
