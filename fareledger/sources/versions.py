"""Immutable versioned folders, used by every table that must survive a failed run.

Overwriting files in place leaves a table empty or partially written if the job fails. Instead, each
attempt writes to its own folder, which becomes visible only once it contains a commit marker.
Nothing is ever deleted. Assumes a single writer at a time.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fareledger.sources import files

_COMMIT_MARKER = "_COMMITTED"


class VersionedFolder:
    """The versions of one dataset, stored as subfolders named ``<version>-<attempt>``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._path = path
        self._file_format = file_format

    def committed(self) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        markers = files.glob(self._spark, f"{self._path}/*/{_COMMIT_MARKER}")
        folders = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
        return {
            int(folder.rpartition("/")[2].partition("-")[0]): folder
            for folder in folders
        }

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self.committed(), default=0)

    def write(self, version: int, rows: DataFrame, **options: object) -> str:
        """Write and commit a version unless it is already committed, and return its folder."""
        if folder := self.committed().get(version):
            return folder
        folder = f"{self._path}/{version:010d}-{uuid4().hex[:8]}"
        rows.write.format(self._file_format).options(**options).save(folder)
        files.touch(self._spark, f"{folder}/{_COMMIT_MARKER}")
        return folder

    def folders_except(self, excluded: Iterable[str]) -> list[str]:
        """List all folders not in ``excluded``, whether committed or not."""
        return sorted(set(files.glob(self._spark, f"{self._path}/*")) - set(excluded))
