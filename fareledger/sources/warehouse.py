"""Catalog tables with schema validation and atomic overwrites."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger import schema
from fareledger.sources import files
from fareledger.sources.scratch import new_scratch_path
from fareledger.sources.versions import VersionedFolder


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or existing catalog table does not match the declared schema."""


@dataclass(frozen=True)
class Table:
    """The name and declared schema of a warehouse table.

    Each file is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    name: str
    declared: StructType
    sort_by: tuple[str, ...] = ()

    def check(self, actual_schema: StructType) -> None:
        """Raise on missing columns, extra columns or type mismatches, ignoring column order."""
        expected, actual = (
            sorted(f"{field.name} {field.dataType.simpleString()}" for field in fields)
            for fields in (self.declared, actual_schema)
        )
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.name} declares {expected}, but got {actual}."
            )


FACT_TABLE = Table("purchase_fact", schema.PURCHASE_FACT, sort_by=("purchase_date",))
CUSTOMER_TABLE = Table("customer_dim", schema.CUSTOMER_DIM)


class Warehouse:
    """A catalog database, created on first use.

    ``publish`` writes each load to a new folder, then updates the table location. Readers see
    either the old or the new data; an interrupted load has no effect and needs no cleanup.
    Between loads, ``publish_view`` exposes the load plus incremental changes under the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.database = database
        self.location = location
        self._file_format = file_format

    def ensure_database(self) -> None:
        """Create the database if missing, by default in the session's warehouse directory."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if self.location:
            statement += " LOCATION :location"
        self.spark.sql(statement, {"name": self.database, "location": self.location})

    def ensure_table(self, table: Table) -> None:
        """Create the table if missing, from its last committed load if any, and check its schema."""
        self.ensure_database()
        if not self.spark.catalog.tableExists(self._full_name(table)):
            load_paths = list(self._loads(table).committed().values())
            folder = load_paths[-1] if load_paths else f"{self._folder(table)}_empty"
            files.make_folder(self.spark, folder)
            self.spark.catalog.createTable(
                self._full_name(table), folder, self._file_format, table.declared
            )
        table.check(self.read(table).schema)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        table.check(df.schema)
        self.ensure_table(table)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.sort_by)
        loads = self._loads(table)
        folder = loads.write(loads.latest() + 1, df.select(*table.declared.names))
        if self._kind(table) == "VIEW":
            self.spark.sql(
                "DROP VIEW IDENTIFIER(:name)", {"name": self._full_name(table)}
            )
            self.ensure_table(table)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": self._full_name(table), "folder": folder},
        )
        return self.read(table)

    def publish_view(self, table: Table, query: str) -> None:
        """Replace the table with a view defined by ``query`` until the next ``publish``."""
        table.check(self.spark.sql(query).schema)
        self.ensure_table(table)
        # Dropping an external table keeps its files. Other tables aren't ours, so CREATE VIEW fails.
        if self._kind(table) == "EXTERNAL":
            self.spark.sql(
                "DROP TABLE IDENTIFIER(:name)", {"name": self._full_name(table)}
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._full_name(table)} AS {query}")

    def require_loaded(self, table: Table) -> None:
        """Raise if the table has no committed load, e.g. due to a mistyped name or location."""
        self.ensure_database()
        if not self._loads(table).latest():
            raise LookupError(f"{self._full_name(table)} has never been loaded.")

    def changes_folder(self, table: Table) -> str:
        """Return the folder for changes since the latest load. Each load starts with no changes."""
        self.ensure_table(table)
        return f"{self._folder(table)}_changes/{self._loads(table).latest()}"

    def read(self, table: Table) -> DataFrame:
        """Return the table's current contents."""
        return self.spark.table(self._full_name(table))

    def obsolete_folders(self, table: Table) -> list[str]:
        """List superseded and uncommitted load folders. Delete them only while no load is running."""
        loads = self._loads(table)
        latest = list(loads.committed().values())[-1:]
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON",
            {"name": self._full_name(table)},
        )
        active = (
            json.loads(details_df.first()[0]).get("location", "").rpartition("/")[2]
        )
        return [
            path
            for path in loads.folders_except(latest)
            if not path.endswith(f"/{active}")
        ]

    def _full_name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _kind(self, table: Table) -> str:
        return self.spark.catalog.getTable(self._full_name(table)).tableType

    def _folder(self, table: Table) -> str:
        return (
            f"{self.spark.catalog.getDatabase(self.database).locationUri}/{table.name}"
        )

    def _loads(self, table: Table) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self._folder(table)}_loads", self._file_format
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an isolated warehouse in scratch space so trial runs cannot affect real data."""
    location = new_scratch_path(spark, "warehouse")
    return Warehouse(spark, f"scratch_{location.rpartition('-')[2]}", location)


def resolve_warehouse(spark: SparkSession, database: str | None) -> Warehouse:
    """Return the named warehouse, or an application-scoped scratch one if no name is given."""
    return Warehouse(spark, database) if database else create_scratch_warehouse(spark)
