"""Incremental updates to published warehouse tables between full loads.

Each batch writes only its delta. The table is then published as a view over the stored versions, so
catalog queries return the current rows. The next call to any method completes an interrupted run.
"""

from typing import Self

from pyspark.sql import DataFrame

from fareledger.incremental.fact import FactTable, build_fact_with_counts
from fareledger.incremental.records import CustomerTable, FileLineageTable, SalesTable
from fareledger.incremental.tables import MergeTable
from fareledger.sources.scratch import materialized
from fareledger.sources.warehouse import CUSTOMER_TABLE, FACT_TABLE, Table, Warehouse


class LiveWarehouse:
    """Apply changes on top of the latest full load. Update sales by feed or by file, not both.

    Methods that update the fact table take the sales it was loaded from and persist them on first
    use.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        changes_dir = warehouse.changes_folder(FACT_TABLE)
        self.warehouse = warehouse
        self.fact = FactTable(spark, f"{changes_dir}/fact")
        self.sales = SalesTable(spark, f"{changes_dir}/sales")
        self.files = FileLineageTable(spark, f"{changes_dir}/files")
        self.customers = CustomerTable(spark, warehouse.changes_folder(CUSTOMER_TABLE))

    @classmethod
    def load(cls, warehouse: Warehouse, sales: DataFrame, dim: DataFrame) -> Self:
        """Overwrite both tables, classifying the sales once for the load and for later updates."""
        with materialized(build_fact_with_counts(sales)) as classified:
            warehouse.publish(FACT_TABLE, classified.select(*FACT_TABLE.declared.names))
            warehouse.publish(CUSTOMER_TABLE, dim)
            live_warehouse = cls(warehouse)
            live_warehouse.fact.start_from(classified)
        return live_warehouse

    def apply_sales(self, loaded_sales: DataFrame, deliveries: DataFrame) -> None:
        """Merge a batch of the sales feed and reclassify the affected customers."""
        self._start(self.sales, loaded_sales, instead_of=self.files)
        self.sales.apply(deliveries)
        self.fact.follow(self.sales)
        self._show(FACT_TABLE, self.fact)

    def withdraw_file(self, loaded_sales: DataFrame, file_name: str) -> None:
        """Delete the sales loaded from ``file_name`` and reclassify the affected customers."""
        self._start(self.files, loaded_sales, instead_of=self.sales)
        self.files.withdraw(file_name)
        self.fact.follow(self.files)
        self._show(FACT_TABLE, self.fact)

    def apply_customers(self, deliveries: DataFrame) -> None:
        """Merge a batch of signups and profile updates into the customer table."""
        self.customers.start_from(self.warehouse.read(CUSTOMER_TABLE))
        self.customers.apply(deliveries)
        self._show(CUSTOMER_TABLE, self.customers)

    def register(self) -> None:
        """Register the table views, in case the catalog does not persist across sessions."""
        self._show(FACT_TABLE, self.fact)
        self._show(CUSTOMER_TABLE, self.customers)

    def _start(
        self, sales: MergeTable, loaded_sales: DataFrame, instead_of: MergeTable
    ) -> None:
        if instead_of.exists:
            raise ValueError(
                "Feed batches and withdrawn files need a full load between them."
            )
        sales.start_from(loaded_sales)

    def _show(self, table: Table, merge_table: MergeTable) -> None:
        if merge_table.exists:
            self.warehouse.publish_view(table, merge_table.as_sql(table.declared.names))
