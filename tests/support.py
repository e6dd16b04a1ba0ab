"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from fareledger import schema

APPROVED = "SALE_APPROVED"
CANCELED = "SALE_CANCELED"
PENDING = "SALE_PENDING"

TABLES = {
    "ticket_sales": schema.SALES,
    "buyers": schema.CUSTOMERS,
    "ticket_feed": schema.SALES_FEED,
    "buyer_feed": schema.CUSTOMER_FEED,
    "ticket_csv_lines": schema.CSV_LINES,
    "buyer_csv_lines": schema.CSV_LINES,
}

Sale = namedtuple("Sale", schema.SALES.names)


def make_sale(
    sale_id, customer_id, booking_ref, day, status=APPROVED, to="X", kind="OUT"
):
    """Build a ticket sale row, parsing the ISO date and deriving its month label."""
    day = day and date.fromisoformat(day)
    return Sale(
        sale_id, customer_id, booking_ref, day, day and f"{day:%m/%Y}", kind, to, status
    )


def make_delivery(delivery_id, recorded_at, record, received_at=None):
    """Build a feed row from ISO timestamps. ``received_at`` defaults to ``recorded_at``."""
    timestamps = map(datetime.fromisoformat, (received_at or recorded_at, recorded_at))
    return (delivery_id, *timestamps, *record)


def _to_arrow_table(table_schema, rows):
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def create_df(spark, table_schema, rows):
    return spark.createDataFrame(_to_arrow_table(table_schema, rows), table_schema)


def create_sales_df(spark, rows):
    return create_df(spark, schema.SALES, rows)


def create_feed_df(spark, rows):
    return create_df(spark, schema.SALES_FEED, rows)


def write_tables(folder, **rows):
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, table_schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(table_schema, rows.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def tuples(rows):
    return [tuple(row) for row in rows.collect()]


def to_multiset(rows):
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(tuples(rows))


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(rows, folder, sql):
    """Assert that column names, types and rows match the SQL result.

    Floating-point values are compared with a relative tolerance of 1e-9.
    """
    actual, expected = rows.toArrow(), run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        expected_values = expected[name].to_pylist()
        if name not in non_float_columns:
            expected_values = [
                None if x is None else pytest.approx(x, rel=1e-9)
                for x in expected_values
            ]
        assert actual[name].to_pylist() == expected_values, name


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(rows):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def task_totals(spark):
    """Sum ``rows_read`` from files and ``rows_shuffled`` within the block, using the Spark event log."""
    sc, totals = spark.sparkContext, Counter()
    with TemporaryDirectory() as log_dir:
        log_conf = {
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
        jvm, scala_sc = sc._jvm, sc._jsc.sc()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            sc.getConf().setAll(log_conf.items())._jconf,
        )
        listener.start()
        scala_sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            scala_sc.listenerBus().waitUntilEmpty()
            scala_sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                totals["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                totals["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
