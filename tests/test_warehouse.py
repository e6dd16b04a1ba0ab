"""Test table publishing and the end-to-end warehouse load from CSV files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import DateType, LongType, StringType

from fareledger.plans.loading import load_warehouse
from fareledger.schema import columns
from fareledger.session import settings
from fareledger.sources.csv import CUSTOMERS_CSV, SALES_CSV, InvalidHeaderError
from fareledger.sources.landing import InputNotLandedError
from fareledger.sources.warehouse import (
    SchemaMismatchError,
    Table,
    Warehouse,
    create_scratch_warehouse,
)
from tests.support import to_multiset, tuples

NOTES_TABLE = Table("notes", columns(id=LongType(), text=StringType()))


def create_notes_df(spark, text, num_rows=3):
    return spark.range(0, num_rows, 1, 3).withColumn("text", lit(text))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_publish_overwrites_table_and_resolves_columns_by_name(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(
        spark, f"as_{file_format}", str(tmp_path / "it's here"), file_format
    )
    warehouse.ensure_table(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).isEmpty()
    warehouse.publish(NOTES_TABLE, create_notes_df(spark, "old", 5))
    for _ in range(2):
        warehouse.publish(
            NOTES_TABLE, create_notes_df(spark, "new").select("text", "id")
        )
        assert to_multiset(
            spark.sql(f"SELECT * FROM as_{file_format}.notes")
        ) == to_multiset(create_notes_df(spark, "new"))


def test_files_are_sorted_by_the_declared_columns(spark):
    table = Table("sorted_notes", NOTES_TABLE.declared, sort_by=("id",))
    descending_df = (
        create_notes_df(spark, "x", 9).withColumn("id", 8 - col("id")).coalesce(1)
    )
    published_df = create_scratch_warehouse(spark).publish(table, descending_df)
    assert [row.id for row in published_df.collect()] == list(range(9))


@pytest.mark.parametrize(
    "selection",
    [["id"], ["*", "1 AS extra"], ["int(id) AS id", "text"], ["id", "id", "text"]],
)
def test_publish_rejects_schema_mismatch(spark, selection):
    with pytest.raises(SchemaMismatchError):
        create_scratch_warehouse(spark).publish(
            NOTES_TABLE, create_notes_df(spark, "x").selectExpr(*selection)
        )


def test_publish_does_not_overwrite_table_with_different_schema(spark):
    warehouse = create_scratch_warehouse(spark)
    existing_table = Table(NOTES_TABLE.name, columns(id=LongType()))
    warehouse.publish(existing_table, spark.range(2))
    with pytest.raises(SchemaMismatchError):
        warehouse.publish(NOTES_TABLE, create_notes_df(spark, "x"))
    assert warehouse.read(existing_table).count() == 2


def test_failed_publish_preserves_existing_data_and_retry_succeeds(spark):
    warehouse = create_scratch_warehouse(spark)
    warehouse.publish(NOTES_TABLE, create_notes_df(spark, "old"))
    failing_expr = when(col("id") < 2999, "new").otherwise(raise_error(lit("stop")))
    with pytest.raises(SparkRuntimeException):
        warehouse.publish(NOTES_TABLE, create_notes_df(spark, failing_expr, 3000))
    assert to_multiset(warehouse.read(NOTES_TABLE)) == to_multiset(
        create_notes_df(spark, "old")
    )
    assert to_multiset(
        warehouse.publish(NOTES_TABLE, create_notes_df(spark, "new"))
    ) == to_multiset(create_notes_df(spark, "new"))
    assert len(warehouse.obsolete_folders(NOTES_TABLE)) == 2


def test_partial_write_failure_preserves_existing_data(spark):
    days_table = Table("days", columns(day=DateType()))
    warehouse = create_scratch_warehouse(spark)
    descending_dates_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "date_from_unix_date(-int(id)) AS day"
    )
    warehouse.publish(days_table, descending_dates_df.limit(3))
    strict_rebase_mode = settings(
        spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"}
    )
    with strict_rebase_mode, pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
        warehouse.publish(days_table, descending_dates_df)
    assert warehouse.read(days_table).count() == 3
    assert warehouse.publish(days_table, descending_dates_df).count() == 200_000


def test_ensure_table_recovers_latest_load_after_catalog_entry_is_dropped(spark):
    warehouse = create_scratch_warehouse(spark)
    for text in ("old", "new"):
        warehouse.publish(NOTES_TABLE, create_notes_df(spark, text))
    spark.sql(f"DROP TABLE {warehouse.database}.notes")
    warehouse.ensure_table(NOTES_TABLE)
    assert to_multiset(warehouse.read(NOTES_TABLE)) == to_multiset(
        create_notes_df(spark, "new")
    )


@pytest.fixture
def exports(tmp_path):
    sales_path = tmp_path / "sales.csv"
    customers_path = tmp_path / "customers.csv"
    sales_path.write_text(
        f"{SALES_CSV.header_line}\n"
        "1,1,007,2023-05-01,05/2023,OUT,Mar,SALE_APPROVED\n"
        "2,1,008,2024-05-01,2024-05,OUT,,SALE_APPROVED\n"
    )
    customers_path.write_text(f"{CUSTOMERS_CSV.header_line}\n1,2023-01-01,01/2023,60\n")
    return str(sales_path), str(customers_path)


def test_load_profiles_publishes_and_reports_idempotently(spark, exports):
    purchase_key = (1, "008", "Não Informado", date(2024, 5, 1), "2024-05", "OUT")
    for _ in range(2):
        result = load_warehouse(spark, *exports, "twice")
        assert tuples(result.report) == [(*purchase_key, "50-60", 1, 0, "Recompra")]
    assert ("destination", "string", 1) in map(tuple, result.profiles["sales"])
    assert spark.table("twice.purchase_fact").count() == 2
    assert spark.table("twice.customer_dim").count() == 1


def test_load_writes_nothing_when_input_is_missing(spark, exports, tmp_path):
    with pytest.raises(InputNotLandedError):
        load_warehouse(spark, exports[0], str(tmp_path / "absent"), "never_created")
    assert not spark.catalog.databaseExists("never_created")


def test_load_detects_header_and_line_ending_per_file(spark, exports, tmp_path):
    csv_rows = [line.split(",") for line in Path(exports[0]).read_text().splitlines()]
    layouts = {
        "windows": ("\ufeff", "\r\n", csv_rows),
        "reversed": ("\r", "\r", [fields[::-1] for fields in csv_rows]),
        "extra": ("", "\n", [[first, '"a, b"', *rest] for first, *rest in csv_rows]),
        "quoted": (
            "",
            "\n",
            [[f'"{name.upper()}"' for name in csv_rows[0]], *csv_rows[1:]],
        ),
        "headerless": ("", "\r\n", csv_rows[1:]),
    }
    for dataset in ("mixed", "plain"):
        (tmp_path / dataset).mkdir()
        for name, layout in layouts.items():
            prefix, line_ending, rows = (
                layout if dataset == "mixed" else ("", "\n", csv_rows)
            )
            text = prefix + "".join(",".join(fields) + line_ending for fields in rows)
            (tmp_path / dataset / name).write_bytes(text.encode())
        load_warehouse(spark, str(tmp_path / dataset), exports[1], dataset)
    assert to_multiset(spark.table("mixed.purchase_fact")) == to_multiset(
        spark.table("plain.purchase_fact")
    )
    assert tuples(spark.table("mixed.purchase_fact").select("approved_tickets")) == [
        (5,),
        (5,),
    ]


@pytest.mark.parametrize(
    "header",
    [
        "Idade,DataCadastro,MesAnoCadastro",
        f"{CUSTOMERS_CSV.header_line},ClienteId",
        "id;day;age",
    ],
)
def test_load_rejects_invalid_header_before_modifying_tables(spark, exports, header):
    Path(exports[1]).write_text(f"{header}\n1,,,\n")
    with pytest.raises(InvalidHeaderError, match=r"customers\.csv must name ClienteId"):
        load_warehouse(spark, *exports, "refused")
    assert not spark.catalog.databaseExists("refused")
