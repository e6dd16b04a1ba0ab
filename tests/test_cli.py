"""End-to-end CLI tests, from arguments to stored results. The malformed CSV line is synthetic."""

import pytest

from fareledger.cli import main
from fareledger.incremental.fact import FactTable
from fareledger.plans import feeds_sql, lifecycle_sql, reports_sql
from fareledger.sources import tables
from fareledger.sources.csv import SALES_CSV
from fareledger.streaming.monitors import HourlyAgeBandSales
from tests.support import assert_matches_sql, tuples


def test_list_describes_each_query(capsys):
    main(["list"])
    assert "purchase_report: The main report" in capsys.readouterr().out


def test_query_writes_all_rows(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "totals")
    main(["query", "customer_totals", odd_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, lifecycle_sql.CUSTOMER_TOTALS
    )


def test_query_accepts_typed_parameters(spark, odd_dir, capsys):
    main(["query", "destination_demand_forecast", odd_dir, "cutoff=2024-01-01"])
    assert "2024-01-08" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="first_year"):
        main(["query", "purchase_report", odd_dir, "year=2023"])


def test_load_accepts_first_year_custom_status_and_crlf(spark, tmp_path):
    sales_path, customers_path, report_path = (
        tmp_path / name for name in ("s.csv", "c.csv", "report")
    )
    sales_path.write_bytes(b"1,1,A,2020-01-01,01/2020,OUT,Mar,paid\r\n")
    customers_path.write_bytes(b"1,,,30\r\n")
    options = [
        "--database",
        "from_cli",
        "--first-year",
        "2020",
        "--approved-status",
        "paid",
    ]
    main(
        [
            "load",
            str(sales_path),
            str(customers_path),
            *options,
            "--output",
            str(report_path),
        ]
    )
    labels_df = spark.read.parquet(str(report_path)).select(
        "age_band", "purchase_class"
    )
    assert tuples(labels_df) == [("30-39", "Primeira Compra(Única)")]


def test_check_quarantines_malformed_lines_with_line_numbers(spark, tmp_path, capsys):
    (tmp_path / "s.csv").write_text(f"{SALES_CSV.header_line}\n1,1,A,,,,,\n2,1\n")
    main(
        [
            "check",
            "sales",
            str(tmp_path / "s.csv"),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
    )
    assert "too_few_fields" in capsys.readouterr().out
    assert tuples(spark.read.parquet(f"{tmp_path}/bad/*")) == [
        ("sales", "s.csv", 3, "2,1", "too_few_fields")
    ]


def test_refresh_applies_feed_to_store(spark, odd_dir, tmp_path):
    input_paths = [
        f"{odd_dir}/{name}.parquet" for name in ("ticket_sales", "ticket_feed")
    ]
    main(["refresh", str(tmp_path), *input_paths])
    fact_df = FactTable(spark, f"{tmp_path}/fact").fact()
    assert_matches_sql(fact_df, odd_dir, feeds_sql.MERGED_PURCHASE_FACT)


def test_report_reflects_applied_feeds_after_catalog_entries_are_dropped(
    spark, odd_dir, tmp_path
):
    def assert_report_after_drop(expected_sql, object_type):
        for name in ("purchase_fact", "customer_dim"):
            spark.sql(f"DROP {object_type} daily.{name}")
        main(["report", "--database", "daily", "--output", str(tmp_path / object_type)])
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / object_type)), odd_dir, expected_sql
        )

    def publish_tables():
        for query in ("publish_purchase_fact", "publish_customer_dim"):
            main(["query", query, odd_dir, "database=daily"])

    publish_tables()
    inputs = {
        "sales": "ticket_feed",
        "loaded-sales": "ticket_sales",
        "customers": "buyer_feed",
    }
    options = [
        f"--{option}={odd_dir}/{name}.parquet" for option, name in inputs.items()
    ]
    main(["apply", "--database", "daily", *options])
    assert_matches_sql(
        spark.table("daily.purchase_fact"), odd_dir, feeds_sql.MERGED_PURCHASE_FACT
    )
    assert_report_after_drop(feeds_sql.REFRESHED_REPORT, "VIEW")
    publish_tables()
    assert_report_after_drop(reports_sql.PURCHASE_REPORT, "TABLE")


def test_report_raises_if_database_was_never_loaded(spark):
    with pytest.raises(LookupError, match="mistyped.purchase_fact"):
        main(["report", "--database", "mistyped"])


def test_stream_processes_input_directory_into_store(spark, odd_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    tables.read_sales_feed(spark, odd_dir).write.parquet(input_dir)
    with pytest.raises(SystemExit, match="--table"):
        main(["stream", "hourly-sales", input_dir, store_dir])
    main(
        [
            "stream",
            "hourly-sales",
            input_dir,
            store_dir,
            "--table",
            f"{odd_dir}/buyers.parquet",
        ]
    )
    counts_df = HourlyAgeBandSales(
        spark, store_dir, tables.customers(spark, odd_dir)
    ).result()
    assert_matches_sql(counts_df, odd_dir, feeds_sql.HOURLY_AGE_BAND_SALES)
