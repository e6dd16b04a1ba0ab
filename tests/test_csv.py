"""Tests for landing, reading and validating CSV files. The malformed lines are synthetic."""

from collections import Counter
from datetime import date

import pytest

from fareledger import schema
from fareledger.operators import csv_quality
from fareledger.plans import feeds, feeds_sql, loading, loading_sql
from fareledger.sources import landing
from fareledger.sources.csv import CUSTOMERS_CSV, SALES_CSV, read_csv, read_csv_inferred
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    tuples,
    write_tables,
)

HEADER = "ClienteId,DataCadastro,MesAnoCadastro,Idade"
DAY = date(2024, 2, 29)

# Maps each CSV line to its expected parsed row and fault code (None if valid).
LINE_CASES = {
    "1,2024-02-29,02/2024,30": ((1, DAY, "02/2024", 30), None),
    '"+007","2024-02-29"," a, b ","-1"': ((7, DAY, " a, b ", -1), None),
    ',"",,': ((None, None, None, None), None),
    '2,,"C:\\",4': ((2, None, "C:\\", 4), None),
    "3,,a\rb,4": ((3, None, "a\rb", 4), None),
    f"3,,a{chr(0xFFFF)}b,4": ((3, None, f"a{chr(0xFFFF)}b", 4), None),
    '3,,"a,\x00b",4': ((3, None, "a,\x00b", 4), None),
    "4,2024-02-29": ((4, DAY, None, None), "too_few_fields"),
    "\t": ((None, None, None, None), "too_few_fields"),
    "5,2024-02-29,x,30,": ((5, DAY, "x", 30), "too_many_fields"),
    "6.0,2024-02-29,x,30": ((None, DAY, "x", 30), "bad_number"),
    "#6,,x,30": ((None, None, "x", 30), "bad_number"),
    " 7,,y,30": ((None, None, "y", 30), "bad_number"),
    "9223372036854775808,,,2147483647": ((None, None, None, 2147483647), "bad_number"),
    "8,bad,,2147483648": ((8, None, None, None), "bad_number"),
    "9,2023-02-29,,": ((9, None, None, None), "bad_date"),
    "10,2024-2-9,,": ((10, None, None, None), "bad_date"),
    "11,2024-02-29 10:00,,": ((11, None, None, None), "bad_date"),
}


def create_csv_lines_df(spark, **files):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return create_df(spark, schema.CSV_LINES, rows)


def test_reads_one_row_per_data_line_without_leading_header(spark, tmp_path):
    text = "".join(f"{line}\n" for line in (*LINE_CASES, "", "   ", HEADER))
    (tmp_path / "a.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), CUSTOMERS_CSV)
    assert df.schema == schema.CUSTOMERS
    assert to_multiset(df) == Counter(row for row, _ in LINE_CASES.values())


def test_handles_crlf_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n1,,,30\r\n".encode("utf-8-sig"))
    df = read_csv(spark, str(tmp_path / "a.csv"), CUSTOMERS_CSV, "\r\n")
    assert tuples(df) == [(1, None, None, 30)]


def test_schema_inference_maps_headers_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Destino,ClienteId,DataCompra\n"Rio, Norte",7,2024-02-29\n'
    )
    df = read_csv_inferred(spark, str(tmp_path), SALES_CSV)
    assert dict(df.dtypes) == {
        "destination": "string",
        "customer_id": "int",
        "purchase_date": "date",
    }
    assert tuples(df) == [("Rio, Norte", 7, DAY)]


def test_reports_first_fault_for_each_malformed_line(spark):
    stray_quote_lines = ['1,,a"b,2', '1,,"a""b",2', '1,, "a",2', '"1']
    faults_df = csv_quality.faulty_lines(
        create_csv_lines_df(spark, a=[*LINE_CASES, *stray_quote_lines]), CUSTOMERS_CSV
    )
    expected = {line: fault for line, (_, fault) in LINE_CASES.items() if fault}
    expected |= dict.fromkeys(stray_quote_lines, "stray_quote")
    assert dict(tuples(faults_df.select("line_text", "fault"))) == expected


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    long_field = "nota, " * 50_000
    lines_df = create_csv_lines_df(spark, a=[f'1,,"{long_field}",30'])
    landing.land_files(lines_df, str(tmp_path))
    assert tuples(read_csv(spark, str(tmp_path), CUSTOMERS_CSV)) == [
        (1, None, long_field, 30)
    ]
    assert csv_quality.faulty_lines(lines_df, CUSTOMERS_CSV).isEmpty()


def test_infers_narrowest_compatible_column_type(spark):
    files = {
        "int": ["1", "-2147483648", 'x"y'],
        "bigint": ["1", "2147483648"],
        "double": ["1", "17.5", "9" * 25],
        "date": ["2024-02-29"],
        "mixed": ["1", "2024-02-29"],
        "padded": ["1 "],
        "blank": [HEADER, ""],
    }
    types_df = csv_quality.infer_column_types(
        create_csv_lines_df(spark, **files), CUSTOMERS_CSV
    )
    id_types_df = types_df.filter("column_name = 'ClienteId'").drop(
        "dataset", "column_name"
    )
    assert set(tuples(id_types_df)) == {
        ("int", "int", 2),
        ("bigint", "bigint", 2),
        ("double", "double", 3),
        ("date", "date", 1),
        ("mixed", "string", 2),
        ("padded", "string", 1),
        ("blank", "string", 0),
    }


def test_files_landed_in_chunks_round_trip(spark, tmp_path, split_keys):
    files = {
        "long.csv": [f"line {n}" for n in range(120)],
        "a b+c%20/é=1.csv": ["", "x", ""],
        "007": ["y"],
    }
    lines_df = create_csv_lines_df(spark, **files)
    landing.land_files(lines_df, str(tmp_path), lines_per_piece=10)
    assert len(list(tmp_path.glob("file_name=long.csv/*/part-*"))) == 12
    assert to_multiset(
        landing.read_numbered_lines(spark, str(tmp_path))
    ) == to_multiset(lines_df)


def test_manifest_reports_on_disk_size_of_plain_file(spark, tmp_path):
    path = tmp_path / "março 1.csv"
    path.write_bytes(f"{HEADER}\n1,,março,\n\n".encode())
    lines_df = landing.read_numbered_lines(spark, str(tmp_path))
    assert tuples(csv_quality.file_manifest(lines_df, CUSTOMERS_CSV)) == [
        ("customers", path.name, path.stat().st_size, 3, 1, True)
    ]


def test_empty_input_requires_success_marker(spark, tmp_path):
    for path in (tmp_path / "absent", tmp_path):
        with pytest.raises(landing.InputNotLandedError):
            landing.require_landed(spark, str(path))
    (tmp_path / "_SUCCESS").touch()
    landing.require_landed(spark, str(tmp_path))


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    """Write CSV line tables containing 21,000+ field lines, U+FFFF and a byte-order mark."""

    def build_line_rows(layout, record):
        commas = "," * 21_000
        lines = [
            f"\ufeff{layout.header_line}",
            record + commas,
            f'{record},"x"{commas}',
        ]
        lines.append(record.replace("01/2024", "a\uffffb"))
        return [
            ("a.csv", line_number, text) for line_number, text in enumerate(lines, 1)
        ]

    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        ticket_csv_lines=build_line_rows(
            SALES_CSV, "1,1,A,2024-01-01,01/2024,OUT,Mar,SALE_APPROVED"
        ),
        buyer_csv_lines=build_line_rows(CUSTOMERS_CSV, "1,2024-01-01,01/2024,30"),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.ingest_sales_csv, loading_sql.INGESTED_SALES),
        (loading.ingest_customers_csv, loading_sql.INGESTED_CUSTOMERS),
        (loading.warehouse_load_from_csv, loading_sql.REPORT_FROM_CSV),
        (loading.csv_faulty_lines, loading_sql.FAULTY_LINES),
        (loading.infer_csv_column_types, loading_sql.INFERRED_COLUMN_TYPES),
        (feeds.stream_sales_csv_ingest, feeds_sql.CLEANED_CSV_SALES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_reference_sql_on_edge_case_lines(spark, extreme_dir, query, sql):
    assert_matches_sql(query(spark, extreme_dir), extreme_dir, sql)


def test_manifest_row_count_matches_ingested_rows(spark, extreme_dir):
    manifest_df = loading.landing_manifest(spark, extreme_dir).filter(
        "dataset = 'sales'"
    )
    assert (
        manifest_df.first().row_count
        == loading.ingest_sales_csv(spark, extreme_dir).count()
        == 4
    )
