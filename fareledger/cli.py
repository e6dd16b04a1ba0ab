"""The command line: load, change and report from the warehouse, check files, or run a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareledger.functions.tickets import APPROVED, CANCELED
from fareledger.incremental.live import LiveWarehouse
from fareledger.operators.reporting import FIRST_REPORT_YEAR, compute_class_totals
from fareledger.plans import (
    audits,
    customers,
    destinations,
    feeds,
    lifecycle,
    loading,
    predictions,
    reports,
)
from fareledger.schema import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from fareledger.session import build_session
from fareledger.sources.csv import CUSTOMERS_CSV, SALES_CSV
from fareledger.sources.landing import read_lines
from fareledger.sources.warehouse import Warehouse
from fareledger.streaming.ingest import ResendFilter, SalesCsvIngest
from fareledger.streaming.ledger import ClassChangeNotices, LiveFact, LiveTotals
from fareledger.streaming.monitors import (
    DailyClose,
    HourlyAgeBandSales,
    QuickCancellations,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    lifecycle,
    reports,
    audits,
    destinations,
    customers,
    feeds,
    predictions,
)
_LAYOUTS = {layout.dataset: layout for layout in (SALES_CSV, CUSTOMERS_CSV)}

# Job name -> (job class, stream schema or None for CSV, static table schema if it needs one).
_STREAM_JOBS = {
    "csv-ingest": (SalesCsvIngest, None, None),
    "drop-resends": (ResendFilter, SALES_FEED, None),
    "fact": (LiveFact, SALES, None),
    "totals": (LiveTotals, SALES_FEED, SALES),
    "notices": (ClassChangeNotices, SALES_FEED, SALES),
    "hourly-sales": (HourlyAgeBandSales, SALES_FEED, CUSTOMERS),
    "quick-cancellations": (QuickCancellations, SALES_FEED, None),
    "daily-close": (DailyClose, SALES_FEED, None),
}


def named_queries() -> dict[str, Query]:
    """Return the public ``fareledger.plans`` functions that take ``(spark, sf_dir)``, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _load(args: argparse.Namespace) -> None:
    result = loading.load_warehouse(
        build_session(args.master),
        args.sales,
        args.customers,
        args.database,
        args.first_year,
        location=args.location,
        file_format=args.format,
        approved_status=args.approved_status,
        canceled_status=args.canceled_status,
    )
    _write_or_show(result.report, args.output)


def _report(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    report = feeds.build_report_from_warehouse(
        spark, args.database, args.first_year, args.location, args.format
    )
    _write_or_show(report, args.output)


def _open_live_warehouse(args: argparse.Namespace) -> LiveWarehouse:
    spark = build_session(args.master)
    return LiveWarehouse(Warehouse(spark, args.database, args.location, args.format))


def _apply(args: argparse.Namespace) -> None:
    if args.sales and not args.loaded_sales:
        raise SystemExit("--sales needs --loaded-sales.")
    live_warehouse = _open_live_warehouse(args)
    spark = live_warehouse.warehouse.spark
    for path in args.sales:
        loaded_sales = spark.read.schema(SALES).parquet(args.loaded_sales)
        live_warehouse.apply_sales(
            loaded_sales, spark.read.schema(SALES_FEED).parquet(path)
        )
    for path in args.customers:
        live_warehouse.apply_customers(spark.read.schema(CUSTOMER_FEED).parquet(path))


def _check(args: argparse.Namespace) -> None:
    findings = loading.check_landing(
        build_session(args.master),
        args.path,
        _LAYOUTS[args.dataset],
        args.quarantine,
        args.line_ending,
    )
    for df in (findings.manifest, findings.column_types, findings.faults_per_file):
        df.show(args.rows, truncate=40)


def _refresh(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    fact = feeds.refresh_fact(
        args.store,
        spark.read.schema(SALES).parquet(args.starting_sales),
        [spark.read.schema(SALES_FEED).parquet(path) for path in args.batches],
    )
    compute_class_totals(fact).show(truncate=40)


def _stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    job_class, stream_schema, static_schema = _STREAM_JOBS[args.job]
    if static_schema and not args.table:
        raise SystemExit(f"{args.job} needs --table.")
    static_tables = (
        [spark.read.schema(static_schema).parquet(args.table)] if static_schema else []
    )
    job = job_class(spark, args.store, *static_tables)
    if stream_schema:
        stream = spark.readStream.schema(stream_schema).parquet(args.inbox)
    else:
        stream = read_lines(spark.readStream, args.inbox, args.line_ending)
    job.run(stream, args.every)
    job.result().show(truncate=40)


def _parse_query_parameters(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments typed like the query's defaults."""
    optional_params = dict(list(inspect.signature(query).parameters.items())[2:])
    parsers = {int: int, date: date.fromisoformat}
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in optional_params:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}, only {list(optional_params)}."
            )
        kwargs[name] = parsers.get(type(optional_params[name].default), str)(raw_value)
    return kwargs


def _query(args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    parameters = _parse_query_parameters(query, args.parameters)
    _write_or_show(
        query(build_session(args.master), args.tables, **parameters), args.output
    )


def _list(_: argparse.Namespace) -> None:
    for name, function in sorted(named_queries().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new Parquet folder for all rows, instead of a preview"
    )
    text_options = argparse.ArgumentParser(add_help=False)
    text_options.add_argument(
        "--crlf",
        dest="line_ending",
        action="store_const",
        const="\r\n",
        default="\n",
        help="the files have Windows line endings",
    )

    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument("--database", required=True)
    warehouse_options.add_argument(
        "--location", help="folder of the database, unless the catalog knows it"
    )
    warehouse_options.add_argument(
        "--format", choices=("parquet", "orc"), default="parquet"
    )

    load_parser = add_command(
        "load",
        _load,
        "replace the warehouse tables from CSV files",
        output_options,
        warehouse_options,
    )
    load_parser.add_argument("sales", help="sales CSV file or folder")
    load_parser.add_argument("customers", help="customer CSV file or folder")
    load_parser.add_argument("--first-year", type=int, default=FIRST_REPORT_YEAR)
    load_parser.add_argument("--approved-status", default=APPROVED)
    load_parser.add_argument("--canceled-status", default=CANCELED)

    apply_parser = add_command(
        "apply",
        _apply,
        "merge feed batches into the warehouse tables",
        warehouse_options,
    )
    apply_parser.add_argument(
        "--sales", nargs="+", default=[], help="Parquet batches of the sales feed"
    )
    apply_parser.add_argument(
        "--loaded-sales", help="Parquet sales of the last load, read the first time"
    )
    apply_parser.add_argument(
        "--customers", nargs="+", default=[], help="Parquet customer batches"
    )

    report_parser = add_command(
        "report",
        _report,
        "report from the stored warehouse tables",
        output_options,
        warehouse_options,
    )
    report_parser.add_argument("--first-year", type=int, default=FIRST_REPORT_YEAR)

    check_parser = add_command(
        "check",
        _check,
        "audit landed CSV files and quarantine faulty lines",
        text_options,
    )
    check_parser.add_argument("dataset", choices=_LAYOUTS)
    check_parser.add_argument("path", help="CSV file or folder")
    check_parser.add_argument(
        "--quarantine", required=True, help="folder that collects faulty lines"
    )
    check_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show of each finding"
    )

    refresh_parser = add_command(
        "refresh", _refresh, "apply sales feed batches to a stored fact table"
    )
    refresh_parser.add_argument(
        "store", help="folder of the stored sales and fact table"
    )
    refresh_parser.add_argument(
        "starting_sales", help="Parquet sales, read on the first run only"
    )
    refresh_parser.add_argument(
        "batches", nargs="*", help="Parquet files or folders of deliveries"
    )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job on the files in a folder", text_options
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("inbox", help="folder in which files arrive")
    stream_parser.add_argument("store", help="folder of the job's tables and progress")
    stream_parser.add_argument(
        "--table", help="Parquet starting sales, or customers for hourly-sales"
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query", output_options
    )
    query_parser.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query_parser.add_argument("tables", help="folder of the source tables")
    query_parser.add_argument(
        "parameters", nargs="*", metavar="name=value", help="as in first_year=2023"
    )

    add_command("list", _list, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fareledger").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
