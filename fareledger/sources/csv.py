"""Readers for the source system's CSV exports that preserve every data line.

Files are read as text and split with built-in string functions. Spark's CSV parser would drop the
first line of a headerless file, load repeated headers as data, fail on a line with too many
fields and alter some characters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    forall,
    get,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from fareledger import schema
from fareledger.functions.text import parse_strict
from fareledger.sources.landing import read_lines
from fareledger.sources.scratch import materialize

# Matches a quoted field (with inner quotes doubled) or an unquoted field, plus its trailing comma.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


class InvalidHeaderError(ValueError):
    """Raised when a required column is missing from or duplicated in a file's header."""


def split_fields(line: Column) -> Column:
    """Split a line into any number of fields, preserving their quotes."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if it is missing or empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        when(field.isin("", '"', '""'), None).when(is_quoted, unquoted).otherwise(field)
    )


@dataclass(frozen=True)
class CsvLayout:
    """Maps an export's headers, in file order, to the columns of a declared schema."""

    dataset: str
    headers: Mapping[str, str]
    declared: StructType

    @property
    def header_line(self) -> str:
        return ",".join(self.headers)

    def type_of(self, header: str) -> str:
        """Return the declared type of the column that ``header`` maps to."""
        return self.declared[self.headers[header]].dataType.simpleString()

    def is_data(self, line: Column) -> Column:
        """Return whether a line is a data record: neither blank nor the header."""
        return (trim(line) != "") & (line != self.header_line)

    def texts(
        self, fields: Column, indices: Sequence[Column] | None = None
    ) -> dict[str, Column]:
        """Map headers to unquoted ``split_fields`` values, by ``indices`` or in declared order."""
        indices = indices or range(len(self.headers))
        return {
            header: unquote_field(get(fields, index))
            for header, index in zip(self.headers, indices, strict=True)
        }

    def values(
        self, fields: Column, indices: Sequence[Column] | None = None
    ) -> list[Column]:
        """Parse fields into the declared columns. Invalid values become null; the row is kept."""
        return [
            parse_strict(text, self.type_of(header)).alias(self.headers[header])
            for header, text in self.texts(fields, indices).items()
        ]


# Header-to-column mappings for the two exports.
SALES_CSV = CsvLayout(
    "sales",
    {
        "VendaId": "sale_id",
        "ClienteId": "customer_id",
        "Localizador": "booking_ref",
        "DataCompra": "purchase_date",
        "MesAnoCompra": "purchase_month",
        "TipoCompra": "purchase_type",
        "Destino": "destination",
        "StatusVenda": "sale_status",
    },
    schema.SALES,
)
CUSTOMERS_CSV = CsvLayout(
    "customers",
    {
        "ClienteId": "customer_id",
        "DataCadastro": "signup_date",
        "MesAnoCadastro": "signup_month",
        "Idade": "age",
    },
    schema.CUSTOMERS,
)


def parse_lines(
    lines: DataFrame, layout: CsvLayout, *passthrough_cols: str
) -> DataFrame:
    """Parse each data line into a typed row, assuming the declared column order.

    Supports batch and streaming input. ``passthrough_cols`` names columns of ``lines`` to retain.
    """
    line = col("line_text")
    return (
        lines.filter(layout.is_data(line))
        .withColumn("fields", split_fields(line))
        .select(*passthrough_cols, *layout.values(col("fields")))
    )


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, line_ending: str = "\n"
) -> DataFrame:
    """Read a CSV file or folder, assuming the declared column order and the given line ending."""
    return parse_lines(read_lines(spark.read, path, line_ending), layout)


def _find_mismatched_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return files whose header differs from the declared one, with the parsed column ``names``.

    The first non-blank line is a header if it names a known column or all its fields are words.
    """
    line, header = col("line_text"), col("header")
    names = transform(
        split_fields(header), lambda field: lower(trim(unquote_field(field)))
    )
    expected_names = lit([name.lower() for name in layout.headers])
    is_textual = header.rlike(r"\A[^0-9]*[A-Za-z][,;\t][^0-9]*\z") & forall(
        "names", isnotnull
    )
    has_text = trim(line) != ""
    first_line = min_by(line, when(has_text, col("position")))
    return (
        lines.filter(col("_metadata.file_block_start") == 0)
        .select("path", line, monotonically_increasing_id().alias("position"))
        .groupBy("path")
        # collect_set enables object hash aggregation: one buffered line per file instead of a sort.
        .agg(first_line.alias("header"), collect_set(has_text).alias("has_text"))
        .filter(array_contains("has_text", True) & (header != layout.header_line))
        .withColumn("names", names)
        .filter(arrays_overlap("names", expected_names) | is_textual)
    )


def read_csv_by_header(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV files with any line ending, resolving columns from each file's header.

    Names match case-insensitively in any order, and unknown columns are ignored. Headerless files
    are assumed to use the declared order. Headers are validated eagerly from the first split of
    each file; a missing or duplicated required column raises ``InvalidHeaderError``.
    """
    lines = read_lines(spark.read, path, None).withColumn(
        "path", col("_metadata.file_path")
    )
    headers = materialize(_find_mismatched_headers(lines, layout), "headers")
    invalid_columns = F.filter(
        lit(list(layout.headers)),
        lambda required: size(F.filter("names", lambda name: name == lower(required)))
        != 1,
    )
    validation_df = headers.select("path", invalid_columns.alias("unusable"))
    worst_file = validation_df.orderBy(size("unusable").desc(), "path").first()
    if worst_file is None:
        return parse_lines(lines, layout)
    if worst_file.unusable:
        columns = ", ".join(worst_file.unusable)
        raise InvalidHeaderError(
            f"The header of {worst_file.path} must name {columns} exactly once."
        )

    line = col("line_text")
    header_indices = array(
        *(array_position("names", name.lower()) - 1 for name in layout.headers)
    )
    indices = [coalesce(get("places", i), lit(i)) for i in range(len(layout.headers))]
    return (
        lines.join(
            headers.withColumn("places", header_indices.cast("array<int>")),
            "path",
            "left",
        )
        .filter(layout.is_data(line) & ~line.eqNullSafe(col("header")))
        .withColumn("fields", split_fields(line))
        .select(*layout.values(col("fields"), indices))
    )


def read_csv_inferred(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read well-formed files with columns in any order, using Spark's schema inference.

    Intended for exploring a new export. Inference costs a second scan and can corrupt strings:
    all-digit booking codes lose their leading zeros.
    """
    df = spark.read.csv(
        path, header=True, inferSchema=True, escape='"', enforceSchema=False
    )
    return df.withColumnsRenamed(dict(layout.headers))
