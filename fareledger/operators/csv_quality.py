"""Data quality audits that run on the raw lines of landed CSV files before loading.

The input schema is ``file_name, line_no, line_text``, from an archive table or a directory read
with ``sources.landing.read_numbered_lines``.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    size,
    split,
    when,
)

from fareledger.functions.text import VALUE_FORMS, parse_strict
from fareledger.schema import CSV_LINES
from fareledger.sources.csv import CsvLayout, split_fields

Audit = Callable[[DataFrame, CsvLayout], DataFrame]

_QUOTED_FIELD = r'(?<![^,])"[^"]*"(?![^,])'
_TYPES = (*VALUE_FORMS, "string")


def _strip_quoted_fields(line: Column) -> Column:
    """Blank out quoted fields, so remaining commas are delimiters and remaining quotes invalid."""
    return when(line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")).otherwise(
        line
    )


def file_manifest(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's byte size, line and row counts, and whether it starts with the header."""
    line = col("line_text")
    return (
        lines.groupBy("file_name")
        .agg(
            F.sum(octet_length(line) + 1).alias("file_size"),
            count("*").alias("line_count"),
            count_if(layout.is_data(line)).alias("row_count"),
            min_by(line == layout.header_line, "line_no").alias("has_header"),
        )
        .select(lit(layout.dataset).alias("dataset"), "*")
    )


def faulty_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return data lines that would load with lost or shifted values, with their first ``fault``."""
    line = col("line_text")
    field_count = size(split("bare", ","))

    def has_parse_error(*type_names: str) -> Column:
        parse_errors = (
            text.isNotNull() & parse_strict(text, layout.type_of(header)).isNull()
            for header, text in layout.texts(col("fields")).items()
            if layout.type_of(header) in type_names
        )
        return reduce(or_, parse_errors, lit(False))

    fault = (
        when(col("bare").contains('"'), "stray_quote")
        .when(field_count < len(layout.headers), "too_few_fields")
        .when(field_count > len(layout.headers), "too_many_fields")
        .when(has_parse_error("int", "bigint"), "bad_number")
        .when(has_parse_error("date"), "bad_date")
    )
    # Drop valid lines with explode: a filter would be pushed down and re-parse the line per field.
    non_null_fault = explode(array_compact(array("fault"))).alias("fault")
    return (
        lines.filter(layout.is_data(line))
        .withColumns({"bare": _strip_quoted_fields(line), "fields": split_fields(line)})
        .withColumn("fault", fault)
        .select(lit(layout.dataset).alias("dataset"), *CSV_LINES.names, non_null_fault)
    )


def _narrowest_type(text: Column) -> Column:
    """Return the index in ``_TYPES`` of the first type the value parses as, or null for null."""
    type_index = when(text.isNull(), None)
    for index, type_name in enumerate(_TYPES):
        type_index = type_index.when(parse_strict(text, type_name).isNotNull(), index)
    return type_index


def infer_column_types(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest common type and count the non-null values, per file and column.

    Lines with stray quotes cannot be split reliably and are ignored.
    """
    line = col("line_text")
    is_parseable = layout.is_data(line) & ~_strip_quoted_fields(line).contains('"')
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    mixes_dates_and_numbers = (widest == _TYPES.index("date")) & (narrowest < widest)
    common_type = when(~mixes_dates_and_numbers, get(lit(list(_TYPES)), widest))
    return (
        lines.select(
            "file_name", split_fields(when(is_parseable, line)).alias("fields")
        )
        .withColumns(layout.texts(col("fields")))
        .drop("fields")
        .unpivot("file_name", None, "column_name", "text")
        .withColumn("type_no", _narrowest_type(col("text")))
        .groupBy("file_name", "column_name")
        .agg(
            coalesce(common_type, lit("string")).alias("inferred_type"),
            count("text").alias("value_count"),
        )
        .select(lit(layout.dataset).alias("dataset"), "*")
    )
