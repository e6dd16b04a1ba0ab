"""Read and write raw CSV lines in landing folders.

A file lands either as a single file or as chunks in a ``file_name=<name>`` partition folder.
Chunking lets tasks write one large file in parallel; readers report the same ``file_name`` for both.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fareledger.operators.groups import with_row_number
from fareledger.operators.skew import find_hot_keys
from fareledger.schema import CSV_LINES
from fareledger.sources import files

LINES_PER_CHUNK = 1_000_000

_PARTITION_DIR_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\ufeff"


class InputNotLandedError(FileNotFoundError):
    """Raised when an input required by a load has not arrived."""


def require_landed(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` has no lines, unless a ``_SUCCESS`` marker shows the input is complete."""
    if files.glob(spark, f"{path}/_SUCCESS"):
        return
    if not files.glob(spark, path) or read_lines(spark.read, path, None).isEmpty():
        raise InputNotLandedError(f"No input files have landed at {path}.")


def land_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines as files in a landing folder, preserving existing files."""
    chunk_id = floor((col("line_no") - 1) / lines_per_piece).cast("string")
    chunk_window = Window.partitionBy("file_name", "piece").orderBy("line_no")
    # Readers strip one leading BOM per file, so add a second if a chunk's first line has its own.
    line = col("line_text")
    bom = lit(_BYTE_ORDER_MARK)
    needs_extra_bom = (row_number().over(chunk_window) == 1) & line.startswith(bom)
    (
        lines.withColumn("piece", lpad(chunk_id, 19, "0"))
        .withColumn(
            "line_text", when(needs_extra_bom, concat(bom, line)).otherwise(line)
        )
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "piece")
        .text(folder)
    )


def _unescape(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _file_name() -> Column:
    """Return the URL-decoded name of each line's source file."""
    parent = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)
    chunked_name = _unescape(
        _unescape(substr(parent, lit(len(_PARTITION_DIR_PREFIX) + 1)))
    )
    plain_name = _unescape(col("_metadata.file_name"))
    return when(parent.startswith(_PARTITION_DIR_PREFIX), chunked_name).otherwise(
        plain_name
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    line_ending: str | None = "\n",
) -> DataFrame:
    """Read each line's ``file_name`` and ``line_text`` using ``spark.read`` or ``readStream``.

    If ``line_ending`` is None, LF, CRLF and CR are all treated as line separators.
    """
    # By default, a file stream ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    df = reader.schema("value string").text(
        path, lineSep=line_ending, recursiveFileLookup=True
    )
    return df.select(_file_name().alias("file_name"), col("value").alias("line_text"))


def read_numbered_lines(
    spark: SparkSession, path: str, line_ending: str = "\n"
) -> DataFrame:
    """Read all lines with their ``line_no`` for auditing. This is the inverse of ``land_files``."""
    lines = read_lines(spark.read, path, line_ending)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    hot_keys = find_hot_keys(lines, ["file_name"])
    numbered = with_row_number(
        lines.withColumn("place", sort_key), hot_keys, "line_no", ["place"]
    )
    return numbered.select(*CSV_LINES.names)
