"""Helpers for running vectorized Python functions over documents in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareledger.llm.corpus import temp_column_name
from fareledger.sources import files
from fareledger.sources.scratch import new_scratch_path

# Bounds worker memory: intermediate arrays take tens of bytes per byte of input text.
SLICE_BYTES = 2 * 2**20

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def _sizes_in_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return lengths.astype(np.int64) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def split(batch: pa.RecordBatch, by: str, max_bytes: int) -> list[pa.RecordBatch]:
    """Split a batch into slices whose ``by`` column holds at most ``max_bytes`` plus one value."""
    sizes = _sizes_in_bytes(batch[by])
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    return [batch.slice(start, end - start) for start, end in pairwise(bounds)]


def concat_columns(parts: list[Columns]) -> dict[str, np.ndarray]:
    """Concatenate the rows of several column mappings, preserving their order."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield each batch in slices of about ``SLICE_BYTES``; see ``split``."""
    for batch in batches:
        yield from split(batch, by, SLICE_BYTES)
        pa.default_memory_pool().release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches and return its output rows."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``work`` to each batch slice. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(work, slice_batches(batches, by)), schema
    )


def with_computed_columns(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns that ``work`` computes from ``inputs``, slicing batches by the first input.

    Only the input columns are sent to the Python workers, and no shuffle is needed.
    """
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    by = next(iter(inputs))
    result_col = temp_column_name()

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, structs), by):
            yield pa.RecordBatch.from_pydict(
                dict(work(batch)), arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a later filter.
    compute_udf = arrow_udf(
        compute_columns, StructType.fromDDL(schema)
    ).asNondeterministic()
    input_struct = struct(*(column.alias(name) for name, column in inputs.items()))
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in arrow_schema.names})
        .drop(result_col)
    )
