"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    transform,
    xxhash64,
)

from fareledger.sources.scratch import IterativeWorkspace, Workspace

# Identifies and orders documents, even if ids are null or duplicated.
DOC_KEY = ("id", "text_hash")
DOC_KEY_SCHEMA = "id long, text_hash long"

# Sentinel for a null id.
MAX_ID = 2**63 - 1

# Tables up to this measured size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def key_columns() -> dict[str, Column]:
    """Return the expressions that compute a document's ``DOC_KEY`` columns."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
        "text_hash": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY`` and ``text``, to avoid name collisions with other columns."""
    keys = (column.alias(name) for name, column in key_columns().items())
    return docs.select(*keys, text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid4().hex}"


def sample_by_hash(rows: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit hashes.

    A hash threshold prefilters to about twice that many, since the final limit runs in one task.
    """
    fraction = min(2 * max_rows / max(rows.count(), 1), 1)
    return (
        rows.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def lookup_table(
    rows: DataFrame, work: Workspace | None = None, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table, with a broadcast hint if it measures at most ``max_bytes``.

    Broadcasting avoids shuffling the whole corpus to match a few documents. Without ``work``, the
    table is kept for the lifetime of the application.
    """
    size = F.sum(octet_length(to_json(struct("*"))))
    stored, metrics = (work or IterativeWorkspace(rows.sparkSession)).store_measured(
        rows, size=size
    )
    return broadcast(stored) if (metrics["size"] or 0) <= max_bytes else stored


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    **extra_keys: Column,
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is none.
    ``results`` must have at most one row per ``DOC_KEY`` and ``extra_keys``. It should be
    materialized, so Spark can broadcast it if it is small enough and otherwise split skewed keys.
    """
    keys = {**key_columns(), **extra_keys}
    result_col = temp_column_name()
    aliases = {key: temp_column_name() for key in keys}
    left = docs.withColumns({aliases[key]: column for key, column in keys.items()})
    right = results.select(
        *(col(key).alias(name) for key, name in aliases.items()),
        struct(*results.drop(*keys).columns).alias(result_col),
    )
    joined = left.join(right, list(aliases.values()), "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        result_col, *aliases.values()
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
