"""Remove byte ranges from texts, the final step of both substring deduplication methods."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, shiftleft, sort_array

from fareledger.llm.arrays import RaggedArray, run_start_mask, lengths_to_offsets
from fareledger.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, join_results, text_or_empty
from fareledger.llm.tasks import Columns, with_computed_columns
from fareledger.sources.scratch import materialize

SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int"


def build_span_columns(
    batch: pa.RecordBatch, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert byte ranges in a batch's concatenated texts to ``SPAN_SCHEMA`` columns."""
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    return {
        **{key: batch[key].to_numpy()[rows] for key in DOC_KEY},
        "start": starts - texts.offsets[rows],
        "length": ends - starts,
    }


def sort_and_deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort a batch by ``DOC_KEY`` in ascending order and keep one row per key."""
    sorted_batch = batch.sort_by([(key, "ascending") for key in DOC_KEY])
    return sorted_batch.filter(
        run_start_mask(*(sorted_batch[key].to_numpy() for key in DOC_KEY))
    )


def duplicate_mask(digests: np.ndarray) -> np.ndarray:
    """Return a mask of the digests that also occur earlier in the array.

    Deduplicating before a shuffle leaves one row per batch for even the most frequent content.
    """
    codes = pa.array(digests).dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(codes))


def _remove_batch_spans(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_texts(batch["text"])
    packed = RaggedArray.of_lists(batch["spans"])
    rows = packed.rows
    starts = texts.offsets[rows] + (packed.values >> 32)
    max_ends = np.maximum.accumulate(starts + (packed.values & 0xFFFFFFFF))
    is_run_start = run_start_mask(rows)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    rows = rows[is_run_start]
    starts = starts[is_run_start]
    ends = max_ends[np.roll(is_run_start, -1)]
    long_enough = ends - starts >= min_bytes
    rows = rows[long_enough]
    starts = starts[long_enough]
    ends = ends[long_enough]

    span_lengths = RaggedArray.of_rows(ends - starts, rows, len(texts))
    n_removed = span_lengths.sums(span_lengths.values)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return {
        "kept_bytes": RaggedArray(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
        ).to_binaries(),
        "removed_spans": RaggedArray(removed_spans, span_lengths.offsets).to_lists(),
        "n_removed": n_removed,
    }


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Remove spans from each text, adding ``kept_bytes``, ``removed_spans`` and ``n_removed``.

    ``spans`` must follow ``SPAN_SCHEMA``. Adjacent or overlapping spans are merged, and only merged
    spans of at least ``min_bytes`` are removed.
    """
    packed = shiftleft(col("start").cast("long"), 32) + col("length")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(packed)).alias("spans")
    )
    docs_with_spans = join_results(
        docs,
        materialize(spans_by_doc, "spans"),
        lambda result: {"removed_spans": result["spans"]},
    )
    return with_computed_columns(
        docs_with_spans,
        partial(_remove_batch_spans, min_bytes),
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>, n_removed long",
        text=text_or_empty().cast("binary"),
        spans=col("removed_spans"),
    )
