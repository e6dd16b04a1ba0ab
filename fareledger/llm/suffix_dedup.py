"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the short
substring with the lowest hash, so identical windows have the same anchor at any position.
Consecutive windows that share an anchor form a *segment*. Partitioning segments by anchor colocates
identical windows, so shards can be sorted independently without missing any duplicate.

Two kinds of segment are resolved before any text is shuffled. A segment whose anchor recurs neither
within it nor in a different segment has no possible match and is skipped. Exact duplicates of a
segment are removed directly and only the first occurrence is sorted, so they cannot skew a shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    lag,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fareledger.llm.arrays import (
    RaggedArray,
    run_start_mask,
    concat_ranges,
    hash_byte_ranges,
    search_sorted_keys,
    sliding_minimum,
)
from fareledger.llm.corpus import DOC_KEY, select_keyed_texts, bind_once
from fareledger.llm.external import MemoryBudget, SpillArray
from fareledger.llm.induced_sorting import MAX_LCP, build_suffix_array
from fareledger.llm.spans import (
    SPAN_SCHEMA,
    sort_and_deduplicate,
    build_span_columns,
    remove_spans,
    duplicate_mask,
)
from fareledger.llm.tasks import (
    Columns,
    concat_columns,
    map_partitions,
    map_slices,
    split,
)
from fareledger.sources.scratch import Workspace, workspace

# Caps the broadcast size. A hot anchor beyond this limit stays in one shard, regardless of skew.
MAX_HOT_ANCHORS = 100_000

_HOT_ANCHOR_SAMPLE_COUNT = 20
_CACHE_BLOCK_BYTES = 2**17
_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, digest long, periodic boolean"
_SPAN_COLUMNS = (*DOC_KEY, "start", "length")
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affect the result.

    ``anchor_share`` is the anchor length as a fraction of the window length, and ``shard_bytes`` is
    the target shard size. An anchor with more than ``max_variants`` distinct segments is *hot*, and
    its windows are partitioned individually by content hash. Data that exceeds a task's ``memory``
    budget spills to disk.
    """

    anchor_share: float = 0.4
    shard_bytes: int = 2 * 2**20
    max_variants: int = 2_000
    memory: MemoryBudget = MemoryBudget()


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of every ``width``-byte substring in about log(width) passes."""
    hashes, hashed_width = data.astype(np.uint32), 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        mixed += hashes[step:]
        hashes, hashed_width = mixed, hashed_width + step
    return hashes


def _find_anchor_runs(
    texts: RaggedArray, window: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor and period (0 if none) of each run of same-anchor windows.

    A window's anchor is the digest of its lowest-hash substring, taking the leftmost on ties.
    """
    hashes = _rolling_hashes(texts.values, anchor_width)
    hashes_per_window = window - anchor_width + 1
    min_hashes = sliding_minimum(hashes, hashes_per_window)
    padding = np.zeros(hashes_per_window - 1, np.uint32)
    max_of_minima = ~sliding_minimum(
        ~np.concatenate([padding, min_hashes, padding]), hashes_per_window
    )
    minimizer_positions = np.flatnonzero(hashes == max_of_minima)
    minimizer_digests = hash_byte_ranges(
        texts.values, minimizer_positions, minimizer_positions + anchor_width
    )

    may_change = np.append(run_start_mask(min_hashes), np.ones(window, bool))
    may_change[minimizer_positions + 1] = may_change[texts.offsets] = True
    may_change[np.maximum(texts.offsets - window + 1, 0)] = True
    bounds = np.flatnonzero(may_change[: len(min_hashes) + 1])
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right")
    within_doc = bounds[:-1] + window <= texts.offsets[rows]
    starts = bounds[:-1][within_doc]
    stops = bounds[1:][within_doc]
    rows = rows[within_doc]

    leftmost = np.searchsorted(minimizer_positions, starts)
    while (
        mismatched := hashes[minimizer_positions[leftmost]] != min_hashes[starts]
    ).any():
        leftmost += mismatched
    anchors = minimizer_digests[leftmost]
    is_run_start = run_start_mask(anchors, rows)
    is_run_end = np.roll(is_run_start, -1)
    first = leftmost[is_run_start]
    last = leftmost[is_run_end]
    periods = (
        minimizer_positions[np.minimum(first + 1, last)] - minimizer_positions[first]
    )
    return starts[is_run_start], stops[is_run_end], anchors[is_run_start], periods


def _split_into_segments(
    window: int, how: ShardingConfig, crowded: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    texts = RaggedArray.of_texts(batch["text"])
    run_starts = run_stops = anchors = periods = np.empty(0, np.int64)
    if texts.lengths.max() >= window:
        anchor_width = math.ceil(window * how.anchor_share)
        run_starts, run_stops, anchors, periods = _find_anchor_runs(
            texts, window, anchor_width
        )
    is_hot_run = search_sorted_keys(crowded, anchors)[0]
    # Split long runs at multiples of their period so that their inner segments are identical.
    periodic_step = (window // 4 // np.maximum(periods, 1) + 1) * periods
    step = np.select([is_hot_run, periods > 0], [1, periodic_step], window)
    segment_counts = -((run_starts - run_stops) // step)
    run_ids = np.repeat(np.arange(len(run_starts)), segment_counts)
    starts = run_starts[run_ids] + concat_ranges(segment_counts) * step[run_ids]
    ends = np.minimum(starts + step[run_ids], run_stops[run_ids]) + window - 1
    segments = build_span_columns(batch, texts, starts, ends)
    digest = hash_byte_ranges(texts.values, starts, ends)
    anchor = anchors[run_ids]
    is_hot = is_hot_run[run_ids]
    anchor[is_hot] = hash_byte_ranges(
        texts.values, starts[is_hot], ends[is_hot], seed=1
    )
    return {
        **segments,
        "anchor": anchor,
        "digest": digest,
        "periodic": (periods[run_ids] > 0) & ~is_hot,
    }


def _segment_batch(
    window: int, how: ShardingConfig, crowded: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    """Split a batch into segments, setting the anchor to null for duplicates within the batch."""
    # Hashing takes many passes, which are faster on chunks that fit in the CPU cache.
    chunks = split(sort_and_deduplicate(batch), "text", _CACHE_BLOCK_BYTES)
    segments = concat_columns(
        [_split_into_segments(window, how, crowded, chunk) for chunk in chunks]
    )
    is_duplicate = duplicate_mask(segments["digest"])
    segments["digest"][is_duplicate] = 0
    return {**segments, "anchor": pa.array(segments["anchor"], mask=is_duplicate)}


def _estimate_hot_anchors(
    texts_df: DataFrame, window: int, how: ShardingConfig
) -> np.ndarray:
    """Estimate the hot anchors. A small sample is enough because they only affect partitioning."""
    sample_threshold = min(_HOT_ANCHOR_SAMPLE_COUNT, how.max_variants)
    sample_df = texts_df.sample(fraction=sample_threshold / how.max_variants, seed=0)
    segment_fn = partial(_segment_batch, window, how, np.empty(0, np.int64))
    hot_anchor_rows = (
        map_slices(sample_df, segment_fn, _SEGMENT_SCHEMA)
        .filter(col("anchor").isNotNull())
        .groupBy("anchor")
        .agg(count_distinct("digest").alias("variants"))
        .filter(col("variants") > sample_threshold)
        .orderBy(desc("variants"), "anchor")
        .take(MAX_HOT_ANCHORS)
    )
    return np.sort(np.array([row.anchor for row in hot_anchor_rows], np.int64))


def _duplicate_window_mask(
    symbols: np.ndarray, window: int, memory: MemoryBudget
) -> np.ndarray:
    """Return a mask of the positions whose next ``window`` symbols also occur earlier."""
    suffix_array, lcp = build_suffix_array(symbols, window, memory)
    is_duplicate = memory.zeros(len(symbols), bool)
    carry = suffix_array[:0]
    for block in memory.blocks(len(suffix_array)):
        # Carry over the earliest position of an LCP interval that started in a previous block.
        positions = np.concatenate([carry, suffix_array[block]])
        is_interval_end = np.concatenate(
            [np.zeros(len(carry), bool), lcp[block] < window]
        )
        earliest = np.minimum.reduceat(
            positions, np.flatnonzero(np.append(True, is_interval_end[:-1]))
        )
        is_duplicate[positions] = True
        is_duplicate[earliest] = False
        carry = earliest[:0] if is_interval_end[-1] else earliest[-1:]
    return is_duplicate


def _find_shard_duplicates(
    window: int, memory: MemoryBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the spans of duplicate windows in a shard. Segments must be in corpus order."""
    with SpillArray(np.int16) as symbol_buffer, SpillArray(np.int64) as segment_buffer:
        for batch in batches:
            contents = RaggedArray.of_texts(batch["content"])
            offsets = (
                symbol_buffer.length + contents.offsets[:-1] + np.arange(len(batch))
            )
            segment_buffer.append(
                np.column_stack(
                    [offsets, *(batch[name].to_numpy() for name in _SPAN_COLUMNS)]
                )
            )
            encoded = contents.values.astype(np.int16) + _FIRST_BYTE
            symbol_buffer.append(np.insert(encoded, contents.offsets[1:], _SEPARATOR))
        if not segment_buffer.length:
            return
        symbol_buffer.append(np.array([_END]))
        symbols = symbol_buffer.read()
        segments = segment_buffer.read().reshape(-1, 1 + len(_SPAN_COLUMNS))
    is_duplicate = _duplicate_window_mask(symbols, window, memory)
    for block in memory.blocks(len(segments), tuples_each=window):
        offset, *doc_key, start, length = segments[block].T
        window_counts = length - window + 1
        segment_ids, shift = np.repeat(
            np.arange(len(window_counts)), window_counts
        ), concat_ranges(window_counts)
        is_match = is_duplicate[offset[segment_ids] + shift]
        segment_ids, shift = segment_ids[is_match], shift[is_match]
        is_span_start = run_start_mask(segment_ids, shift - np.arange(len(shift)))
        segment_ids, first, last = (
            segment_ids[is_span_start],
            shift[is_span_start],
            shift[np.roll(is_span_start, -1)],
        )
        columns = (
            *(ids[segment_ids] for ids in doc_key),
            start[segment_ids] + first,
            last - first + window,
        )
        yield dict(zip(_SPAN_COLUMNS, columns, strict=True))


def _select_candidate_segments(segments_df: DataFrame) -> DataFrame:
    """Select duplicate segments (with a null anchor) and first occurrences whose anchor recurs."""
    anchor_window = Window.partitionBy("anchor").orderBy("digest", *DOC_KEY, "start")
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def equals_previous(value: Column) -> Column:
        return lag(value).over(anchor_window).eqNullSafe(value)

    has_variants = F.min("digest").over(unbounded_window) != F.max("digest").over(
        unbounded_window
    )
    salted_anchor = coalesce("anchor", xxhash64(*DOC_KEY, "start"))
    return (
        segments_df.withColumns(
            {"settled": col("anchor").isNull(), "anchor": salted_anchor}
        )
        .select(
            *_SPAN_COLUMNS,
            "anchor",
            (col("settled") | equals_previous(col("digest"))).alias("copied"),
            (has_variants | col("periodic")).alias("contested"),
            equals_previous(struct(*DOC_KEY, "start")).alias("repeated_row"),
        )
        .filter(~col("repeated_row") & (col("copied") | col("contested")))
        .select(*_SPAN_COLUMNS, when(~col("copied"), col("anchor")).alias("anchor"))
    )


def _with_segment_contents(text: Column) -> Column:
    return transform(
        "segments",
        lambda s: s.withField("content", substring(text, s["start"] + 1, s["length"])),
    )


def find_duplicate_spans(
    texts_df: DataFrame, work: Workspace, window: int, how: ShardingConfig
) -> DataFrame:
    """Return spans whose union covers exactly the windows that have an earlier occurrence."""
    hot_anchors = texts_df.sparkSession.sparkContext.broadcast(
        _estimate_hot_anchors(texts_df, window, how)
    )
    segments_df = map_slices(
        texts_df,
        lambda batch: _segment_batch(window, how, hot_anchors.value, batch),
        _SEGMENT_SCHEMA,
    )
    segments_df = work.store(_select_candidate_segments(segments_df))
    is_duplicate = col("anchor").isNull()
    segments_by_doc_df = work.store(
        segments_df.filter(~is_duplicate)
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "length", "anchor")).alias("segments"))
    )
    contents = inline(bind_once(col("text").cast("binary"), _with_segment_contents))
    candidates_df, metrics = work.store_measured(
        texts_df.join(segments_by_doc_df, list(DOC_KEY)).select(*DOC_KEY, contents),
        bytes=F.sum("length"),
    )
    sharded_df = (
        candidates_df.distinct()
        .repartition(math.ceil((metrics["bytes"] or 1) / how.shard_bytes), "anchor")
        .sortWithinPartitions(*_SPAN_COLUMNS)
    )
    spans_df = map_partitions(
        sharded_df, partial(_find_shard_duplicates, window, how.memory), SPAN_SCHEMA
    )
    return segments_df.filter(is_duplicate).select(*_SPAN_COLUMNS).unionByName(spans_df)


def dedup_suffixes(
    docs: DataFrame, min_bytes: int = 100, how: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs earlier.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. An earlier
    occurrence starts in an earlier document or at a lower offset in the same one. Occurrences may
    overlap, and all matching is done against the original input.

    Adds ``kept_bytes`` (which may end mid-character), ``removed_spans`` (maximal, end-exclusive)
    and ``n_removed`` (their total length). Nothing is removed from null, empty or short texts, and
    a null text has no kept bytes. The package's rules for ids and duplicate rows apply.
    """
    if not 2 <= min_bytes <= MAX_LCP:
        raise ValueError(f"The minimum length must be between 2 and {MAX_LCP} bytes.")
    with workspace(docs.sparkSession) as work:
        return remove_spans(
            docs, find_duplicate_spans(select_keyed_texts(docs), work, min_bytes, how)
        )
