"""Substring deduplication by content-defined chunking.

Chunk boundaries fall where a rolling gear hash is the minimum of a sliding window. Boundaries
depend only on nearby bytes, so an insertion affects only the adjacent chunks. Chunks are compared
by digest, which keeps text out of the corpus-wide shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from fareledger.llm.arrays import (
    RaggedArray,
    hash_byte_ranges,
    is_space,
    mix64,
    sliding_minimum,
)
from fareledger.llm.corpus import DOC_KEY, select_keyed_texts
from fareledger.llm.spans import (
    SPAN_SCHEMA,
    sort_and_deduplicate,
    build_span_columns,
    remove_spans,
    duplicate_mask,
)
from fareledger.llm.tasks import Columns, map_slices

GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint32)

# Each step shifts the 32-bit hash by two bits, so it depends only on the last 16 bytes.
GEAR_SHIFT = 2

_MAX_HASH = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    Each window of ``stretch`` bytes yields a candidate boundary, which is dropped if it is less
    than ``min_bytes`` after the previous candidate. The defaults give chunks of about 45 bytes, so
    a 50-word passage contains several complete chunks.
    """

    stretch: int = 64
    min_bytes: int = 12


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` at each byte.

    Each vectorized pass doubles the number of bytes covered.
    """
    hashes, width = GEAR_TABLE[data], 1
    while width * GEAR_SHIFT < 32:
        hashes[width:] += hashes[:-width] << np.uint32(width * GEAR_SHIFT)
        width *= 2
    return hashes


def find_chunk_boundaries(texts: RaggedArray, how: ChunkingConfig) -> np.ndarray:
    """Return the chunk start offsets in the concatenated texts, followed by the final end offset.

    Word boundaries are preferred, and UTF-8 characters are never split. Texts are separated by
    padding, so their chunks do not depend on neighbouring texts.
    """
    padding = max(how.stretch, 32 // GEAR_SHIFT)
    segment_lengths = np.append(
        np.column_stack([np.full(len(texts), padding), texts.lengths]), padding
    )
    in_text = np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
    data = np.zeros(len(in_text), np.uint8)
    data[in_text] = texts.values

    rank = compute_gear_hashes(data) * np.uint32(0x9E3779B1) >> np.uint32(2)
    rank += np.where(is_space(data), np.uint32(1), np.uint32(2**31))
    rank[:-1][data[1:] & 0xC0 == 0x80] = _MAX_HASH
    rank[~in_text] = 0
    window_min = sliding_minimum(rank, how.stretch)
    max_window_min = ~sliding_minimum(~window_min, how.stretch)
    inner = slice(how.stretch - 1, len(rank) - how.stretch + 1)
    is_candidate = (rank[inner] == max_window_min) & (max_window_min != _MAX_HASH)

    is_boundary = np.append(False, is_candidate[in_text[inner]])
    is_boundary[texts.offsets] = True
    candidates = np.flatnonzero(is_boundary)
    is_boundary[candidates[1:][np.diff(candidates) < how.min_bytes]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _chunk_batch(how: ChunkingConfig, batch: pa.RecordBatch) -> Columns:
    """Split a batch into chunks. Duplicates within the batch get a null digest."""
    batch = sort_and_deduplicate(batch)
    texts = RaggedArray.of_texts(batch["text"])
    boundaries = find_chunk_boundaries(texts, how)
    chunks = build_span_columns(batch, texts, boundaries[:-1], boundaries[1:])
    digest = hash_byte_ranges(texts.values, boundaries[:-1], boundaries[1:])
    return {**chunks, "digest": pa.array(digest, mask=duplicate_mask(digest))}


def find_duplicate_chunks(
    docs: DataFrame, how: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the spans of all chunks that duplicate an earlier chunk."""
    chunks = map_slices(
        select_keyed_texts(docs),
        partial(_chunk_batch, how),
        f"{SPAN_SCHEMA}, digest long",
    )
    is_batch_duplicate = col("digest").isNull()
    salted_digest = coalesce("digest", xxhash64(*DOC_KEY, "start"))
    digest_window = Window.partitionBy("digest", "length", "settled").orderBy(
        *DOC_KEY, "start"
    )
    return (
        chunks.withColumns({"settled": is_batch_duplicate, "digest": salted_digest})
        .withColumn("copy", F.rank().over(digest_window))
        .filter(col("settled") | (col("copy") > 1))
        .select(*DOC_KEY, "start", "length")
    )


def dedup_chunks(
    docs: DataFrame, min_run_bytes: int = 100, how: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove runs of duplicate chunks that are at least ``min_run_bytes`` long.

    Adds ``kept_text``, its ``kept_bytes``, ``removed_spans`` as end-exclusive UTF-8 offsets, and
    their total ``n_removed``. Shorter repeats are treated as common phrases and kept, as are the
    partial chunks at both ends of a repeated passage. Null and empty texts have nothing removed and
    give an empty ``kept_text``. See the package docstring for how ids and duplicate rows behave.
    """
    cleaned = remove_spans(docs, find_duplicate_chunks(docs, how), min_run_bytes)
    return cleaned.withColumn("kept_text", col("kept_bytes").cast("string"))
