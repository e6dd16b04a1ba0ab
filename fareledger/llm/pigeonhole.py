"""Partition-based signatures of shingle sets for an exact Jaccard similarity join.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Similar sets differ in a bounded number of shingles. If shingles are hashed into more
segments than that bound, the sets must match in some segment, or differ there by only one shingle.

The number of segments must grow with set size, so sizes are bucketed into *bands*. Two sets are
compared in the band of the smaller one. Each set is assigned to its own band and, if it could match
a set there, also to the next lower band (``guest=True``).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareledger.llm.arrays import (
    RaggedArray,
    run_start_mask,
    combine_hashes,
    concat_ranges,
    is_space,
    mix64,
    lengths_to_offsets,
    hash_word_windows,
    hash_words,
)

# Use more segments than the pigeonhole principle requires, so a set can skip its most common ones.
EXTRA_SEGMENT_RATIO = 0.15

_MAX_SET_SIZE = 2**31
_MAX_SKETCH_WORDS = 128


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    lowercased = RaggedArray.of_texts(pc.ascii_lower(texts))
    words = hash_words(lowercased, ~is_space(lowercased.values))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles, _ = hash_word_windows(
        RaggedArray(padded, lengths_to_offsets(words.lengths + padding)), width
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    rows = shingles.rows
    distinct_mask = run_start_mask(shingles.values, rows)
    return RaggedArray.of_rows(
        shingles.values[distinct_mask], rows[distinct_mask], len(shingles)
    )


class Segments(NamedTuple):
    """Segments of each set for one band. ``slot`` maps each shingle to its segment's index."""

    row: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    slot: np.ndarray
    shingle: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return each shingle's 1-deletion signature: its segment's signature without it."""
        return self.signature[self.slot] - self.shingle


@dataclass(frozen=True)
class PartitionScheme:
    """Size bands and segments for a Jaccard similarity threshold of ``percent``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent.")

    def max_distance(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance of similar sets, given the smaller's size bound."""
        return smaller_size * (100 - self.percent) // self.percent

    @cached_property
    def _band_tops(self) -> np.ndarray:
        bounds = [0]
        while bounds[-1] < _MAX_SET_SIZE:
            bounds.append(
                max((bounds[-1] + 1) * 100**2 // self.percent**2, bounds[-1] * 9 // 8)
            )
        return np.array(bounds)

    def roles(
        self, sizes: np.ndarray, guest: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band, segment count and the distance at which a candidate is pruned.

        ``guest`` selects the next lower band instead of the set's own. The count and distance are
        both 0 for a set that is not eligible for the selected band.
        """
        band = np.maximum(np.searchsorted(self._band_tops, sizes) - guest, 0)
        band_max = self._band_tops[band]
        is_eligible = (sizes > 0) & (sizes * self.percent <= band_max * 100)
        n_segments = (
            (self.max_distance(band_max) + 1) * (1 + EXTRA_SEGMENT_RATIO)
        ).astype(np.int64) + 1
        prune_distance = self.max_distance(np.minimum(sizes, band_max)) + 1
        return band, n_segments * is_eligible, prune_distance * is_eligible

    def segments(self, sets: RaggedArray, guest: bool) -> Segments:
        """Partition each set into segments and compute their signatures.

        A signature is the sum of the segment's shingles plus a hash of its band and index.
        """
        band, n_segments, _ = self.roles(sets.lengths, guest)
        lengths = sets.lengths * (n_segments > 0)
        shingles = sets.values[np.repeat(n_segments > 0, sets.lengths)]
        hash32 = (mix64(shingles) >> np.uint64(32)).view(np.int64)
        slot = np.repeat(lengths_to_offsets(n_segments)[:-1], lengths)
        slot += hash32 * np.repeat(n_segments, lengths) >> 32
        row = np.repeat(np.arange(len(sets)), n_segments)
        segment_idx = concat_ranges(n_segments)
        signature = combine_hashes(band[row], segment_idx)
        np.add.at(signature, slot, shingles)
        return Segments(
            row, segment_idx, signature.view(np.int64), slot, shingles.view(np.int64)
        )

    def sketches(self, sets: RaggedArray) -> RaggedArray:
        """Build each set's parity bitmap over a power-of-two number of bins, as 64-bit words.

        The Hamming distance between two sketches is a lower bound on that between their sets.
        """
        target_words = np.clip(self.max_distance(sets.lengths), 4, _MAX_SKETCH_WORDS)
        n_words = 1 << np.ceil(np.log2(target_words)).astype(np.int64)
        sketch = RaggedArray(
            np.zeros(n_words.sum(), np.int64), lengths_to_offsets(n_words)
        )
        bins = sets.values.view(np.int64) & np.repeat(64 * n_words - 1, sets.lengths)
        word_idx = np.repeat(sketch.offsets[:-1], sets.lengths) + (bins >> 6)
        np.bitwise_xor.at(sketch.values, word_idx, 1 << (bins & 63))
        return sketch


def fold_sketches(sketches: RaggedArray, n_words: int) -> np.ndarray:
    """XOR-fold each sketch down to ``n_words`` words and return a matrix with one row per sketch."""
    chunks = sketches.values.view(np.uint64).reshape(-1, n_words)
    return np.bitwise_xor.reduceat(chunks, sketches.offsets[:-1] // n_words)
