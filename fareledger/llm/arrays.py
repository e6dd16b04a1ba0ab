"""Flat array representation of text batches, for vectorized splitting and hashing in NumPy."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary array, which must have no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> Self:
        """Build from values and their row indices, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        dtype = np.int64 if weights.dtype.kind in "bi" else weights.dtype
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row; the first is always true."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def search_sorted_keys(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_keys``, and the indices of the matches."""
    indices = np.searchsorted(sorted_keys, queries)
    present = indices < len(sorted_keys)
    present[present] = sorted_keys[indices[present]] == queries[present]
    return present, indices[present]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in O(log(width)) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute an order-sensitive hash of each pair."""
    return mix64(
        first.astype(np.uint64) * _HASH_MULTIPLIER
        + np.asarray(second).astype(np.uint64)
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a signed 64-bit digest of each byte range."""
    raw = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = (xxh3_64_intdigest(raw[start:end], seed) for start, end in ranges)
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    """Hash each word of each text, where a word is a maximal run of ``in_word`` bytes."""
    is_start = in_word & run_start_mask(in_word)
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = texts.values[in_word]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.to_binaries().dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    return RaggedArray(hashes[encoded.indices.to_numpy()], offsets)


def hash_word_windows(words: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes of each row's ``width``-word n-grams, and their flat start indices."""
    counts = np.maximum(words.lengths - width + 1, 0)
    starts = np.repeat(words.offsets[:-1], counts) + concat_ranges(counts)
    hashes = words.values
    for shift in range(1, width):
        hashes = combine_hashes(hashes[:-1], words.values[shift:])
    return RaggedArray(hashes[starts], lengths_to_offsets(counts)), starts


def split_texts(
    texts: RaggedArray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before each marked byte; return the pieces and per-text piece offsets."""
    split_mask = np.append(split_mask, True)
    split_mask[texts.offsets] = True
    boundaries = np.flatnonzero(split_mask)
    pieces = RaggedArray(texts.values, boundaries).to_binaries().view(pa.large_string())
    return pieces, np.searchsorted(boundaries, texts.offsets)


class MemoCache:
    """Memoizes an expensive batch function of strings, computing only the cache misses.

    Above ``max_bytes`` it evicts the newer half, since frequent strings tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 32 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays(
            [self._results, self._compute(misses.to_pylist())]
        )
        results = self._results.take(cache_indices).take(encoded.indices)
        while self._known.nbytes + self._results.nbytes > self._max_bytes and len(
            self._known
        ):
            half = len(self._known) // 2
            self._known, self._results = self._known[:half], self._results[:half]
        return results
