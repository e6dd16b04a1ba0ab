"""Suffix and longest common prefix (LCP) arrays of one shard, by external-memory induced sorting.

Based on SA-IS by Nong, Zhang and Chan (2009) and on Bingmann, Fischer and Osipov, "Inducing Suffix
and LCP Arrays in External Memory" (2013). A suffix is *L-type* if it is larger than the next one
and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix after an L-type one.
Sorted LMS suffixes induce the L-type suffixes in a forward pass, and these induce the S-type
suffixes in a backward pass. The LMS suffixes are sorted recursively, on a reduced text of at most
half the length in which each LMS substring is replaced by its rank.

Both passes read (position, LCP) tuples from a disk-backed priority queue, and all large arrays are
memory-mapped and built in blocks, so memory use does not grow with the shard.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from fareledger.llm.arrays import concat_ranges
from fareledger.llm.external import MemoryBudget, PriorityQueue, concat_to_disk

MAX_LCP = 255

SortedSuffixes = tuple[np.ndarray, np.ndarray]


class _BucketedText:
    """A text with each suffix bucketed by first symbol, then by its leading run's type and length.

    Within a symbol, L-type runs come first by ascending length, then S-type runs by descending
    length. This lets a pass induce a whole run at once.
    """

    def __init__(self, symbols: np.ndarray, memory: MemoryBudget):
        self.symbols = symbols
        self.memory = memory
        size = len(symbols)
        ends = (
            np.flatnonzero(symbols[:-1][block] != symbols[1:][block]) + block.start + 1
            for block in memory.blocks(size - 1)
        )
        bounds = concat_to_disk(chain([[0]], ends, [[size]]), np.int32)
        starts, ends = bounds[:-1], bounds[1:]
        run_blocks = memory.blocks(len(starts), tuples_each=4)
        longest_run = max(
            int((ends[block] - starts[block]).max()) for block in run_blocks
        )
        self.run_bits = longest_run.bit_length() + 1
        self.run_mask = 2**self.run_bits - 1
        self.last_bucket = int(symbols.max()) << self.run_bits | self.run_mask
        self.time_bits = size.bit_length()
        if self.time_bits > 31 or self.last_bucket.bit_length() + self.time_bits > 63:
            raise ValueError(
                f"A shard of {size} symbols is too long for 64-bit queue keys."
            )

        self.buckets = memory.zeros(size, np.min_scalar_type(-self.last_bucket - 1))
        self.run_before = memory.zeros(size, np.min_scalar_type(self.run_mask >> 1))
        for block in run_blocks:
            run_starts, run_ends = starts[block], ends[block]
            lengths = run_ends - run_starts
            run_symbols = symbols[run_starts].astype(np.int64)
            is_s_type = run_symbols <= symbols[np.minimum(run_ends, size - 1)]
            base = np.repeat(
                run_symbols << self.run_bits | is_s_type * self.run_mask, lengths
            )
            remaining = np.repeat(run_ends, lengths) - np.arange(
                run_starts[0], run_ends[-1]
            )
            self.buckets[run_starts[0] : run_ends[-1]] = base ^ remaining
            self.run_before[run_ends[run_ends < size]] = lengths[run_ends < size]

    def is_rising(self, buckets: np.ndarray) -> np.ndarray:
        return buckets & self.run_mask > self.run_mask >> 1

    def valleys(self) -> np.ndarray:
        previous = self.buckets[:-1]
        current = self.buckets[1:]
        lms_positions = (
            np.flatnonzero(
                self.is_rising(current[block]) > self.is_rising(previous[block])
            )
            + (block.start + 1)
            for block in self.memory.blocks(len(previous))
        )
        return concat_to_disk(lms_positions, np.int32)

    def shared_run(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP of suffixes in different buckets."""
        a = first & self.run_mask
        b = second & self.run_mask
        min_run_length = np.minimum(np.minimum(a, b), self.run_mask - np.maximum(a, b))
        return np.where(first ^ second > self.run_mask, 0, min_run_length)


class _RangeMinQuery:
    """An append-only sparse table for range minimum queries (RMQ)."""

    def __init__(self, capacity: int, memory: MemoryBudget):
        n_levels = capacity.bit_length()
        self._table = memory.zeros(n_levels * capacity, np.uint8).reshape(
            n_levels, capacity
        )
        self._levels = list(self._table)
        self.values, self.size = self._levels[0], 0

    def extend(self, values: np.ndarray) -> None:
        start, end = self.size, self.size + len(values)
        self.values[start:end], self.size = values, end
        for level in range(1, end.bit_length()):
            prev_level = self._levels[level - 1]
            half = 1 << level - 1
            start = max(start, half)
            left_minima = prev_level[start - half : end - half]
            np.minimum(
                prev_level[start:end], left_minima, out=self._levels[level][start:end]
            )

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum of each range from ``left`` (exclusive) to ``right`` (inclusive)."""
        level = np.frexp(right - left)[1] - 1
        offset = level * np.int64(len(self.values))
        flat = self._table.reshape(-1)
        return np.minimum(
            flat.take(offset + right), flat.take(offset + left + (1 << level))
        )


class _BinaryRangeMinQuery:
    """Range minimum queries over 0/1 values, which need only the index of the most recent 0."""

    def __init__(self, capacity: int, memory: MemoryBudget):
        self._last_zero = memory.zeros(capacity, np.int32)
        self.values = memory.zeros(capacity, np.uint8)
        self.size = 0

    def extend(self, values: np.ndarray) -> None:
        start, end = self.size, self.size + len(values)
        self.values[start:end], self.size = values, end
        zeros = np.where(
            values, self._last_zero[start - 1], np.arange(start, end, dtype=np.int32)
        )
        np.maximum.accumulate(zeros, out=self._last_zero[start:end])

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._last_zero.take(right) <= left


def _induce_pass(
    text: _BucketedText,
    seeds: Iterable[SortedSuffixes],
    backwards: bool,
    max_lcp: int | None,
) -> SortedSuffixes:
    """Return the seeds and induced suffixes in order, with each one's LCP with its predecessor.

    The LCP of adjacent suffixes in a bucket is its run length plus the range minimum between the
    suffixes that induced them. If ``max_lcp`` is None, the value is instead 1 if they are equal up
    to their seeds and 0 otherwise.
    """
    size = len(text.symbols)
    time_mask = 2**text.time_bits - 1

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        buckets = text.buckets.take(positions).astype(np.int64)
        return text.last_bucket - buckets if backwards else buckets

    queue = PriorityQueue(text.memory.tuples)
    pushed = 0
    for positions, lcp in seeds:
        keys = get_buckets(positions) << text.time_bits | np.arange(
            pushed, pushed + len(positions)
        )
        queue.push(np.array([keys, positions.astype(np.int64) << 8 | lcp]))
        pushed += len(positions)

    order = text.memory.zeros(size, np.int32)
    rmq = (_BinaryRangeMinQuery if max_lcp is None else _RangeMinQuery)(
        size, text.memory
    )
    last_key, batch_size = np.array([-1]), 256
    while (tuples := queue.smallest()[:, :batch_size]).size:
        # Pop tuples up to the first one that sorts after a suffix induced earlier in the batch.
        buckets, positions = tuples[0] >> text.time_bits, tuples[1] >> 8
        run_lengths = text.run_before.take(positions)
        induced = get_buckets(positions - 1)
        can_induce = (induced > buckets) & (run_lengths > 0)
        blocked = buckets > np.minimum.accumulate(
            np.where(can_induce, induced, text.last_bucket)
        )
        count = int(blocked.argmax()) or len(buckets)
        queue.pop(count)
        batch_size = max(2 * count, batch_size // 2, 256)
        offset = rmq.size

        keys, buckets = tuples[0, :count], buckets[:count]
        prev_keys = np.concatenate([last_key, keys[:-1]])
        last_key = keys[-1:]
        prev_buckets = prev_keys >> text.time_bits
        lcp = tuples[1, :count] & MAX_LCP
        same = buckets == prev_buckets
        pairs = (same & ~text.is_rising(buckets)).nonzero()[0]
        lcp[pairs] = rmq.after(prev_keys[pairs] & time_mask, keys[pairs] & time_mask)
        if max_lcp is None:
            lcp *= same
        else:
            lcp[pairs] += buckets[pairs] & text.run_mask
            lcp[~same] = text.shared_run(
                buckets[~same], prev_buckets[~same] & 2**63 - 1
            )
            np.minimum(lcp, max_lcp, out=lcp)
        order[offset : offset + count] = positions[:count]
        rmq.extend(lcp)

        sources = can_induce[:count].nonzero()[0]
        lengths, step = run_lengths.take(sources), 0
        if lengths.sum() > len(sources):
            sources = sources.repeat(lengths)
            step = concat_ranges(lengths)
        keys = (induced.take(sources) + step) << text.time_bits | (offset + sources)
        queue.push(np.array([keys, (positions.take(sources) - 1 - step) << 8]))
    return order[: rmq.size], rmq.values[: rmq.size]


def _induced_sort(
    text: _BucketedText, lms_suffixes: Iterable[SortedSuffixes], max_lcp: int | None
) -> SortedSuffixes:
    """Return all suffixes in ascending order, with each one's LCP with its successor."""
    order, lcp = _induce_pass(text, lms_suffixes, False, max_lcp)

    def iter_l_type_descending() -> Iterator[SortedSuffixes]:
        for block in reversed(text.memory.blocks(len(order))):
            is_l_type = ~text.is_rising(text.buckets.take(order[block]))
            indices = np.flatnonzero(is_l_type)[::-1] + block.start
            yield order[indices], lcp.take(indices + 1, mode="clip")

    descending_order, descending_lcp = _induce_pass(
        text, iter_l_type_descending(), True, max_lcp
    )
    return descending_order[::-1], descending_lcp[::-1]


def _rank_lms_substrings(
    text: _BucketedText, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the ranks of the LMS substrings in text order, and the number of distinct ranks."""
    memory = text.memory
    seeds = ((lms_positions[block], 1) for block in memory.blocks(len(lms_positions)))
    order, equals_next = _induced_sort(text, seeds, None)
    # LMS positions are never adjacent, so position // 2 is a unique index.
    rank_table = memory.zeros(len(order) // 2 + 1, np.int32)
    last_rank, last_group, n_groups = 0, -1, 0
    for block in memory.blocks(len(order)):
        positions, is_group_end = order[block], equals_next[block] == 0
        group_ids = n_groups + np.cumsum(is_group_end) - is_group_end
        n_groups += int(is_group_end.sum())
        is_s, prev_is_s = (
            text.is_rising(text.buckets.take(positions - n)) for n in (0, 1)
        )
        is_lms = is_s & ~prev_is_s
        if is_lms.any():
            ranks = last_rank + np.cumsum(
                np.diff(group_ids[is_lms], prepend=last_group) > 0
            )
            rank_table[positions[is_lms] // 2] = ranks
            last_rank = int(ranks[-1])
            last_group = group_ids[is_lms][-1]
    chunks = (
        rank_table[lms_positions[block] // 2]
        for block in memory.blocks(len(lms_positions))
    )
    return concat_to_disk(chunks, np.int32), last_rank + 1


def _sort_lms_suffixes(text: _BucketedText, max_lcp: int) -> Iterator[SortedSuffixes]:
    """Yield sorted LMS suffixes, with reduced-text LCPs converted to symbols and then extended."""
    lms_positions = text.valleys()
    symbols = text.symbols
    memory = text.memory
    ranks, n_ranks = _rank_lms_substrings(text, lms_positions)
    if n_ranks < len(ranks):
        order, reduced_lcp = build_suffix_array(ranks, (max_lcp + 1) // 2, memory)
    else:
        order = memory.zeros(n_ranks, np.int32)
        reduced_lcp = memory.zeros(n_ranks, np.uint8)
        for block in memory.blocks(n_ranks):
            order[ranks[block]] = np.arange(block.start, block.stop)
        order = order[1:]
    yield np.concatenate([lms_positions[-1:], lms_positions[order[:1]]]), 0
    for block in memory.blocks(len(order) - 1):
        successors = order[1:][block]
        first = lms_positions[order[block]]
        second = lms_positions[successors]
        lcp = lms_positions[successors + reduced_lcp[block]] - second
        pending = np.flatnonzero(lcp < max_lcp)
        while len(pending):
            prefix_len = lcp[pending]
            matches = (
                symbols[first[pending] + prefix_len]
                == symbols[second[pending] + prefix_len]
            )
            lcp[pending] = prefix_len + matches
            pending = pending[matches & (prefix_len + 1 < max_lcp)]
        yield second, np.minimum(lcp, max_lcp)


def build_suffix_array(
    symbols: np.ndarray, max_lcp: int, memory: MemoryBudget
) -> SortedSuffixes:
    """Return the suffix array of ``symbols`` and each suffix's LCP with its successor.

    The symbols must be positive and followed by a 0 sentinel. The sentinel-only suffix is omitted.
    LCP values are capped at ``max_lcp``, which must not exceed ``MAX_LCP``.
    """
    text = _BucketedText(symbols, memory)
    return _induced_sort(text, _sort_lms_suffixes(text, max_lcp), max_lcp)
