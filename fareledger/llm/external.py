"""Arrays and a priority queue that spill to disk, for tasks whose data does not fit in memory.

Like Spark's own spill files, the backing files live in the executor's local directories. They are
anonymous and are freed with their arrays. They are private to the task, so a retry creates its own.
"""

import os
import tempfile
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import ArrayLike, DTypeLike

_HEADS_PER_MEMORY = 32


def _create_spill_file() -> BinaryIO:
    local_dirs = filter(
        os.path.isdir, os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    )
    return tempfile.TemporaryFile(dir=next(local_dirs, None))


def _on_disk(length: int, kind: DTypeLike) -> np.ndarray:
    with _create_spill_file() as file:
        return np.memmap(file, kind, "w+", shape=(length,)).view(np.ndarray)


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task memory limits: ``tuples`` per queue or block, and ``array_bytes`` per array."""

    tuples: int = 2**18
    array_bytes: int = 16 * 2**20

    def zeros(self, length: int, kind: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``array_bytes``."""
        fits_in_memory = length * np.dtype(kind).itemsize <= self.array_bytes
        return np.zeros(length, kind) if fits_in_memory else _on_disk(length, kind)

    def blocks(self, length: int, tuples_each: int = 1) -> list[slice]:
        """Split ``length`` items into consecutive slices that each fit the budget."""
        size = max(self.tuples // tuples_each, 1)
        return [
            slice(start, min(start + size, length)) for start in range(0, length, size)
        ]


class SpillArray(AbstractContextManager):
    """An append-only array that is written to disk incrementally and memory-mapped on read."""

    def __init__(self, kind: DTypeLike):
        self._kind = kind
        self._file = _create_spill_file()
        self.length = 0

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def append(self, values: ArrayLike) -> None:
        values = np.asarray(values, self._kind)
        self._file.write(values.tobytes())
        self.length += values.size

    def read(self) -> np.ndarray:
        """Memory-map the array, which must be non-empty. The result stays valid after closing."""
        self._file.flush()
        return np.memmap(self._file, self._kind, "r", shape=(self.length,)).view(
            np.ndarray
        )


def concat_to_disk(chunks: Iterable[ArrayLike], kind: DTypeLike) -> np.ndarray:
    """Concatenate a stream of arrays into one disk-backed array."""
    with SpillArray(kind) as spill:
        for chunk in chunks:
            spill.append(chunk)
        return spill.read()


def _sort_by_key(chunks: list[np.ndarray], kind: str = "quicksort") -> np.ndarray:
    tuples = np.concatenate(chunks, axis=1)
    return tuples.take(tuples[0].argsort(kind=kind), axis=1)


class PriorityQueue:
    """A min-priority queue of (unique key, payload) tuples, handled in bulk as two-row arrays.

    The smallest tuples are buffered in a sorted head. The rest are stored in sorted runs, which are
    merged and spilled to disk whenever more than ``memory`` tuples accumulate.
    """

    def __init__(self, memory: int):
        self._memory = memory
        self._head = np.empty((2, 0), np.int64)
        self._head_limit = -1
        self._unsorted = []
        self._in_memory = []
        self._on_disk = []
        self._held = 0

    def push(self, tuples: np.ndarray) -> None:
        in_head = tuples[0] <= self._head_limit
        if in_head.any():
            self._head = _sort_by_key(
                [self._head, tuples.compress(in_head, axis=1)], "stable"
            )
            tuples = tuples.compress(~in_head, axis=1)
        self._unsorted.append(tuples)
        self._held += tuples.shape[1]
        if self._held > self._memory:
            merged = _sort_by_key(self._unsorted + self._in_memory)
            run = _on_disk(merged.size, np.int64).reshape(merged.shape)
            run[:] = merged
            self._on_disk.append(run)
            self._unsorted, self._in_memory, self._held = [], [], 0

    def smallest(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest tuples, empty only if the queue is empty."""
        if not self._head.size:
            self._refill()
        return self._head

    def pop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by ``smallest``."""
        self._head = self._head[:, count:]

    def _refill(self) -> None:
        if self._unsorted:
            self._in_memory.append(_sort_by_key(self._unsorted))
            self._unsorted = []
        for runs in (self._in_memory, self._on_disk):
            runs[:] = [run for run in runs if run.size]
        all_runs = self._in_memory + self._on_disk
        if not all_runs:
            return
        # Sample evenly spaced keys from the front of each run to pick a limit that bounds the head.
        target_size = max(self._memory // _HEADS_PER_MEMORY, 1)
        stride = max(target_size // len(all_runs), 1)
        samples = np.sort(
            np.concatenate([run[0, :target_size][::-stride] for run in all_runs])
        )
        self._head_limit = samples[: target_size // stride][-1]
        head_chunks = []
        for runs in (self._in_memory, self._on_disk):
            for i, run in enumerate(runs):
                count = run[0].searchsorted(self._head_limit, "right")
                head_chunks.append(run[:, :count])
                runs[i] = run[:, count:]
        self._head = _sort_by_key(head_chunks)
        self._held = sum(run.shape[1] for run in self._in_memory)
