"""Task-local arrays, permutations and a priority queue that spill to disk when they exceed the task's memory budget.

Spill files are anonymous temporary files in Spark's local directories, so they are cleaned up however the task exits.
They are never read outside the task, so recovering from executor loss only requires a task retry.
"""

import os
import random
import tempfile
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np

from studyhall.llm.arrays import stable_argsort
from studyhall.llm.disk_arrays import Array, DiskArray

_MERGE_FAN_IN = 16
_SAMPLES_PER_RUN = 16
# Larger blocks don't fit in the CPU cache.
_MAX_BLOCK = 1 << 16


class Workspace:
    """Allocates arrays and sets the processing block size to keep memory usage near ``memory_bytes``."""

    def __init__(self, memory_bytes: int):
        self.block = min(max(4, memory_bytes >> 11), _MAX_BLOCK)
        self._largest_in_memory = memory_bytes // 8

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(
            dir=random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")) or None
        )

    def zeros(
        self, shape: int | tuple[int, ...], dtype: type, num_arrays: int = 1
    ) -> Array:
        """Allocate a zeroed array, on disk if ``num_arrays`` arrays of this size would exceed the spill threshold."""
        if (
            np.prod(shape) * np.dtype(dtype).itemsize * num_arrays
            <= self._largest_in_memory
        ):
            return np.zeros(shape, dtype)
        return DiskArray(
            self.file(),
            tuple(np.atleast_1d(shape).tolist()),
            dtype,
            window=32 * self.block,
        )

    def blocks(self, start: int, stop: int, backwards: bool = False) -> Iterator[slice]:
        starts = range(start, stop, self.block)
        return (
            slice(offset, min(offset + self.block, stop))
            for offset in (reversed(starts) if backwards else starts)
        )

    def gather(
        self,
        source: Array,
        index_blocks: Iterable[np.ndarray],
        read_rows: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield the result of ``read_rows`` for each block of indices. All blocks except the last must be full.

        If ``source`` is on disk, the indices are sorted, read in a single scan and restored to request order.
        """
        if not isinstance(source, DiskArray):
            yield from map(read_rows, index_blocks)
            return
        by_index = SpillQueue(self)
        by_request = SpillQueue(self)
        count = 0
        for indices in index_blocks:
            by_index.push(indices, np.arange(count, count + len(indices)))
            count += len(indices)
        for indices, request_positions in by_index.drain():
            by_request.push(request_positions, read_rows(indices))
        yield from (rows for _, rows in by_request.drain())

    def scatter(
        self, target: Array, updates: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Array:
        """Write ``(indices, values)`` blocks to ``target``. Disk writes are sorted and applied in a single scan."""
        if isinstance(target, DiskArray):
            by_index = SpillQueue(self)
            for indices, values in updates:
                by_index.push(indices, values)
            updates = by_index.drain()
        for indices, values in updates:
            target.put(indices, values)
        return target


class _SortedRun:
    """A run of (key, payload) rows sorted by key. ``tier`` is the number of merge passes that produced it.

    ``head`` holds the next rows: all remaining rows for an in-memory run, or up to one buffer for a run on disk.
    """

    def __init__(self, rows: Array, buffer_size: int, tier: int = 0):
        self._rows = rows
        self._buffer = buffer_size if isinstance(rows, DiskArray) else len(rows)
        self.head, self._read, self.tier = rows[: self._buffer], self._buffer, tier

    def __len__(self) -> int:
        return len(self.head) + max(0, len(self._rows) - self._read)

    def take_through(self, max_key: int) -> np.ndarray:
        split_index = self.head[:, 0].searchsorted(max_key, side="right")
        popped, self.head = self.head[:split_index], self.head[split_index:]
        if self._read < len(self._rows) and 2 * len(self.head) <= self._buffer:
            next_rows = self._rows[
                self._read : self._read + self._buffer - len(self.head)
            ]
            self.head, self._read = np.concatenate(
                [self.head, next_rows]
            ), self._read + len(next_rows)
        return popped


class SpillQueue:
    """A spillable priority queue that operates on batches. Items with equal priority keep their insertion order.

    A payload is a 64-bit integer or a row of them. Only the front of the queue is guaranteed to be in memory. The rest
    is stored in sorted runs, which are read and merged sequentially and spill to disk when large. Each key packs the
    priority into the high bits and an insertion sequence number into the low bits.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._buffer = max(2, workspace.block // 8)
        self._front = np.empty((0, 2), np.int64)
        self._payload: int | slice = 1
        self._unsorted: list[np.ndarray] = []
        self._runs: list[_SortedRun] = []
        self._arrived = self._size = self._unsorted_size = 0

    def __len__(self) -> int:
        return self._size

    def push(self, priorities: np.ndarray, payloads: np.ndarray) -> None:
        """Add items. Requires priorities below 2**31, a fixed payload width and at most 2**32 items ever pushed."""
        keys = priorities.astype(np.int64) << 32 | np.arange(
            self._arrived, self._arrived + len(payloads)
        )
        rows, self._payload = np.column_stack([keys, payloads]), (
            1 if payloads.ndim == 1 else slice(1, None)
        )
        self._arrived += len(rows)
        self._size += len(rows)
        if len(self._front):
            belongs_in_front = keys < self._front[-1, 0]
            if belongs_in_front.any():
                front = np.concatenate(
                    [self._front, rows.compress(belongs_in_front, axis=0)]
                )
                self._front = front.take(front[:, 0].argsort(kind="stable"), axis=0)
                rows = rows.compress(~belongs_in_front, axis=0)
        if len(rows):
            self._unsorted.append(rows)
            self._unsorted_size += len(rows)
        if self._unsorted_size >= self._space.block:
            self._close_run()

    def peek(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the priorities and payloads of the next 1 to ``count`` items without removing them."""
        if not len(self._front):
            self._close_run()
            self._front = _pop_smallest(self._runs, min(4 * count, self._space.block))
        return self._front[:count, 0] >> 32, self._front[:count, self._payload]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` items returned by ``peek``."""
        self._front = self._front[count:]
        self._size -= count

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove and yield all items in blocks. Only the last block may be partial."""
        while len(self):
            chunks, remaining = [], min(len(self), self._space.block)
            while remaining:
                priorities, payloads = (
                    column[:remaining] for column in self.peek(self._space.block)
                )
                chunks.append((priorities, payloads))
                self.pop(len(priorities))
                remaining -= len(priorities)
            yield tuple(map(np.concatenate, zip(*chunks)))

    def _close_run(self) -> None:
        if self._unsorted_size:
            self._runs.append(
                self._stored(
                    [_sort_by_key(self._unsorted)], self._unsorted_size, tier=0
                )
            )
        self._unsorted, self._unsorted_size = [], 0
        while (
            len(self._runs) >= _MERGE_FAN_IN
            and self._runs[-_MERGE_FAN_IN].tier == self._runs[-1].tier
        ):
            runs, self._runs = self._runs[-_MERGE_FAN_IN:], self._runs[:-_MERGE_FAN_IN]
            self._runs.append(
                self._stored(self._merged(runs), sum(map(len, runs)), runs[0].tier + 1)
            )

    def _merged(self, runs: list[_SortedRun]) -> Iterator[np.ndarray]:
        while runs:
            yield _pop_smallest(runs, self._space.block)

    def _stored(
        self, chunks: Iterable[np.ndarray], num_rows: int, tier: int
    ) -> _SortedRun:
        rows, offset = None, 0
        for chunk in chunks:
            if rows is None:
                rows = self._space.zeros(
                    (num_rows, chunk.shape[1]), np.int64, _MERGE_FAN_IN
                )
                if len(chunk) == num_rows and not isinstance(rows, DiskArray):
                    return _SortedRun(chunk, self._buffer, tier)
            rows[offset : offset + len(chunk)] = chunk
            offset += len(chunk)
        return _SortedRun(rows, self._buffer, tier)


def _pop_smallest(runs: list[_SortedRun], count: int) -> np.ndarray:
    """Pop up to roughly ``count`` rows with the smallest keys from ``runs`` (oldest first) and drop exhausted runs."""
    stride = max(1, count // _SAMPLES_PER_RUN)
    samples = np.sort(
        np.concatenate([run.head[stride - 1 : count : stride, 0] for run in runs])
    )
    max_key = (
        samples[count // stride - 1]
        if len(samples) >= count // stride
        else np.iinfo(np.int64).max
    )
    max_key = min(
        [max_key, *(run.head[-1, 0] for run in runs if len(run) > len(run.head))]
    )
    chunks = [run.take_through(max_key) for run in runs if run.head[0, 0] <= max_key]
    runs[:] = [run for run in runs if len(run.head)]
    return chunks[0] if len(chunks) == 1 else _sort_by_key(chunks)


def _sort_by_key(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks and sort by key. Rows with equal priority must already be in insertion order."""
    rows = np.concatenate(chunks)
    priorities = rows[:, 0] >> 32
    priorities -= priorities.min()
    # NumPy uses radix sort for 16-bit keys, which is faster than a comparison sort.
    fits_uint16 = priorities.max() < 1 << 16
    order = (
        priorities.astype(np.uint16).argsort(kind="stable")
        if fits_uint16
        else stable_argsort(priorities)
    )
    return rows.take(order, axis=0)
