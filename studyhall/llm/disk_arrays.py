"""Task-local, file-backed arrays that use explicit reads and writes to keep their data out of memory."""

import os
import weakref
from collections.abc import Iterator
from math import prod
from typing import BinaryIO

import numpy as np

from studyhall.llm.arrays import changes

# Elements further apart than this are fetched in separate reads.
_GAP_BYTES = 1 << 14


class DiskArray:
    """A zero-initialized, file-backed array with NumPy-style slicing (returning copies) and 1-D ``take`` and ``put``.

    Random accesses are processed in ascending index order, in blocks of at most ``window`` contiguous elements.
    """

    def __init__(
        self, file: BinaryIO, shape: tuple[int, ...], dtype: type, window: int
    ):
        self.shape = shape
        self.dtype = np.dtype(dtype)
        self._descriptor = file.fileno()
        self._window = window
        self._row_bytes = prod(shape[1:]) * self.dtype.itemsize
        self.nbytes = file.truncate(len(self) * self._row_bytes)
        weakref.finalize(self, file.close)

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, rows: slice) -> np.ndarray:
        start, stop, _ = rows.indices(len(self))
        values = np.empty((max(0, stop - start), *self.shape[1:]), self.dtype)
        if (
            values.size
            and os.preadv(self._descriptor, [values], start * self._row_bytes)
            != values.nbytes
        ):
            raise OSError("a spill file was read only in part")
        return values

    def __setitem__(self, rows: slice, values: np.ndarray | int) -> None:
        start, stop, _ = rows.indices(len(self))
        data = np.empty((max(0, stop - start), *self.shape[1:]), self.dtype)
        data[:] = values
        if (
            data.size
            and os.pwrite(self._descriptor, data, start * self._row_bytes)
            != data.nbytes
        ):
            raise OSError("a spill file was written only in part")

    def take(self, indices: np.ndarray, mode: str = "wrap") -> np.ndarray:
        flat_indices = (
            indices.clip(0, len(self) - 1) if mode == "clip" else indices % len(self)
        ).ravel()
        values = np.empty(len(flat_indices), self.dtype)
        for block_slice, positions in self._stretches(flat_indices):
            values[positions] = self[block_slice].take(
                flat_indices[positions] - block_slice.start
            )
        return values.reshape(indices.shape)

    def put(self, indices: np.ndarray, values: np.ndarray) -> None:
        for block_slice, positions in self._stretches(indices):
            block = self[block_slice]
            block[indices[positions] - block_slice.start] = values[positions]
            self[block_slice] = block

    def _stretches(
        self, indices: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray | slice]]:
        """Coalesce ``indices`` into blocks, yielding each block's slice and the positions in ``indices`` it covers."""
        if not len(indices):
            return
        min_index = int(indices.min())
        max_index = int(indices.max())
        if max_index - min_index < self._window:
            yield slice(min_index, max_index + 1), slice(None)
            return
        order = indices.argsort()
        indices = indices.take(order)
        exceeds_gap = (
            np.diff(indices, prepend=min_index) > _GAP_BYTES // self._row_bytes
        )
        block_starts = np.flatnonzero(
            changes(indices // self._window) | exceeds_gap
        ).tolist()
        for start, end in zip(block_starts, [*block_starts[1:], len(indices)]):
            yield slice(int(indices[start]), int(indices[end - 1]) + 1), order[
                start:end
            ]


type Array = np.ndarray | DiskArray
