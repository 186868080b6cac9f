"""Exact substring deduplication that uses suffix arrays to remove long byte sequences repeated in a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studyhall.llm.arrays import (
    changes,
    find_item_indices,
    find_true_runs,
    window_hashes,
    sliding_min,
)
from studyhall.llm.disk_arrays import Array
from studyhall.llm.induced_sorting import sort_suffixes
from studyhall.llm.repeats import (
    HOT_ANCHOR_COUNT,
    SHARD_BYTES,
    Anchors,
    Sketches,
    WindowRanges,
    repeat_coverage_mask,
    sketch_in_one_pass,
    with_repeats,
)
from studyhall.llm.runtime import Columns, per_text, split_batches, expand_struct
from studyhall.llm.spilling import Workspace
from studyhall.llm.texts import Texts, text_bytes

# Bytes in a shard's text are shifted by 2, reserving 1 to terminate each chunk and 0 as the final sentinel.
_SEPARATOR, _BYTE_SHIFT, _ALPHABET = 1, 2, 258
_PERIODIC_STRIDE = 256


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    memory_bytes: int = 256 << 20,
    shard_bytes: int = SHARD_BYTES,
    hot_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They are matched against the original input and may overlap or
    fall within the same text, but never span two texts. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal
    ``start``/``end`` byte ranges) and ``kept`` (the remaining bytes, as binary because a range can split a multi-byte
    character). Null text is treated as empty. Ids don't affect matching and may be null, and duplicate rows match each
    other. Texts are never truncated, empty input returns an empty result, and an input column that collides with an
    output column is renamed to ``input_<name>``.

    The remaining parameters only affect performance: ``memory_bytes`` is a task's memory budget before its sort spills
    to disk, ``shard_bytes`` is the amount of text per shard, and ``hot_count`` is the occurrence count at which an
    anchor is treated as a hot key and its windows are split up.
    """
    matcher = SuffixMatcher(min_length, memory_bytes)
    docs, repeats = with_repeats(docs, matcher, hot_count, shard_bytes)
    schema = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    return expand_struct(
        docs,
        per_text(partial(_remove_repeats, min_length), schema, text_bytes(), repeats),
    ).drop(repeats)


@dataclass(frozen=True)
class SuffixMatcher:
    """Matches byte windows whose suffix shares a prefix of at least ``window`` bytes with a suffix array neighbour."""

    window: int
    memory_bytes: int
    spares_first = False

    def units(self, texts: Texts) -> Texts:
        return texts

    def sketch(self, chunks: DataFrame) -> Sketches:
        return sketch_in_one_pass(self, self.anchors, chunks)

    def anchors(self, symbols: np.ndarray) -> Anchors:
        """Compute each window's minimizer: its smallest k-gram hash, where k is two thirds of the window length."""
        kgrams_per_window = max(1, self.window // 3)
        hashes = window_hashes(symbols, self.window - kgrams_per_window + 1)
        minimizers = sliding_min(hashes, kgrams_per_window)
        is_start = changes(minimizers)
        # In periodic text, a minimizer's next occurrence is already in the window when the previous one leaves. Emit
        # one occurrence per stride to record that the anchor recurs while limiting the number and length of passages.
        recurrences = (
            np.flatnonzero(
                (hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_start[1:]
            )
            + 1
        )
        run_ids = np.searchsorted(np.flatnonzero(is_start), recurrences)
        is_start[
            recurrences[changes(run_ids) | changes(recurrences // _PERIODIC_STRIDE)]
        ] = True
        return minimizers, is_start

    def whole_windows(self, symbols: np.ndarray) -> np.ndarray:
        return window_hashes(symbols, self.window)

    def match(
        self, shard: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, WindowRanges]]:
        workspace = Workspace(self.memory_bytes)
        with workspace.file() as file:
            chunks = _SpooledPieces(split_batches(shard), file)
            is_repeated = self._repeated_suffixes(chunks.joined(workspace), workspace)
            for batch, offsets in chunks:
                starts, ends = find_true_runs(is_repeated[offsets[0] : offsets[-1]])
                row_indices = find_item_indices(offsets, starts + offsets[0])
                row_starts = offsets[row_indices] - offsets[0]
                yield batch, (row_indices, starts - row_starts, ends - row_starts)

    def _repeated_suffixes(self, text: Array, workspace: Workspace) -> Array:
        suffix_array, lcp = sort_suffixes(text, _ALPHABET, workspace)

        def mark_repeats(block: slice) -> tuple[np.ndarray, np.ndarray]:
            is_match = lcp[block] >= self.window
            positions = suffix_array[block.start - 1 : block.stop][
                np.append(is_match, False) | np.append(False, is_match)
            ]
            return positions, np.ones(len(positions), bool)

        is_repeated = workspace.scatter(
            workspace.zeros(len(text), np.bool_),
            map(mark_repeats, workspace.blocks(1, len(text))),
        )
        for block in workspace.blocks(0, len(text)):
            for separator in block.start + np.flatnonzero(text[block] == _SEPARATOR):
                is_repeated[max(0, separator - self.window + 1) : separator + 1] = False
        return is_repeated


class _SpooledPieces:
    """Spools a shard's batches to disk for rereading. Yields each batch with its chunk offsets in ``joined``."""

    def __init__(self, batches: Iterator[pa.RecordBatch], file: BinaryIO):
        self._file = file
        self._sizes = []
        self._schema = None
        self._length = 1
        for batch in batches:
            self._schema = batch.schema
            self._sizes.append(file.write(batch.serialize()))
            self._length += len(Texts.of(batch["text"]).data) + len(batch)

    def __iter__(self) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        self._file.seek(0)
        start = 0
        for size in self._sizes:
            batch = pa.ipc.read_record_batch(self._file.read(size), self._schema)
            offsets = (
                start + Texts.of(batch["text"]).offsets + np.arange(len(batch) + 1)
            )
            yield batch, offsets
            start = offsets[-1]

    def joined(self, workspace: Workspace) -> Array:
        text = workspace.zeros(self._length, np.uint16)
        for batch, offsets in self:
            chunks = Texts.of(batch["text"])
            shifted = chunks.data.astype(np.uint16) + _BYTE_SHIFT
            text[offsets[0] : offsets[-1]] = np.insert(
                shifted, chunks.offsets[1:], _SEPARATOR
            )
        return text


def _remove_repeats(window: int, column: pa.Array, repeats: pa.ListArray) -> Columns:
    texts = Texts.of(column)
    removed, kept = texts.cut_out(repeat_coverage_mask(repeats, texts.offsets, window))
    return [
        np.diff(texts.offsets),
        np.diff(texts.offsets - kept.offsets),
        removed,
        kept.to_arrow(),
    ]
