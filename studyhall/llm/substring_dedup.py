"""Substring deduplication that uses recompression to remove long word sequences seen in an earlier document."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studyhall.llm.arrays import find_item_indices, ranges, find_true_runs
from studyhall.llm.recompression import ExactIdAssigner, compute_window_ids
from studyhall.llm.recompression_rounds import sketch_in_rounds
from studyhall.llm.repeats import (
    HOT_ANCHOR_COUNT,
    SHARD_BYTES,
    Sketches,
    WindowRanges,
    repeat_coverage_mask,
    with_repeats,
)
from studyhall.llm.runtime import Columns, per_text, split_batches, expand_struct
from studyhall.llm.texts import Texts, Words, text_bytes, window_starts


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    hot_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input. Adds
    ``n_words``, ``n_removed``, ``removed`` (``start``/``end`` byte ranges, including trailing whitespace) and ``kept``
    (the remaining text, unchanged). Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Texts are never truncated, empty input returns an
    empty result, and an input column that collides with an output column is renamed to ``input_<name>``.

    The remaining parameters only affect performance: ``shard_bytes`` is the amount of text per shard, and
    ``hot_count`` is the occurrence count at which a symbol is treated as a hot key and its windows are split up.
    """
    docs, repeats = with_repeats(
        docs, RecompressionMatcher(window), hot_count, shard_bytes
    )
    schema = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    result = expand_struct(
        docs, per_text(partial(_remove_repeats, window), schema, text_bytes(), repeats)
    ).drop(repeats)
    return result.withColumn("kept", result["kept"].cast("string"))


@dataclass(frozen=True)
class RecompressionMatcher:
    """Matches word windows. Candidates share a high-level symbol and are verified using all symbols in the window."""

    window: int
    spares_first = True

    def units(self, texts: Texts) -> Words:
        return texts.words()

    def sketch(self, chunks: DataFrame) -> Sketches:
        return sketch_in_rounds(chunks, self.window)

    def whole_windows(self, symbols: np.ndarray) -> np.ndarray:
        return compute_window_ids(symbols, self.window)

    def match(
        self, shard: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, WindowRanges]]:
        for batch in _align_batches_by_route(split_batches(shard)):
            words = self.units(Texts.of(batch["text"]))
            starts, counts = window_starts(words.offsets, self.window)
            window_ids = _exact_window_ids(words, self.window)[starts]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            min_doc_ids = np.full(len(words.starts), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids)
            # Pad each chunk with one slot so that a range cannot extend into the next chunk.
            offsets = words.offsets + np.arange(len(batch) + 1)
            is_repeated = np.zeros(offsets[-1], bool)
            is_repeated[ranges(offsets[:-1], counts)] = (
                min_doc_ids[window_ids] < doc_ids
            )
            starts, ends = find_true_runs(is_repeated)
            row_indices = find_item_indices(offsets, starts)
            yield batch, (
                row_indices,
                starts - offsets[row_indices],
                ends - offsets[row_indices],
            )


def _align_batches_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``route`` so that no route is split across batches."""
    pending = []
    for batch in batches:
        routes = batch["route"].to_numpy()
        last_route_start = int(routes.searchsorted(routes[-1]))
        if last_route_start or (
            pending and pending[-1]["route"][-1].as_py() != routes[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_route_start]])
            pending = []
        pending.append(batch[last_route_start:])
    if pending:
        yield pa.concat_batches(pending)


def _exact_window_ids(words: Words, window: int) -> np.ndarray:
    """Assign zero-based ids using hash-free recompression. Windows share an id if and only if their words match."""
    encoded = words.to_arrow().dictionary_encode()
    window_ids = compute_window_ids(
        encoded.indices.to_numpy().astype(np.uint64),
        window,
        ExactIdAssigner(len(encoded.dictionary)),
    )
    return (window_ids - window_ids.min()).view(np.int64)


def _remove_repeats(window: int, column: pa.Array, repeats: pa.ListArray) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    removed_indices = np.flatnonzero(
        repeat_coverage_mask(repeats, words.offsets, window)
    )
    text_ends = texts.offsets[find_item_indices(words.offsets, removed_indices) + 1]
    ends = np.minimum(
        np.append(words.starts, len(texts.data))[removed_indices + 1], text_ends
    )
    is_removed = np.zeros(len(texts.data), bool)
    is_removed[
        ranges(words.starts[removed_indices], ends - words.starts[removed_indices])
    ] = True
    removed, kept = texts.cut_out(is_removed)
    return [
        np.diff(words.offsets),
        np.diff(removed_indices.searchsorted(words.offsets)),
        removed,
        kept.to_arrow(),
    ]
