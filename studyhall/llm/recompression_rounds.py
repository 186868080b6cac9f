"""Corpus-wide recompression, run as one Spark job per round.

A *level* is the state of the corpus between rounds, stored as a table in the shared folder. Each row holds a block of
whole texts and their ``ParseState``, and each task appends one row of adjacent-pair counts for its blocks. Spark sums
the counts, and the totals determine the next round's left and right symbols for all texts. No symbols are shuffled,
and the driver collects only ``NUM_CLASSES`` squared values, regardless of corpus size or skew.

A level is deleted only once the next is complete, so losing an executor reruns at most its tasks in the current round.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from studyhall.llm.arrays import changes, lengths_to_offsets
from studyhall.llm.recompression import (
    NUM_CLASSES,
    ParseState,
    left_classes,
    num_rounds,
)
from studyhall.llm.repeats import SEGMENT_SCHEMA, SKETCH_SCHEMA, build_sketch_rows
from studyhall.llm.runtime import Columns, map_arrow_partitions, save, split_batches
from studyhall.llm.texts import Texts
from studyhall.sources.folders import scratch_folder

_COUNT_FIELD = "neighbours array<long>"
_LEVEL_SCHEMA = (
    f"pieces array<struct<{SEGMENT_SCHEMA}, words int>>, parse binary, {_COUNT_FIELD}"
)
# Each row holds a large block, so Parquet must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# A batch of segment metadata (no text) and the parse state of all the segments' words.
type Block = tuple[pa.RecordBatch, ParseState]
type Blocks = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]


@contextmanager
def sketch_in_rounds(pieces: DataFrame, window: int) -> Iterator[DataFrame]:
    """Recompress the segments and yield their sketches, which stay readable until the context exits."""
    # Tokenizing again is faster than writing and reading the words, so the first level is counted but not stored.
    counts_df = map_arrow_partitions(
        pieces.select("text"), partial(_count_word_pairs, window), _COUNT_FIELD
    )
    input_df = pieces
    blocks = partial(
        _apply_round,
        partial(_build_word_blocks, window),
        0,
        _partition_classes(counts_df),
    )
    with ExitStack() as cleanup_stack:
        for number in range(1, num_rounds(window)):
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    scratch_folder(pieces.sparkSession)
                )
                level_df = save(
                    map_arrow_partitions(
                        input_df,
                        partial(_serialize_level, blocks, number),
                        _LEVEL_SCHEMA,
                    ),
                    folder,
                    **_PARQUET_OPTIONS,
                )
            input_df = level_df.select("pieces", "parse").filter("parse IS NOT NULL")
            blocks = partial(
                _apply_round,
                partial(_deserialize_blocks, window),
                number,
                _partition_classes(level_df),
            )
        yield map_arrow_partitions(
            input_df, partial(_sketch_blocks, blocks), SKETCH_SCHEMA
        )


def _partition_classes(counts_df: DataFrame) -> np.ndarray:
    flat_indices, totals = (
        counts_df.select(posexplode("neighbours"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .toArrow()
        .columns
    )
    pair_counts = np.zeros((NUM_CLASSES, NUM_CLASSES), np.int64)
    pair_counts.put(flat_indices.to_numpy(), totals.to_numpy())
    return left_classes(pair_counts)


def _build_word_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for batch in split_batches(batches):
        words = Texts.of(batch["text"]).words()
        word_counts = np.diff(words.offsets)
        if word_counts.max() >= window:
            yield batch.append_column("words", pa.array(word_counts)).drop_columns(
                "text"
            ), ParseState.of(words.symbols(), window)


def _deserialize_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for batch in batches:
        for segments, serialized in zip(batch["pieces"], batch["parse"]):
            yield pa.RecordBatch.from_struct_array(
                segments.values
            ), ParseState.from_bytes(serialized.as_py(), window)


def _apply_round(
    blocks: Blocks, number: int, sides: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    return (
        (segments, state.after_round(number, sides))
        for segments, state in blocks(batches)
    )


def _count_word_pairs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pair_counts = (
        state.neighbours(0).ravel() for _, state in _build_word_blocks(window, batches)
    )
    yield [[sum(pair_counts, np.zeros(NUM_CLASSES**2, np.int64))]]


def _serialize_level(
    blocks: Blocks, next_round: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pair_counts = np.zeros((NUM_CLASSES, NUM_CLASSES), np.int64)
    for segments, state in blocks(batches):
        pair_counts += state.neighbours(next_round)
        yield [
            pa.ListArray.from_arrays([0, len(segments)], segments.to_struct_array()),
            [state.to_bytes()],
            [None],
        ]
    yield [[None], [None], [pair_counts.ravel()]]


def _sketch_blocks(
    blocks: Blocks, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for segments, state in blocks(batches):
        offsets = lengths_to_offsets(segments["words"].to_numpy())
        yield build_sketch_rows(
            segments, offsets, state.window, (state.anchors, changes(state.anchors))
        )
