"""The distributed stage of repeated-window detection: co-locate all equal windows of a corpus in the same shard.

Each window gets an *anchor*, an ID that depends only on its content and is usually shared by adjacent windows.
Only anchors are shuffled for the full corpus. A window whose anchor occurs once can't be repeated. The rest are
extracted as segments and routed to the shard of the first text containing their anchor, where a matcher compares the
actual content. An anchor hash collision therefore adds a little work but never changes the result.

Shard size is independent of group size. Identical texts and segments are deduplicated by SHA-256. The windows of a
hot anchor, one shared by many distinct texts, are routed individually in a second pass. This trims the segments to
their shared content, so they can be deduplicated too.

A *segment* (or *piece*) is all or part of a text, located by ``doc_id``, ``row_key`` and its first window's ``offset``.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import find_item_indices
from studyhall.llm.runtime import (
    Columns,
    join_findings,
    broadcast_if_small,
    map_arrow_partitions,
    save,
    split_batches,
    text_key,
)
from studyhall.llm.texts import Texts, Words, text_bytes
from studyhall.operators.joins import lookup, union_by_name
from studyhall.sources.folders import scratch_folder

HOT_ANCHOR_COUNT = 32
SHARD_BYTES = 4 << 20

# Segments routed to a single very long text are spread across shards in chunks of this many windows.
_WINDOWS_PER_ROUTE = 8192
_BYTES_PER_RANGE = 48
_LOCATION_COLUMNS = ("doc_id", "row_key", "offset")
_LOCATION_SCHEMA = "doc_id long, row_key long, offset int"

SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, digest binary"
SKETCH_SCHEMA = f"{SEGMENT_SCHEMA}, windows int, anchors array<long>, starts array<int>"

# Per window: its unsigned 64-bit anchor ID, and whether a new occurrence of that anchor starts there.
type Anchors = tuple[np.ndarray, np.ndarray]
# Window ranges in a batch of segments: row index, start window and exclusive end window.
type WindowRanges = tuple[np.ndarray, np.ndarray, np.ndarray]
# Rows produced by ``build_sketch_rows``, readable until the context exits.
type Sketches = AbstractContextManager[DataFrame]


class Matcher(Protocol):
    """The local stage: defines windows and finds repeats among the segments of one shard."""

    window: int
    # If true, a window counts as repeated only when it also occurs under a smaller ``doc_id``.
    spares_first: bool

    def units(self, texts: Texts) -> Texts | Words:
        """Return the units that windows consist of."""

    def sketch(self, pieces: DataFrame) -> Sketches:
        """Compute the anchors of all windows in the segments."""

    def whole_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit ID for each window, derived from all of its symbols."""

    def match(
        self, shard: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, WindowRanges]]:
        """Find the repeated windows in a shard. Its segments include ``doc_id`` and ``text``, sorted by ``route``."""


def with_repeats(
    docs: DataFrame, matcher: Matcher, hot_threshold: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of ``(start, end)`` ranges of repeated windows. Return the DataFrame and the column's name."""
    eligible_df = (
        docs.filter(col("doc_id").isNotNull()) if matcher.spares_first else docs
    )
    segments_df = eligible_df.select(
        col("doc_id").cast("long"),
        text_key().alias("row_key"),
        lit(0).alias("offset"),
        text_bytes().alias("text"),
    )
    with scratch_folder(docs.sparkSession) as folder:
        repeats_df = _RepeatSearch(matcher, folder).marks(
            segments_df, hot_threshold, shard_bytes
        )
        ranges_df = repeats_df.groupBy("doc_id", "row_key").agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
        ranges_df = materialize(
            _merge_adjacent_ranges(ranges_df, lambda left, right: lit(True))
        )
    docs, column_name = join_findings(
        docs,
        broadcast_if_small(ranges_df, _BYTES_PER_RANGE * size("ranges")),
        text_key(),
    )
    return (
        docs.withColumn(column_name, coalesce(col(column_name)["ranges"], array())),
        column_name,
    )


def repeat_coverage_mask(
    repeats: pa.ListArray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the text units covered by at least one repeated window."""
    ranges = repeats.flatten()
    mask = np.zeros(offsets[-1], bool)
    base_offsets = np.repeat(offsets[:-1], pc.list_value_length(repeats).to_numpy())
    for start, end in zip(
        base_offsets + ranges.field("start").to_numpy(),
        base_offsets + ranges.field("end").to_numpy(),
    ):
        mask[start : end + window - 1] = True
    return mask


def sketch_in_one_pass(
    matcher: Matcher, name_windows: Callable[[np.ndarray], Anchors], pieces: DataFrame
) -> Sketches:
    """Build sketches for anchors that depend only on their own text, not on the rest of the corpus."""
    return nullcontext(
        map_arrow_partitions(
            pieces, partial(_sketch_batches, matcher, name_windows), SKETCH_SCHEMA
        )
    )


def build_sketch_rows(
    pieces: pa.RecordBatch, offsets: np.ndarray, window: int, anchors: Anchors
) -> Columns:
    """Build a row for each segment with at least one window, listing its anchors in order and their start windows.

    ``anchors`` covers the concatenated segments, and ``offsets`` gives the start of each segment.
    """
    (anchor_ids, is_start), window_counts = anchors, np.diff(offsets) - window + 1
    row_indices = np.flatnonzero(window_counts > 0)
    is_start[offsets[row_indices]] = True
    starts = np.flatnonzero(is_start)
    segment_indices = find_item_indices(offsets, starts)
    relative_starts = starts - offsets[segment_indices]
    in_bounds = relative_starts < window_counts[segment_indices]
    list_offsets = pa.array(
        np.append(
            np.searchsorted(segment_indices[in_bounds], row_indices), in_bounds.sum()
        ),
        pa.int32(),
    )
    return [
        *pieces.select([*_LOCATION_COLUMNS, "digest"]).take(row_indices).columns,
        window_counts[row_indices],
        pa.ListArray.from_arrays(
            list_offsets, anchor_ids[starts[in_bounds]].view(np.int64)
        ),
        pa.ListArray.from_arrays(list_offsets, relative_starts[in_bounds]),
    ]


class _RepeatSearch:
    """A single search for repeats. Intermediate results are stored as Parquet tables in a shared scratch folder."""

    def __init__(self, matcher: Matcher, folder: str):
        self._matcher, self._folder = matcher, folder
        self._marks: list[DataFrame] = []

    def marks(
        self, texts_df: DataFrame, hot_threshold: int, shard_bytes: int
    ) -> DataFrame:
        """Return ``doc_id``, ``row_key``, ``start`` and ``end`` for each range of repeated windows."""
        segments_df = self._routed(
            texts_df, self._matcher.sketch, col("count") > hot_threshold
        )
        candidates = [self._without_copies(segments_df.filter("NOT is_hot"))]
        if not segments_df.filter("is_hot").isEmpty():
            sketch_windows = partial(
                sketch_in_one_pass,
                self._matcher,
                partial(_whole_window_anchors, self._matcher),
            )
            trimmed_df = self._routed(
                segments_df.filter("is_hot").select(*_LOCATION_COLUMNS, "text"),
                sketch_windows,
                lit(False),
            )
            candidates.append(self._without_copies(trimmed_df))

        candidates = union_by_name(candidates)
        total_bytes = candidates.agg(F.sum("bytes")).first()[0] or 0
        num_shards = max(
            ceil(total_bytes / shard_bytes),
            min(
                texts_df.sparkSession.sparkContext.defaultParallelism, total_bytes >> 16
            ),
            1,
        )
        sharded_df = (
            candidates.select(*_LOCATION_COLUMNS, "route", "text")
            .repartition(num_shards, "route")
            .sortWithinPartitions("route")
        )
        schema = "doc_id long, row_key long, start int, end int"
        return union_by_name(
            [
                *self._marks,
                map_arrow_partitions(
                    sharded_df, partial(_match_shard, self._matcher), schema
                ),
            ]
        )

    def _routed(
        self, pieces: DataFrame, sketch: Callable[[DataFrame], Sketches], is_hot: Column
    ) -> DataFrame:
        """Extract the segments of ``pieces`` whose anchors occur more than once, with a ``route`` unless ``is_hot``."""
        with sketch(_with_digest(pieces)) as raw_sketches_df:
            sketches_df = self._numbered(raw_sketches_df)

        position = col("position")
        anchors_df = self._without_copies(sketches_df).select(
            "piece",
            "starts",
            "windows",
            posexplode("anchors").alias("position", "anchor"),
        )
        anchors_df = anchors_df.select(
            "anchor",
            "piece",
            get("starts", position).alias("start"),
            coalesce(get("starts", position + 1), "windows").alias("end"),
        )
        routes_df = anchors_df.groupBy("anchor").agg(
            count("*").alias("count"),
            xxhash64(F.min("piece"), floor(F.min("start") / _WINDOWS_PER_ROUTE)).alias(
                "route"
            ),
            (
                F.min("piece") < F.max("piece")
                if self._matcher.spares_first
                else count("*") > 1
            ).alias("is_shared"),
        )
        routes_df = routes_df.filter("is_shared").select(
            "anchor", "route", is_hot.alias("is_hot")
        )
        ranges_df = (
            lookup(anchors_df, routes_df, ["anchor"], "inner")
            .groupBy("piece")
            .agg(
                collect_list(struct("start", "end", "route", "is_hot")).alias("ranges")
            )
        )
        ranges_df = _merge_adjacent_ranges(
            ranges_df,
            lambda a, b: (a["route"] == b["route"]) & ~a["is_hot"] & ~b["is_hot"],
        )
        ranges_df = save(
            ranges_df.join(
                sketches_df.select("piece", *_LOCATION_COLUMNS), "piece"
            ).drop("piece"),
            self._folder,
        )

        ranges_df = broadcast_if_small(ranges_df, _BYTES_PER_RANGE * size("ranges"))
        join_condition = [
            pieces[column].eqNullSafe(ranges_df[column]) for column in _LOCATION_COLUMNS
        ]
        matched_df = pieces.join(ranges_df, join_condition).select(
            pieces["*"], "ranges"
        )
        schema = (
            f"{_LOCATION_SCHEMA}, windows int, route long, is_hot boolean, text binary"
        )
        segments_df = map_arrow_partitions(
            matched_df, partial(_extract_segments, self._matcher), schema
        )
        return self._numbered(
            _with_digest(segments_df).withColumn("bytes", length("text"))
        )

    def _numbered(self, pieces: DataFrame) -> DataFrame:
        return save(
            pieces.withColumn("piece", monotonically_increasing_id()), self._folder
        )

    def _without_copies(self, pieces: DataFrame) -> DataFrame:
        """Deduplicate segments by digest: record the fully repeated ones and return those that still need comparing."""
        groups_df = pieces.groupBy("digest").agg(
            count("*").alias("count"),
            F.min(struct(*_LOCATION_COLUMNS, "piece")).alias("first"),
        )
        duplicates_df = lookup(
            pieces, groups_df.filter("count > 1"), ["digest"], "inner"
        )
        is_repeated = lit(True)
        is_redundant = col("piece") != col("first.piece")
        if self._matcher.spares_first:
            # A duplicate elsewhere in the first document isn't a repeat yet, but may still turn out to be one.
            is_repeated = col("doc_id") > col("first.doc_id")
            is_redundant &= is_repeated | (
                struct(*_LOCATION_COLUMNS) == col("first").dropFields("piece")
            )
        flag_columns = (
            is_repeated.alias("is_repeated"),
            is_redundant.alias("is_spare"),
        )
        duplicates_df = save(
            duplicates_df.select("piece", "windows", *_LOCATION_COLUMNS, *flag_columns),
            self._folder,
        )

        full_range = (
            col("offset").alias("start"),
            (col("offset") + col("windows")).alias("end"),
        )
        self._marks.append(
            duplicates_df.filter("is_repeated").select("doc_id", "row_key", *full_range)
        )
        return pieces.join(
            broadcast_if_small(duplicates_df.filter("is_spare").select("piece")),
            "piece",
            "left_anti",
        )


def _with_digest(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("digest", unhex(sha2("text", 256)))


def _merge_adjacent_ranges(
    df: DataFrame, can_merge: Callable[[Column, Column], Column]
) -> DataFrame:
    """Sort each row's ``ranges`` and merge contiguous ranges that satisfy ``can_merge``."""
    ranges = col("ranges")

    def is_boundary(left: Column, right: Column) -> Column:
        return ~coalesce(
            (left["end"] == right["start"]) & can_merge(left, right), lit(False)
        )

    first_ranges = F.filter(
        ranges, lambda current, index: is_boundary(get(ranges, index - 1), current)
    )
    last_ranges = F.filter(
        ranges, lambda current, index: is_boundary(current, get(ranges, index + 1))
    )
    merged = zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )
    return df.withColumn("ranges", sort_array(ranges)).withColumn("ranges", merged)


def _whole_window_anchors(matcher: Matcher, symbols: np.ndarray) -> Anchors:
    window_ids = matcher.whole_windows(symbols)
    return window_ids, np.ones(len(window_ids), bool)


def _sketch_batches(
    matcher: Matcher, name_windows: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        units = matcher.units(Texts.of(batch["text"]))
        if np.diff(units.offsets).max() >= matcher.window:
            yield build_sketch_rows(
                batch, units.offsets, matcher.window, name_windows(units.symbols())
            )


def _extract_segments(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extract one segment for each window range in ``ranges``."""
    for batch in split_batches(batches):
        units = matcher.units(Texts.of(batch["text"]))
        ranges = batch["ranges"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["ranges"]).to_numpy()
        )
        starts = ranges.field("start").to_numpy()
        ends = ranges.field("end").to_numpy()
        base_offsets = units.offsets[row_indices]
        doc_id, row_key, offset = (
            batch.select(_LOCATION_COLUMNS).take(row_indices).columns
        )
        excerpts = units.excerpts(
            base_offsets + starts, base_offsets + ends + matcher.window - 1
        )
        yield [
            doc_id,
            row_key,
            offset.to_numpy() + starts,
            ends - starts,
            *ranges.flatten()[2:],
            excerpts,
        ]


def _match_shard(
    matcher: Matcher, shard: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, (row_indices, starts, ends) in matcher.match(shard):
        doc_id, row_key, offset = (
            batch.select(_LOCATION_COLUMNS).take(row_indices).columns
        )
        yield [doc_id, row_key, offset.to_numpy() + starts, offset.to_numpy() + ends]
