"""Vectorized Simple-8b codec (Anh and Moffat, 2010) for batches of unsigned 32-bit id sequences.

The top four bits of each 64-bit word are a selector for the number of ids packed into the other 60, with the first id
in the lowest bits. Words are always full. Sequences are encoded in word-aligned blocks of ``BLOCK_IDS``, so blocks can
be packed in parallel and unpacked independently. Ids of ``ESCAPE`` or greater would reduce packing density, so they
are replaced with ``ESCAPE`` and stored in a separate escape list.
"""

from dataclasses import dataclass

import numpy as np

from studyhall.llm.arrays import lengths_to_offsets, ranges

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 480
ESCAPE = (1 << 15) - 1

_SELECTOR_SHIFT = 60
# Maps each value up to ESCAPE to the number of values of that bit width that fit in a word.
_CAPACITY = COUNTS[
    np.searchsorted(1 << WIDTHS, np.arange(ESCAPE + 1), side="right")
].astype(np.uint8)


@dataclass(frozen=True)
class Packed:
    """Encoded blocks of ids. Each offset array holds the start of every block, followed by the end of the last."""

    words: np.ndarray
    escapes: np.ndarray
    id_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def blocks(self, start: int, end: int) -> "Packed":
        """Return the blocks in ``[start, end)``, with offsets rebased to zero."""
        ids, words, escapes = (
            o[start : end + 1]
            for o in (self.id_offsets, self.word_offsets, self.escape_offsets)
        )
        offsets = (ids - ids[0], words - words[0], escapes - escapes[0])
        return Packed(
            self.words[words[0] : words[-1]],
            self.escapes[escapes[0] : escapes[-1]],
            *offsets
        )


def block_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the block offsets (in ids) and sequence offsets (in blocks) for concatenated sequences."""
    offsets = lengths_to_offsets(lengths)
    block_counts = -(-lengths // BLOCK_IDS)
    starts = np.repeat(offsets[:-1], block_counts) + BLOCK_IDS * ranges(
        np.zeros_like(block_counts), block_counts
    )
    return np.append(starts, offsets[-1]), lengths_to_offsets(block_counts)


def pack(ids: np.ndarray, id_offsets: np.ndarray) -> Packed:
    """Encode the given blocks, greedily packing as many ids as fit into each word."""
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    values = np.minimum(ids, ESCAPE).astype(np.uint16)
    selectors = _densest_selectors(values)

    is_word_start = np.zeros(len(ids), bool)
    cursors = id_offsets[:-1]
    ends = id_offsets[1:]
    while len(cursors):
        word_selectors = np.maximum(
            selectors[cursors], np.searchsorted(-COUNTS, cursors - ends)
        )
        is_word_start[cursors], selectors[cursors] = True, word_selectors
        cursors = cursors + COUNTS[word_selectors]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector, indices in _group_by_selector(selectors):
        group_starts = starts[indices]
        encoded = np.full(len(indices), selector << _SELECTOR_SHIFT, np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            encoded |= values[slot:].take(group_starts).astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[indices] = encoded
    offsets = (
        id_offsets,
        starts.searchsorted(id_offsets),
        escape_indices.searchsorted(id_offsets),
    )
    return Packed(words, ids[escape_indices].astype("<u4"), *offsets)


def unpack(packed: Packed) -> np.ndarray:
    """Decode all blocks into ids. Raises ``ValueError`` if the words or escapes don't match the block offsets."""
    selectors = (packed.words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS.take(selectors))
    if packed.word_offsets[-1] != len(selectors) or not np.array_equal(
        starts[packed.word_offsets], packed.id_offsets
    ):
        raise ValueError("a block's words don't hold as many ids as its offsets say")
    ids = np.zeros(starts[-1], "<u4")
    for selector, indices in _group_by_selector(selectors):
        group_starts = starts[indices]
        words = packed.words[indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector] if width else 0):
            ids[slot:][group_starts] = words >> slot * width & (1 << width) - 1
    escape_indices = np.flatnonzero(ids == ESCAPE)
    if not np.array_equal(
        escape_indices.searchsorted(packed.id_offsets), packed.escape_offsets
    ):
        raise ValueError("a block doesn't hold as many escapes as its offsets say")
    ids[escape_indices] = packed.escapes
    return ids


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    capacity, prev_count = _CAPACITY.take(values), 1
    for count in COUNTS[-2::-1].tolist():
        capacity = np.minimum(
            capacity[: prev_count - count], capacity[count - prev_count :]
        )
        prev_count = count
        fits = capacity >= count
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (value, np.flatnonzero(selectors == value))
        for value in np.flatnonzero(np.bincount(selectors)).tolist()
    ]
