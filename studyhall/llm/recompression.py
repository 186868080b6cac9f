"""Recompression (Jeż, 2015): parse texts so that equal passages get equal symbols regardless of surrounding text.

Each round assigns a new ID to every pair of a *left* symbol followed by a *right* symbol, then to every run of one
symbol. An ID is a hash of the symbols it replaces, so tasks agree on it without a shared dictionary. IDs are hashed
into a few classes, each labeled left or right from the corpus-wide pair counts that ``recompression_rounds`` collects.

Every symbol tracks its *context*, the range of words that determined how it was formed. The symbol occurs wherever
those words do. A window's interior symbols are those whose context lies inside it; they match across equal windows.

Window IDs are also derived from symbols. Each round trims the boundary symbols that could merge with neighbours outside
the window, until it is empty. The trimmed symbols fully determine the window and are identical for equal windows.
"""

import io
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa

from studyhall.llm.arrays import changes, pair_hashes, mix64, sliding_min

NUM_CLASSES = 64

_RUN_SALT = 1
_PAIR_SALT = 2
_BORDER_SALT = 3
_WINDOW_SALT = 4
# An ID's high bits hold the symbol length, so longer symbols sort higher. Its low bits come from the first and last word.
_LENGTH_BITS = 6
_FIRST_WORD = np.uint64(0xFC0)
_LAST_WORD = np.uint64(0x03F)

# Assigns IDs to ordered pairs of unsigned integers. The salt gives different kinds of pairs different IDs.
type Naming = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class ExactIdAssigner:
    """Assigns collision-free IDs by dictionary encoding. Each call allocates new IDs, counting up from ``next_id``."""

    def __init__(self, next_id: int):
        self._unused = max(next_id, 1)

    def __call__(self, left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
        encoded = pa.array(left << 32 | right).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.uint64) + self._unused
        self._unused += len(encoded.dictionary)
        if self._unused >> 32:
            raise OverflowError("exact names have 32 bits; name fewer words at once")
        return ids


@dataclass(frozen=True)
class Symbols:
    """Symbols in text order, each with its ID, word range and context range. End offsets are exclusive."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in vars(self).values()))


@dataclass(frozen=True)
class ParseState:
    """The state of a text between rounds: its symbols and the anchor of each window of ``window`` words.

    An anchor is the maximum ID of any interior symbol of the window so far. A window with only short interior symbols,
    such as one inside a long run, keeps its minimum word ID.
    """

    symbols: Symbols
    anchors: np.ndarray
    window: int

    @classmethod
    def of(cls, words: np.ndarray, window: int) -> Self:
        """Build the initial state, with runs compressed, from word hashes spanning at least one window."""
        ids = compute_word_ids(words)
        starts = np.arange(-1, len(words) + 1, dtype=np.int32)
        # A symbol at either end of the text depends on a word beyond it, so its context extends outside the text.
        symbols = Symbols(np.pad(ids, 1), starts, starts + 1, starts, starts + 1)
        return cls(symbols, sliding_min(ids, window), window)._with(
            *_compress_runs(symbols)
        )

    def neighbours(self, round_number: int) -> np.ndarray:
        """Count adjacent symbols for each ordered pair of classes, using the given round's class assignment."""
        classes = _assign_classes(self.symbols.names, round_number)
        return np.bincount(
            classes[:-1] * NUM_CLASSES + classes[1:], minlength=NUM_CLASSES**2
        ).reshape(NUM_CLASSES, NUM_CLASSES)

    def after_round(self, round_number: int, is_left: np.ndarray) -> Self:
        """Return the state after compressing pairs, using the given left/right class split, and then runs."""
        compressed, new_pairs = _compress_pairs(
            self.symbols,
            is_left.take(_assign_classes(self.symbols.names, round_number)),
        )
        return self._with(*_compress_runs(compressed), new_pairs)

    def to_bytes(self) -> bytes:
        """Serialize the state. Context margins are capped at one window, since such a symbol can never be interior."""
        symbols = self.symbols
        anchor_starts = np.flatnonzero(changes(self.anchors))
        buffer = io.BytesIO()
        margins = np.minimum(
            [
                symbols.starts - symbols.context_starts,
                symbols.context_ends - symbols.ends,
            ],
            self.window,
        )
        lengths = np.concatenate(
            [
                symbols.ends - symbols.starts,
                np.diff(anchor_starts, append=len(self.anchors)),
            ]
        )
        np.save(
            buffer, np.concatenate([symbols.names, self.anchors.take(anchor_starts)])
        )
        for counts in (lengths, margins):
            np.save(buffer, counts.astype(np.min_scalar_type(counts.max())))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, window: int) -> Self:
        buffer = io.BytesIO(data)
        ids, lengths, (left_margins, right_margins) = (
            np.load(buffer),
            np.load(buffer).astype(np.int32),
            np.load(buffer),
        )
        num_symbols = len(left_margins)
        ends = lengths[:num_symbols].cumsum(dtype=np.int32) - 1
        starts = ends - lengths[:num_symbols]
        symbols = Symbols(
            ids[:num_symbols], starts, ends, starts - left_margins, ends + right_margins
        )
        return cls(symbols, np.repeat(ids[num_symbols:], lengths[num_symbols:]), window)

    def _with(self, symbols: Symbols, *new_symbols: Symbols) -> Self:
        candidates = Symbols(
            *map(np.concatenate, zip(*(vars(group).values() for group in new_symbols)))
        )
        starts = np.maximum(candidates.context_ends - self.window, 0)
        ends = np.minimum(candidates.context_starts + 1, len(self.anchors))
        eligible = np.flatnonzero(
            (starts < ends) & (candidates.ends - candidates.starts >= self.window // 12)
        )
        max_ids = _max_over_covering_ranges(
            *(array.take(eligible) for array in (candidates.names, starts, ends)),
            len(self.anchors),
        )
        return ParseState(symbols, np.maximum(self.anchors, max_ids), self.window)


def compute_word_ids(words: np.ndarray) -> np.ndarray:
    """Convert word hashes to IDs that sort below all run and pair IDs."""
    return words >> _LENGTH_BITS


def num_rounds(window: int) -> int:
    """Return the number of rounds needed for symbols to average a ninth of a window.

    Each round makes symbols a third longer. At the target length, anchors span about a quarter of a window.
    """
    return max(1, ceil(log(window / 9, 4 / 3)))


def left_classes(pair_counts: np.ndarray) -> np.ndarray:
    """Choose the left classes by greedy max-cut, so at least a quarter of adjacent cross-class pairs are merged."""
    symmetric_counts = pair_counts + pair_counts.T
    sides = np.zeros(NUM_CLASSES, np.int64)
    for class_id in range(NUM_CLASSES):
        sides[class_id] = -1 if symmetric_counts[class_id] @ sides > 0 else 1
    is_left = sides > 0
    return (
        is_left
        if is_left @ pair_counts @ ~is_left >= ~is_left @ pair_counts @ is_left
        else ~is_left
    )


def compute_window_ids(
    words: np.ndarray, window: int, name: Naming = pair_hashes
) -> np.ndarray:
    """Return an ID for each window. With ``ExactIdAssigner``, IDs are equal if and only if the words are equal.

    A window's *core* is what remains after trimming. Adjacent windows soon share a core, which is then processed once.
    """
    symbols = words
    firsts = np.arange(len(words) - window + 1)
    layers = []
    lasts = firsts + window - 1
    while len(firsts):
        trim = _trim_unpaired_symbols if len(layers) % 2 else _trim_boundary_runs
        symbols, is_start, boundary_ids, firsts, lasts = trim(
            symbols, firsts, lasts, len(layers), name
        )
        has_core = firsts <= lasts
        merged_indices = is_start.cumsum() - 1
        firsts = merged_indices.take(firsts[has_core])
        lasts = merged_indices.take(lasts[has_core])
        is_new = changes(firsts) | changes(lasts)
        layers.append((boundary_ids, has_core, is_new))
        firsts, lasts = firsts[is_new], lasts[is_new]
    ids = np.empty(0, np.uint64)
    for boundary_ids, has_core, is_new in reversed(layers):
        core_ids = np.zeros(len(boundary_ids), np.uint64)
        core_ids[has_core] = ids.take(is_new.cumsum() - 1)
        ids = name(boundary_ids, core_ids, _WINDOW_SALT)
    return ids


def _trim_boundary_runs(
    symbols: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    round_number: int,
    name: Naming,
) -> tuple[np.ndarray, ...]:
    """Compress runs and trim the leading and trailing run from each core.

    Returns the compressed symbols, their start mask and, per core, an ID for the trimmed runs and the new bounds.
    """

    def compute_run_ids(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ids = symbols.take(starts)
        to_encode = np.flatnonzero(lengths != 1)
        ids[to_encode] = name(
            ids[to_encode], lengths[to_encode].astype(np.uint64), _RUN_SALT
        )
        return ids

    is_start = changes(symbols)
    (heads, tails), run_indices = _group_bounds(is_start), is_start.cumsum() - 1
    inner_firsts = np.minimum(tails.take(run_indices.take(firsts)), lasts) + 1
    inner_lasts = np.maximum(heads.take(run_indices.take(lasts)), inner_firsts) - 1
    boundary_ids = name(
        compute_run_ids(firsts, inner_firsts - firsts),
        compute_run_ids(lasts, lasts - inner_lasts),
        _BORDER_SALT,
    )
    return (
        compute_run_ids(heads, tails - heads + 1),
        is_start,
        boundary_ids,
        inner_firsts,
        inner_lasts,
    )


def _trim_unpaired_symbols(
    symbols: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    round_number: int,
    name: Naming,
) -> tuple[np.ndarray, ...]:
    """Like ``_trim_boundary_runs``, but compress pairs and trim a core's leading right and trailing left symbol."""
    is_left = _assign_classes(symbols, round_number) < NUM_CLASSES // 2
    heads, tails = _group_bounds(is_start := _symbol_start_mask(is_left))
    ids = symbols.take(heads)
    pairs = np.flatnonzero(tails > heads)
    ids[pairs] = name(ids.take(pairs), symbols.take(tails.take(pairs)), _PAIR_SALT)
    boundary_ids = name(symbols.take(firsts), symbols.take(lasts), _BORDER_SALT)
    return (
        ids,
        is_start,
        boundary_ids,
        firsts + ~is_left.take(firsts),
        lasts - is_left.take(lasts),
    )


def _assign_classes(ids: np.ndarray, round_number: int) -> np.ndarray:
    return (mix64(ids + np.uint64(round_number)) & NUM_CLASSES - 1).view(np.int64)


def _symbol_start_mask(is_left: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols that start a pair or remain unpaired."""
    return np.append(True, ~is_left[:-1] | is_left[1:])


def _make_symbol_ids(
    hashes: np.ndarray, lengths: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> np.ndarray:
    """Pack each new symbol's word count, hash and bits of its first and last component IDs into an ID."""
    length_prefix = (
        np.minimum(lengths, (1 << _LENGTH_BITS) - 1).astype(np.uint64)
        << 64 - _LENGTH_BITS
    )
    return (
        length_prefix
        | hashes >> _LENGTH_BITS & ~(_FIRST_WORD | _LAST_WORD)
        | first_ids & _FIRST_WORD
        | last_ids & _LAST_WORD
    )


def _compress_runs(symbols: Symbols) -> tuple[Symbols, Symbols]:
    """Replace each run with one symbol. Return the compressed sequence and the newly created symbols."""
    heads, tails = _group_bounds(changes(symbols.names))
    ids = symbols.names.take(heads)
    starts = symbols.starts.take(heads)
    ends = symbols.ends.take(tails)
    runs = np.flatnonzero(tails > heads)
    hashes = pair_hashes(
        ids[runs], (tails[runs] - heads[runs]).astype(np.uint64), _RUN_SALT
    )
    ids[runs] = _make_symbol_ids(
        hashes, ends[runs] - starts[runs], ids[runs], ids[runs]
    )
    # A neighbour's nearest word usually proves it is a different symbol; only otherwise is its full context needed.
    differs_from_prev = changes(ids & _LAST_WORD)
    differs_from_next = np.roll(changes(ids & _FIRST_WORD), -1)
    context_starts = np.minimum(
        symbols.context_starts.take(heads - ~differs_from_prev, mode="clip"), starts - 1
    )
    context_ends = np.maximum(
        symbols.context_ends.take(tails + ~differs_from_next, mode="clip"), ends + 1
    )
    compressed = Symbols(ids, starts, ends, context_starts, context_ends)
    return compressed, compressed.take(runs)


def _compress_pairs(symbols: Symbols, is_left: np.ndarray) -> tuple[Symbols, Symbols]:
    """Replace each left-right pair with one symbol. Return the compressed sequence and the newly created symbols."""
    heads, tails = _group_bounds(_symbol_start_mask(is_left))
    ids = symbols.names.take(heads)
    starts = symbols.starts.take(heads)
    ends = symbols.ends.take(tails)
    pairs = np.flatnonzero(tails > heads)
    left = ids.take(pairs)
    right = symbols.names.take(tails.take(pairs))
    ids[pairs] = _make_symbol_ids(
        pair_hashes(left, right, _PAIR_SALT), (ends - starts).take(pairs), left, right
    )
    # Whether a right symbol stays unpaired depends on its left neighbour, and vice versa.
    context_starts = symbols.context_starts.take(
        heads - ~is_left.take(heads), mode="clip"
    )
    context_ends = symbols.context_ends.take(tails + is_left.take(tails), mode="clip")
    compressed = Symbols(ids, starts, ends, context_starts, context_ends)
    return compressed, compressed.take(pairs)


def _group_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each contiguous group."""
    heads = np.flatnonzero(is_start)
    return heads, np.append(heads[1:], len(is_start)) - 1


def _max_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Uses a reverse sparse table: each range is written as two power-of-two blocks, which propagate to their halves.
    """
    maxima = np.zeros(size, values.dtype)
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    for level in reversed(range(levels.max(initial=-1) + 1)):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts.take(indices), values.take(indices))
        np.maximum.at(maxima, ends.take(indices) - width, values.take(indices))
    return maxima
