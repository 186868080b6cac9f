"""Bit-packed windows of the symbols next to a position, cached in queue tuples to reduce random reads of the text."""

from math import ceil

import numpy as np

from studyhall.llm.disk_arrays import Array, DiskArray

_MIN_SYMBOLS = 6


class Excerpts:
    """Packs excerpts into rows of ``width`` integers, with symbols offset by 1 and the nearest in the lowest bits.

    Excerpts are empty for in-memory text, where direct reads are faster than caching.
    """

    def __init__(self, text: Array, alphabet_size: int):
        self.text = text
        self.alphabet = alphabet_size
        self._bits = alphabet_size.bit_length()
        self._per_word = 63 // self._bits
        self.width = (
            ceil(_MIN_SYMBOLS / self._per_word) if isinstance(text, DiskArray) else 0
        )
        self._length = self.width * self._per_word

    def before(self, positions: np.ndarray) -> np.ndarray:
        return self._read(positions - 1, direction=-1)

    def onward(self, positions: np.ndarray) -> np.ndarray:
        """Return one row per position: the position, followed by the excerpt starting there."""
        return np.column_stack([positions, self._read(positions, direction=1)])

    def nearest(self, excerpts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the symbol to the left of each position, given the preceding excerpts."""
        if not self.width:
            return self.text.take(positions - 1).astype(np.int64)
        return (excerpts[:, 0] & (1 << self._bits) - 1) - 1

    def move_left(self, excerpts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Shift the excerpts preceding ``positions + 1`` in place to precede ``positions``, refilling empty ones."""
        if not self.width:
            return excerpts
        excerpts[:, 0] >>= self._bits
        exhausted = np.flatnonzero(excerpts[:, 0] == 0)
        if len(exhausted):
            excerpts[exhausted, :-1], excerpts[exhausted, -1] = (
                excerpts[exhausted, 1:],
                0,
            )
            exhausted = exhausted[excerpts[exhausted, 0] == 0]
        if len(exhausted):
            excerpts[exhausted] = self.before(positions[exhausted])
        return excerpts

    def shared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute ``common_prefix_lengths`` for ``onward`` rows, reading the text only where whole excerpts match."""
        lengths = np.full(len(left), self._length)
        for word in reversed(range(self.width)):
            diff_bits = left[:, word + 1] ^ right[:, word + 1]
            first_mismatch = (
                np.bitwise_count((diff_bits & -diff_bits) - 1) // self._bits
                + word * self._per_word
            )
            np.copyto(lengths, first_mismatch, where=diff_bits != 0)
        unresolved = np.flatnonzero(
            (lengths == self._length) & (limits is None or limits > self._length)
        )
        limits = None if limits is None else limits[unresolved]
        lengths[unresolved] = common_prefix_lengths(
            self.text, left[unresolved, 0], right[unresolved, 0], limits
        )
        return lengths

    def _read(self, positions: np.ndarray, direction: int) -> np.ndarray:
        symbols = self.text.take(
            positions + direction * np.arange(self._length)[:, None], mode="wrap"
        )
        fields = symbols.astype(np.int64).reshape(
            self.width, self._per_word, len(positions)
        )
        fields += 1
        fields <<= self._bits * np.arange(self._per_word)[:, None]
        return fields.sum(axis=1).T


def common_prefix_lengths(
    text: Array,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
    direction: int = 1,
) -> np.ndarray:
    """Return the common prefix length for each pair of distinct positions. Counting may stop early at ``limits``."""
    lengths, active, compared = np.zeros(len(left), np.int64), np.arange(len(left)), 0
    while len(active):
        # Compare more symbols per iteration as fewer pairs remain.
        offsets = (
            compared
            + np.arange(max(1, min(compared + 8, 4096 // len(active))))[:, None]
        )
        lhs, rhs = (
            text.take(side[active] + direction * offsets, mode="wrap")
            for side in (left, right)
        )
        compared += len(offsets)
        lengths[active] = matched = np.where(lhs != rhs, offsets, compared).min(axis=0)
        active = active[matched == compared]
        if limits is not None:
            active = active[limits[active] > compared]
    return lengths
