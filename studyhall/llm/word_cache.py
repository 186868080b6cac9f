"""A bounded cache mapping words to token ids, with vectorized lookups."""

from array import array
from collections.abc import Callable

import numpy as np

from studyhall.llm.arrays import GOLDEN_RATIO_64, pair_hashes, ranges

# The cache is cleared when it hits either limit. At capacity it uses about 130 MB.
MAX_WORDS, MAX_IDS = 1 << 21, 1 << 23

_SLOT_BITS = 22
# A key packs a word's bytes into three integers, with its length in the last byte. Longer words always miss the cache.
_KEY_PARTS, _KEY_BYTES = 3, 23
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordCache:
    """A hash table with linear probing. Calls ``encode`` to get a word's token ids on a cache miss."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode
        self._keys = np.zeros((MAX_WORDS, _KEY_PARTS), np.uint64)
        self._clear()

    def look_up(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words ``data[start:end]`` and the token count per word."""
        if len(self._offsets) + len(starts) > MAX_WORDS or len(self._ids) > MAX_IDS:
            self._clear()
        entries, misses = self._enter(self._keys_of(data, starts, ends - starts))
        for start, end in zip(starts[misses].tolist(), ends[misses].tolist()):
            self._ids.fromlist(self._encode(data[start:end]))
            self._offsets.append(len(self._ids))
        offsets = np.frombuffer(self._offsets, np.int64)
        token_starts = offsets.take(entries)
        counts = offsets.take(entries + 1) - token_starts
        return (
            np.frombuffer(self._ids, np.uint32).take(ranges(token_starts, counts)),
            counts,
        )

    def _clear(self) -> None:
        self._slots, self._ids, self._offsets = (
            np.full(1 << _SLOT_BITS, -1, np.int32),
            array("I"),
            array("q", [0]),
        )

    def _keys_of(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        keys = np.zeros((len(starts), _KEY_PARTS), np.uint64)
        for part in range(_KEY_PARTS):
            word_idx = np.flatnonzero(lengths > 8 * part)
            masks = _BYTE_MASKS.take(lengths.take(word_idx) - 8 * part, mode="clip")
            keys[:, part][word_idx] = (
                uint64_view[starts.take(word_idx) + 8 * part] & masks
            )
        oversized_idx = np.flatnonzero(lengths > _KEY_BYTES)
        keys[oversized_idx, -1] = len(self._offsets) + np.arange(len(oversized_idx))
        keys[:, -1] |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << 56
        return keys

    def _enter(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert each key. Return the entry indices and the positions of new keys in insertion order."""
        hashes = pair_hashes(
            keys[:, 0], keys[:, 1] * np.uint64(GOLDEN_RATIO_64) ^ keys[:, 2], 0
        )
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        misses = []
        size = len(self._offsets) - 1
        while len(pending):
            probed_entries = self._slots.take(slots)
            free = np.flatnonzero(probed_entries < 0)
            # When several keys collide on a free slot, the last write wins.
            self._slots[slots[free]] = free
            inserted = free[self._slots[slots[free]] == free]
            self._slots[slots[inserted]] = np.arange(size, size + len(inserted))
            self._keys[size : size + len(inserted)] = keys[inserted]
            size += len(inserted)
            misses.append(pending[inserted])

            probed_entries[free] = self._slots[slots[free]]
            entries[pending] = probed_entries
            key_diffs = self._keys.take(probed_entries, axis=0) ^ keys
            collisions = np.flatnonzero(
                key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2] != 0
            )
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries, np.concatenate(misses)
