"""Per-line statistics for a batch of texts: exact word, symbol and repetition counts, plus shape features.

Features are vocabulary-independent, so a model generalises to unseen languages and topics.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from studyhall.llm.texts import Texts, window_starts

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3

# Byte classes. A non-ASCII character's lead byte counts as a lowercase letter; continuation bytes are not counted.
_OTHER, _NO_CHARACTER, _LOWER, _UPPER, _DIGIT, _SYMBOL, _PAUSE, _OUTCRY = range(8)
_CHAR_CLASS_BYTES = {
    _NO_CHARACTER: b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)),
    _LOWER: ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    _UPPER: ascii_uppercase.encode(),
    _DIGIT: digits.encode(),
    _SYMBOL: SYMBOLS.encode(),
    _PAUSE: b".,;:",
    _OUTCRY: b"!?",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_BYTES.items()
            if code in members
        ),
        _OTHER,
    )
    for code in range(256)
)

# Each line has one active feature per group, and each group has up to eight features.
GROUPS, _GROUP_SIZE = 12, 8
FEATURE_COUNT = GROUPS * _GROUP_SIZE

_WORD_COUNT_BINS = (2, 3, 5, 9, 17, 33, 65)
_LENGTH_BINS = (3, 4, 5, 6, 7, 9, 14)
_RATIO_BINS = (0.001, 0.05, 0.15, 0.3, 0.5, 0.75, 0.999)


class Lines:
    """The non-blank lines of a batch of texts, split on line feeds. The lines of text n start at ``offsets[n]``.

    Holds per-line counts of ``words``, ``characters`` in words, ``symbols`` and ``repeated_words`` (words in a trigram
    that occurs more than once in the text). ``is_copy`` flags duplicates of an earlier line in the same text.
    """

    def __init__(self, texts: Texts):
        newlines = np.flatnonzero(texts.data == ord("\n"))
        words = texts.words()
        starts, ends = np.sort(np.append(texts.offsets[:-1], newlines + 1)), np.sort(
            np.append(newlines, texts.offsets[1:])
        )
        first_words = np.searchsorted(words.starts, starts)
        word_counts = np.diff(first_words, append=len(words.starts))

        # Only these two attributes include blank lines.
        self.has_word = word_counts > 0
        self.offsets_with_blanks = np.arange(len(texts.offsets)) + np.searchsorted(
            newlines, texts.offsets
        )

        starts, ends, first_words = (
            starts[self.has_word],
            ends[self.has_word],
            first_words[self.has_word],
        )
        self.offsets, self.words = (
            np.searchsorted(starts, texts.offsets),
            word_counts[self.has_word],
        )
        self.is_copy = np.ones(len(starts), bool)
        self.is_copy[
            np.unique(
                _factorize_per_text(texts.pieces(starts, ends), self.offsets),
                return_index=True,
            )[1]
        ] = False
        self.repeated_words = np.add.reduceat(
            _repeated_word_mask(words.to_arrow(), words.offsets),
            first_words,
            dtype=np.int64,
        )

        char_classes = np.frombuffer(
            texts.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        counted_classes = (
            char_class
            for char_class in range(_GROUP_SIZE)
            if char_class != _NO_CHARACTER
        )
        self._counts = {
            char_class: np.add.reduceat(
                char_classes == char_class, starts, dtype=np.int32
            )
            for char_class in counted_classes
        }
        self.characters, self.symbols = (
            sum(self._counts.values()),
            self._counts[_SYMBOL],
        )
        self._edges = (
            char_classes[words.starts[first_words]],
            char_classes[words.ends[first_words + self.words - 1] - 1],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.offsets])

    def features(self) -> np.ndarray:
        """Return the indices of each line's ``GROUPS`` active features."""
        counts = self._counts
        char_ratios = (
            counts[char_class] / self.characters.clip(1)
            for char_class in (_UPPER, _DIGIT, _OTHER)
        )
        word_ratios = (
            n / self.words
            for n in (
                counts[_SYMBOL],
                counts[_PAUSE],
                counts[_OUTCRY],
                self.repeated_words,
            )
        )
        feature_values = [
            np.digitize(self.words, _WORD_COUNT_BINS),
            np.digitize(self.characters / self.words, _LENGTH_BINS),
            *(
                np.digitize(ratio, _RATIO_BINS)
                for ratio in (*char_ratios, *word_ratios)
            ),
            *self._edges,
            self.is_copy,
        ]
        return (
            np.stack(feature_values, axis=1) + _GROUP_SIZE * np.arange(GROUPS)
        ).astype(np.uint8)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes below ``len(values)``, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left << 32 | right))


def _factorize_per_text(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return _factorize_pairs(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), _factorize(values)
    )


def _repeated_word_mask(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    word_ids = _factorize_per_text(words, offsets)
    starts = window_starts(offsets, REPEAT_WORDS)[0]
    ngram_ids = word_ids[starts]
    for length in range(1, REPEAT_WORDS + 1):
        # An n-gram can repeat only if its prefix does, so few candidates remain after the first two words.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length < REPEAT_WORDS:
            ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + length])
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return mask
