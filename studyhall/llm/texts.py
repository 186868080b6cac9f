"""Text batches stored as flat byte or word arrays for vectorized processing, with no per-byte or per-word loops."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower

from studyhall.llm.arrays import lengths_to_offsets, ranges, mix64, span_hashes

# Words are separated by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_IS_LETTER_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def lowercase_text_bytes() -> Column:
    """Return the lowercased ``text`` column as UTF-8 bytes, treating null as empty."""
    return lower(text_or_empty()).cast("binary")


@dataclass(frozen=True)
class Texts:
    """Texts concatenated in a single buffer: text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def symbols(self) -> np.ndarray:
        return self.data

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, using the same hash function as ``Words.symbols``."""
        return mix64(span_hashes(self.data, self.offsets[:-1], self.offsets[1:]))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges that are sorted and non-overlapping. Much faster than ``excerpts``."""
        boundaries = np.append(np.column_stack([starts, ends]), len(self.data))
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes in each ``[start, end)`` range."""
        buffer = memoryview(self.data)
        return pa.array(
            [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def cut_out(self, is_removed: np.ndarray) -> tuple[pa.ListArray, "Texts"]:
        """Remove the masked bytes. Returns each text's maximal removed ``start``/``end`` ranges and remaining bytes."""
        runs = self._runs(is_removed)
        text_starts = np.repeat(self.offsets[:-1], np.diff(runs.offsets))
        spans = pa.StructArray.from_arrays(
            [runs.starts - text_starts, runs.ends - text_starts], ["start", "end"]
        )
        kept = Texts(
            self.data[~is_removed],
            self.offsets - lengths_to_offsets(runs.ends - runs.starts)[runs.offsets],
        )
        return pa.ListArray.from_arrays(runs.offsets, spans), kept

    def words(self) -> "Words":
        """Split the texts on ASCII whitespace."""
        return self._runs(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )

    def bare_words(self) -> "Words":
        """Tokenize into alphanumeric runs. Non-ASCII characters outside common punctuation blocks count as letters."""
        data = self.data
        is_token_byte = _IS_LETTER_BYTE.take(data)
        # In UTF-8, U+0080 to U+00BF begin with C2, U+2000 to U+203F with E2 80 and U+3000 to U+303F with E3 80.
        two_byte_starts = np.flatnonzero(data[:-1] == 0xC2)
        three_byte_starts = np.flatnonzero(
            (data[:-2] | 1 == 0xE3) & (data[1:-1] == 0x80)
        )
        is_token_byte[two_byte_starts[:, None] + np.arange(2)] = False
        is_token_byte[three_byte_starts[:, None] + np.arange(3)] = False
        return self._runs(is_token_byte)

    def terms(self) -> "Words":
        """Lowercase A-Z and tokenize into runs of ASCII alphanumeric or non-ASCII characters."""
        lowercased = self.data.tobytes().lower()
        is_token_byte = np.frombuffer(
            lowercased.translate(_IS_LETTER_BYTE.tobytes()), bool
        )
        return Texts(np.frombuffer(lowercased, np.uint8), self.offsets)._runs(
            is_token_byte
        )

    def _runs(self, mask: np.ndarray) -> "Words":
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``n`` contains words ``offsets[n]:offsets[n + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix64(span_hashes(self.texts.data, self.starts, self.ends))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes spanned by each ``[start, end)`` range of words."""
        return self.texts.excerpts(self.starts[starts], self.ends[ends - 1])

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one binary value per word."""
        return self.texts.pieces(self.starts, self.ends)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every sliding window of ``width`` units within a text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), counts
