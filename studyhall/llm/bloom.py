"""A size-bounded Bloom filter for pre-filtering the corpus before an exact join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# Cap the filter at 32 MB. Very large hash sets only send more false positives to the join.
MAX_FILTER_BITS = 1 << 28

_BITS_PER_HASH = 256
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a filter from the ``hash`` column, which must contain uniformly distributed 64-bit values."""
        num_bits = min(
            1 << (_BITS_PER_HASH * (df.count() + 1)).bit_length(), MAX_FILTER_BITS
        )
        probes = array(
            *(
                shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        nonzero_words = (
            df.select(explode(probes).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set. There are no false negatives."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_positions = hashes >> shift & 64 * len(self.words) - 1
            matches = np.flatnonzero(
                self.words.take((bit_positions >> 6).view(np.int64))
                >> (bit_positions & 63)
                & 1
                != 0
            )
            hashes = hashes[matches]
            indices = indices[matches]
        return indices
