"""Bitsets of 64-bit words, which reduce the group count by up to 64x when aggregating over ids, dates or times.

Group by ``word_index`` and aggregate ``bit_mask`` with ``bit_or``. Sparse values simply take one word each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def word_index(number: Column) -> Column:
    """Return the index of the 64-bit word that holds a bigint's bit."""
    return shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only this bigint's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
