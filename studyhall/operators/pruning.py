"""Predicate pushdown of a batch's keys to the Parquet scan, so that the data read doesn't grow with table history.

Join conditions can't be pushed down to a scan, but comparisons with literals can. Parquet stores min/max statistics
for every row group and page, so in a table sorted by the key, each key lookup reads one page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, starmap
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, substring
from pyspark.sql.types import IntegralType

from studyhall.operators.joins import sift
from studyhall.schema import PAGE_ROWS

# Limits on the string keys and integer ranges collected to the driver to build a filter.
MAX_TEXTS, MAX_STRETCHES = 1_000, 100_000
# A column's predicate ORs together at most this many IN lists, and as many ranges or prefixes.
MAX_TERMS = 24

# Spark pushes an IN list down to Parquet as individual values only up to this size, and otherwise as one range.
_MIN_IN_LIST_SIZE = 10
# Longer strings are truncated to a prefix of this length before being collected.
_BEGINNING = 400


class KeyFilter:
    """Filters tables by a batch's keys, allowing a few false positives. The batch is analyzed once for all tables.

    Sparse keys become IN lists, and dense integer keys become ranges split at the widest gaps. Unless
    all keys fit in IN lists, the result is filtered further by ``joins.sift``.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        """Build predicates from string or integer ``keys``. Pass an upper bound as ``count`` to avoid counting them."""
        keys = keys.dropna()
        self._wanted = keys
        self._count = count
        self._choices = {}
        integer_cols = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        for name in integer_cols:
            self._add_numbers(name)
        if self._count is None:
            self._count = keys.count()
        if len(integer_cols) < len(keys.columns) and self._count <= MAX_TEXTS:
            self._add_texts(keys.drop(*integer_cols))

    def __call__(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Filter ``rows``. Pass the key ``columns`` only if their names differ from those in the batch."""
        column_mapping = dict(
            zip(self._wanted.columns, columns or self._wanted.columns, strict=True)
        )
        for name, predicate in self._choices.items():
            rows = rows.filter(predicate.admits(col(column_mapping[name])))
        if sum(
            not (predicate.ranges or predicate.beginnings)
            for predicate in self._choices.values()
        ) == len(column_mapping):
            return rows
        return sift(rows, self._wanted.toDF(*column_mapping.values()), self._count)

    def _add_numbers(self, name: str) -> None:
        aggs = (
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.count("*").alias("count"),
        )
        page = shiftright(name, PAGE_ROWS.bit_length() - 1)
        range_stats = (
            self._wanted.groupBy(page)
            .agg(*aggs)
            .orderBy("low")
            .limit(MAX_STRETCHES)
            .toArrow()
        )
        if len(range_stats) == MAX_STRETCHES:
            range_stats = self._wanted.agg(*aggs).toArrow()
        lows, highs, counts = (
            range_stats[column].to_numpy().astype(np.int64)
            for column in ("low", "high", "count")
        )
        self._count = int(counts.sum())

        # When keys are spread across the table, IN lists prune almost nothing and slow down per-row evaluation.
        max_in_values = (
            MAX_TERMS * _MIN_IN_LIST_SIZE
            if len(lows) <= MAX_TERMS * (_MIN_IN_LIST_SIZE + 1)
            else 0
        )
        in_list_indices = np.flatnonzero(lows == highs)[:max_in_values]
        ranges = _coalesce_ranges(
            np.delete(lows, in_list_indices), np.delete(highs, in_list_indices)
        )
        self._choices[name] = _KeyPredicate(lows[in_list_indices].tolist(), ranges)

    def _add_texts(self, string_keys: DataFrame) -> None:
        collected = string_keys.select(
            *(
                substring(name, 1, _BEGINNING).alias(name)
                for name in string_keys.columns
            )
        ).collect()
        for name in string_keys.columns:
            values = sorted({row[name] for row in collected} - {None})
            if (
                len(prefixes := [value for value in values if len(value) == _BEGINNING])
                <= MAX_TERMS
            ):
                self._choices[name] = _KeyPredicate(values, beginnings=prefixes)


@dataclass(frozen=True)
class _KeyPredicate:
    values: Sequence
    ranges: Sequence[tuple[int, int]] = ()
    beginnings: Sequence[str] = ()

    def admits(self, key: Column) -> Column:
        in_lists = batched(
            self.values, max(_MIN_IN_LIST_SIZE, -(-len(self.values) // MAX_TERMS))
        )
        terms = [
            *starmap(key.isin, in_lists),
            *starmap(key.between, self.ranges),
            *map(key.startswith, self.beginnings),
        ]
        return reduce(or_, terms, lit(False))


def _coalesce_ranges(lows: np.ndarray, highs: np.ndarray) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_TERMS`` ranges, covering as few extra values as possible."""
    if not len(lows):
        return []
    gaps = (lows[1:] - highs[:-1]).view(np.uint64)
    split_indices = np.sort(gaps.argsort()[1 - MAX_TERMS :])
    split_indices = split_indices[gaps[split_indices] > PAGE_ROWS]
    return list(
        zip(
            lows[np.append(0, split_indices + 1)].tolist(),
            highs[np.append(split_indices, -1)].tolist(),
        )
    )
