"""Test that range-sliced windows match a global sort and distribute a hot key across many slices."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import coalesce, col, lit

from studyhall.operators import ordering
from studyhall.operators.ordering import (
    adjacent_pairs,
    highest_id,
    number_rows,
    with_running_values,
)
from tests.helpers import assert_same_rows, make_df, collect_rows

SCHEMA = "key string, id bigint, value int"


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = (
        ["hot"] * 12
        + ["", "Hot", "ｚ", "\U0001f989", '"\\\n']
        + [f"k{n}" for n in range(8)]
    )
    ids = rng.sample(range(-(2**61), 2**61), count)
    return [
        (rng.choice(keys), id_, rng.choice([None] * 20 + [-3, 0, 7])) for id_ in ids
    ]


def groups(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


@pytest.fixture(params=[0, 1, 40, 700])
def rows(request, monkeypatch) -> list[tuple]:
    """Return skewed rows and force tiny slices: at 40 rows nearly all are boundaries; at 700 the boundaries use a subquery."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ordering, "MAX_LITERAL_CUTS", 50)
    return make_skewed_rows(request.param)


def test_row_numbers_are_consecutive_after_highest_id(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    start = max((row[1] for row in rows), default=0) + 1
    numbered_df = number_rows(df, ["key", "id"], "number", after=highest_id(df))
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(sorted(rows), start)]
    )


def test_running_values_span_slices_and_reset_per_group(spark, rows):
    expected = []
    for group in groups(rows):
        total, last = 0, None
        for key, id_, value in group:
            total = total + (value or 0)
            last = last if value is None else value
            expected.append((key, id_, value, total, last))
    value = col("value")
    df = make_df(spark, rows, SCHEMA)
    assert_same_rows(
        with_running_values(
            df, ["key"], ["id"], {"total": coalesce(value, lit(0))}, {"last": value}
        ),
        expected,
    )


def test_each_adjacent_pair_appears_once(spark, rows):
    expected = [
        (group[0][0], *pair)
        for group in groups(rows)
        for pair in pairwise([None, *(row[1] for row in group), None])
    ]
    pairs_df = adjacent_pairs(make_df(spark, rows, SCHEMA), ["key"], ["id"])
    assert_same_rows(pairs_df.select("key", "earlier.id", "later.id"), expected)


def test_hot_key_is_distributed_across_slices(spark):
    df = make_df(spark, make_skewed_rows(20_000), SCHEMA)
    sizes = collect_rows(
        ordering.RangeSlices(df, ["key"], ["id"]).assign(df).groupBy("_slice").count()
    )
    assert max(size for _, size in sizes) < 20_000 / 16
