"""Test that repair shuffles only the rows that are candidates for removal."""

import pytest

from studyhall.operators import joins
from studyhall.operators.repair import split_off_violations
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    track_shuffled_rows,
)

SIZE = 20_000
STORED_ROWS = [(key, key % 10, 5, None) for key in range(SIZE)]
EXTRA_ROWS = [
    STORED_ROWS[7],
    (9_000, 1, 6, 1),
    (-1, 99, 5, 2),
    (-1, 1, 5, 3),
    (None, 1, 5, 4),
    (-2, 1, None, 5),
    (-2, 1, 5, 6),
]
EXPECTED_REMOVALS = [
    (None, "duplicate_key"),
    (1, "duplicate_key"),
    (2, "missing_parent"),
    (3, "duplicate_key"),
    (4, "missing_value"),
    (5, "missing_value"),
]


@pytest.mark.parametrize("faults_are_few", [True, False])
def test_valid_rows_are_not_shuffled_when_violations_are_few(
    spark, monkeypatch, faults_are_few
):
    if not faults_are_few:
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    df = make_df(
        spark,
        STORED_ROWS + EXTRA_ROWS,
        "id bigint, check_id bigint, xp_amount int, row_id bigint",
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffled_rows(spark) as counts:
        valid_df, removed_df = split_off_violations(
            df, "xp", {"checks": spark.range(10)}
        )
        valid_rows = collect_rows(valid_df)
    assert_same_rows(valid_rows, [(-2, 1, 5), *(row[:3] for row in STORED_ROWS)])
    assert_same_rows(removed_df.select("row_id", "reason"), EXPECTED_REMOVALS)
    assert (sum(counts) < SIZE / 5) == faults_are_few
