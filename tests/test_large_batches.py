"""Batches with too many keys to broadcast still avoid shuffling most rows of the stored tables."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from studyhall.operators import joins
from studyhall.operators.pruning import KeyFilter
from studyhall.plans import jobs
from studyhall.plans.refresh import refresh_store
from studyhall.schema import TABLES
from studyhall.sources.tables import open_store
from studyhall.streaming.jobs import csv_import_stream
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    track_shuffled_rows,
    write_tables,
)

HISTORY_SIZE = 20_000
TAKEN = range(100, HISTORY_SIZE + 1, 100)
NEW = HISTORY_SIZE + 1


def swipe(key: int) -> tuple:
    return key, "ann", date(2024, 1, 1), 0, 1


@pytest.fixture
def school(tmp_path, monkeypatch) -> str:
    """Write a large badge log and, in each feed, a batch of existing IDs spanning the log plus one new ID."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    keys = [*TAKEN, NEW]
    return write_tables(
        tmp_path,
        peers=[("ann", date(2000, 1, 1))],
        time_tracking=[swipe(key) for key in range(1, HISTORY_SIZE + 1)],
        csv_lines=[
            (
                key,
                "a.csv",
                "time_tracking",
                ",",
                key,
                f"{key},ann,2024-01-01,00:00:00,1",
            )
            for key in keys
        ],
        unchecked_rows=[
            (key, "time_tracking", *[None] * (len(TABLES) - 1), swipe(key))
            for key in keys
        ],
    )


def run_without_shuffling_history(spark, job, data_dir: str) -> list[tuple]:
    with track_shuffled_rows(spark) as shuffle_counts:
        rows = collect_rows(job(spark, data_dir))
    assert max(shuffle_counts) < HISTORY_SIZE / 5
    return rows


def test_check_primary_key_avoids_shuffling_history(spark, school):
    conflicts = run_without_shuffling_history(spark, jobs.check_primary_key, school)
    assert_same_rows(
        conflicts, [("time_tracking", str(key), 1, True, key) for key in TAKEN]
    )


def test_semi_join_is_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    for name, value in {
        "MAX_BROADCAST_KEYS": 10,
        "MAX_SIEVE_WORDS": 1,
        "KEYS_PER_TASK": 20,
    }.items():
        monkeypatch.setattr(joins, name, value)
    keys_df = spark.range(0, 2_000, 10)
    matched_df = joins.among(spark.range(1_000), keys_df.union(keys_df), 400)
    assert_same_rows(matched_df, zip(range(0, 1_000, 10)))
    assert matched_df.rdd.getNumPartitions() >= 400 / 20


def test_csv_file_import_avoids_shuffling_history(spark, school, tmp_path):
    partition_dir = tmp_path / "raw" / "table_name=time_tracking" / "sep=;"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text(
        "\n" + "".join(f"{key};ann;2024-01-01;00:00:00;1\n" for key in [NEW, *TAKEN])
    )

    def run_import(spark, data_dir: str) -> DataFrame:
        return jobs.csv_file_import(spark, data_dir, str(tmp_path / "raw")).select(
            "first_line", "outcome"
        )

    expected = enumerate(["loaded", *["duplicate_key"] * len(TAKEN)], 2)
    assert_same_rows(run_without_shuffling_history(spark, run_import, school), expected)


def test_csv_import_avoids_shuffling_history(spark, school):
    outcomes = run_without_shuffling_history(spark, jobs.csv_import, school)
    assert outcomes == [("a.csv", "time_tracking", len(TAKEN) + 1, False, TAKEN[0])]


def test_csv_import_quarantine_avoids_shuffling_history(spark, school):
    expected = [
        (NEW, "time_tracking", "loaded"),
        *((key, "time_tracking", "duplicate_key") for key in TAKEN),
    ]
    assert_same_rows(
        run_without_shuffling_history(spark, jobs.csv_import_quarantine, school),
        expected,
    )


def test_append_rows_avoids_shuffling_history(spark, school):
    assert_same_rows(
        run_without_shuffling_history(spark, jobs.append_rows, school),
        map(swipe, range(1, NEW + 1)),
    )


def test_guarded_insert_avoids_shuffling_history(spark, school):
    expected = [
        (key, "time_tracking", "inserted" if key == NEW else "duplicate_key", None)
        for key in [*TAKEN, NEW]
    ]
    assert_same_rows(
        run_without_shuffling_history(spark, jobs.guarded_insert, school), expected
    )


def test_csv_import_stream_avoids_shuffling_history(spark, school):
    assert run_without_shuffling_history(spark, csv_import_stream, school) == [
        ("a.csv", 1, len(TAKEN), 0)
    ]


def test_refresh_store_avoids_shuffling_history(spark, school):
    def run_refresh(spark, data_dir: str) -> DataFrame:
        store = open_store(spark, data_dir)
        refresh_store(store, store["csv_lines"], store["write_calls"])
        return store["imported_files"].select("loaded", "reason")

    assert run_without_shuffling_history(spark, run_refresh, school) == [
        (False, "duplicate_key")
    ]


def test_key_filter_avoids_in_predicate_for_scattered_keys(spark, capsys):
    matched_df = KeyFilter(spark.range(0, 1_000_000, 2_000))(spark.range(1_000_000))
    matched_df.explain()
    assert " IN (" not in capsys.readouterr().out
    assert_same_rows(matched_df, zip(range(0, 1_000_000, 2_000)))
