"""Large imports are parsed across partitions, and only the few conflicting rows are shuffled afterwards."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from studyhall.operators import joins
from studyhall.operators.integrity import with_own_fault
from studyhall.operators.records import parse_records
from studyhall.plans import jobs, loading
from studyhall.plans.refresh import refresh_store
from studyhall.reports.jobs import birth_month_early_share
from studyhall.sources.tables import open_store
from studyhall.streaming.jobs import csv_import_stream
from tests.helpers import (
    assert_same_rows,
    load_tables,
    collect_rows,
    settings,
    track_shuffled_rows,
    write_tables,
)
from tests.one_by_one import ReferenceSchool

RECORDS, SHARE = 12_000, 1_000
KEYS = range(2, RECORDS + 2)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def swipe(key: int) -> tuple:
    return key, "ann", date(2024, 1, 1), 0, 1


def write_time_tracking_dataset(data_dir, stored_keys, incoming_keys) -> str:
    records = (f"{key},ann,2024-01-01,00:00:00,1" for key in incoming_keys)
    lines = [
        (line_no, "a.csv", "time_tracking", ",", line_no, text)
        for line_no, text in enumerate(records, 2)
    ]
    return write_tables(
        data_dir,
        peers=[("ann", date(2000, 1, 1))],
        time_tracking=map(swipe, stored_keys),
        csv_lines=lines,
    )


@pytest.fixture
def school(tmp_path) -> str:
    """Write a single-split feed with a large file of badge events in which only the first ID already exists."""
    return write_time_tracking_dataset(tmp_path, KEYS[:1], KEYS)


@pytest.fixture
def staged_per_task(monkeypatch) -> list[int]:
    """Return a list that is populated with the number of lines each Spark task sorts and stages."""
    partition_sizes = []

    def record_partition_sizes(parsed_df: DataFrame) -> DataFrame:
        partition_sizes.extend(
            row["count"]
            for row in parsed_df.groupBy(spark_partition_id()).count().collect()
        )
        return with_own_fault(parsed_df)

    monkeypatch.setattr(loading, "LINES_PER_TASK", SHARE)
    monkeypatch.setattr(loading, "with_own_fault", record_partition_sizes)
    return partition_sizes


def test_csv_import_bounds_staging_partition_size(spark, school, staged_per_task):
    assert collect_rows(jobs.csv_import(spark, school)) == [
        ("a.csv", "time_tracking", RECORDS, False, 2)
    ]
    assert max(staged_per_task) < 2 * SHARE


def test_non_conflicting_keys_are_not_shuffled_individually(spark, school):
    with settings(spark, NO_BROADCASTS), track_shuffled_rows(spark) as shuffle_counts:
        assert collect_rows(jobs.csv_import(spark, school)) == [
            ("a.csv", "time_tracking", RECORDS, False, 2)
        ]
    assert max(shuffle_counts) < RECORDS / 10


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_BROADCAST_KEYS": 1, "MAX_SIEVE_WORDS": 1}]
)
def test_distinguishes_keys_in_same_bitmap_word(spark, tmp_path, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    distinct_keys = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        130,
        200,
        260,
        2**63 - 1,
        *range(1_000, 9_000, 1_000),
    ]
    incoming_keys = [
        *distinct_keys,
        -1,
        63,
        *[129] * 3,
        *[201] * 4,
        *[261] * 2,
        *[262] * 3,
        2**63 - 1,
    ]
    data_dir = write_time_tracking_dataset(
        tmp_path, [-(2**63), -2, 1, 65, 201, 3_000, 4_001], incoming_keys
    )
    tables = load_tables(data_dir)
    assert_same_rows(
        jobs.csv_import_quarantine(spark, data_dir),
        ReferenceSchool(tables).import_records(tables["csv_lines"]),
    )


def test_csv_import_quarantine_bounds_staging_partition_size(
    spark, school, staged_per_task
):
    expected = [
        (key, "time_tracking", "loaded" if key > 2 else "duplicate_key") for key in KEYS
    ]
    assert_same_rows(jobs.csv_import_quarantine(spark, school), expected)
    assert max(staged_per_task) < 2 * SHARE


def test_append_rows_avoids_full_shuffle_for_single_conflict(spark, school):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), track_shuffled_rows(spark) as shuffle_counts:
        assert_same_rows(jobs.append_rows(spark, school), map(swipe, KEYS))
    assert max(shuffle_counts) < RECORDS / 10


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 10_000])
def test_records_are_joined_to_rejections_without_sorting(
    spark, tmp_path, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(loading, "LINES_PER_TASK", SHARE)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    stored_keys = KEYS[::2]
    store = open_store(spark, write_time_tracking_dataset(tmp_path, stored_keys, KEYS))
    records = parse_records(store["csv_lines"])
    with settings(spark, NO_BROADCASTS), loading.sound_record_changes(
        store, records, "badges"
    ) as (changes, _):
        for change in changes.values():
            change.rows.explain()
        store.commit(changes)
    assert "Sort" not in capsys.readouterr().out
    assert_same_rows(store["time_tracking"], map(swipe, KEYS))
    outcomes = [
        (key, "duplicate_key" if key in stored_keys else "loaded") for key in KEYS
    ]
    assert_same_rows(store["imported_records"].select("line_id", "outcome"), outcomes)
    assert_same_rows(
        store["refused_records"].select("line_no", "reason"), outcomes[::2]
    )


def test_hash_join_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    joined_df = spark.range(2 * RECORDS).join(
        joins.partition_for_hash_join(spark.range(RECORDS), "id"), "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == RECORDS and max(partition_sizes) < SHARE / 2


def test_append_rows_bounds_file_size_when_partitioning_by_date(
    spark, school, monkeypatch
):
    monkeypatch.setattr(loading, "LINES_PER_TASK", SHARE)
    monkeypatch.setattr(loading, "MIN_ROWS_BY_DATE", SHARE)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = jobs.append_rows(spark, school)
    assert_same_rows(result_df, map(swipe, KEYS))
    assert (
        max(
            row["count"]
            for row in result_df.groupBy(input_file_name()).count().collect()
        )
        < 2 * SHARE
    )


def test_csv_import_stream_bounds_staging_partition_size_with_skewed_peer(
    spark, school, staged_per_task
):
    with settings(spark, NO_BROADCASTS):
        assert collect_rows(csv_import_stream(spark, school)) == [
            ("a.csv", RECORDS - 1, 1, 0)
        ]
    assert max(staged_per_task) < 2 * SHARE


def test_refresh_store_bounds_staging_partition_size(spark, school, staged_per_task):
    store = open_store(spark, school)
    refresh_store(store, store["csv_lines"], store["write_calls"])
    assert collect_rows(store["imported_files"].select("records", "reason")) == [
        (RECORDS, "duplicate_key")
    ]
    assert max(staged_per_task) < 2 * SHARE


def test_swipes_outside_birth_month_are_not_shuffled(spark, tmp_path):
    peers = [(f"peer{n}", date(2000, 3, 1)) for n in range(100)]
    swipes = [
        (n, f"peer{n // 12}", date(2024, n % 12 + 1, 1), 0, 1) for n in range(1_200)
    ]
    data_dir = write_tables(tmp_path, peers=peers, time_tracking=swipes)
    with track_shuffled_rows(spark) as shuffle_counts:
        assert [
            row.percentage for row in birth_month_early_share(spark, data_dir).collect()
        ] == [100]
    assert max(shuffle_counts) <= len(peers)
