"""Test that streaming results match batch results across batch boundaries and failures before or after a commit."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from studyhall.definitions import discover_jobs, load_reference_sql
from studyhall.sources import folders
from studyhall.sources.store import Append, Store
from studyhall.sources.tables import open_store
from studyhall.streaming import ingestion, jobs, live_tables
from studyhall.streaming.runner import StoreSink, read_parquet_stream
from tests.helpers import (
    ALL_TABLES,
    assert_same_rows,
    append_file,
    make_df,
    load_tables,
    query_duckdb,
    collect_rows,
    write_tables,
)
from tests.one_by_one import ReferenceSchool

# Each stream's source table, and whether its rows must arrive sorted by the first column.
INPUTS = {
    "ledger_stream": ("p2p", True),
    "review_calls_stream": ("write_calls", True),
    "call_log_stream": ("write_calls", True),
    "csv_import_stream": ("csv_lines", True),
    "xp_validate_stream": ("xp", False),
    "top_task_per_day_stream": ("checks", False),
    "xp_totals_stream": ("xp", False),
    "review_pairing_stream": ("p2p", False),
    "campus_presence_stream": ("time_tracking", False),
    "badge_traffic_stream": ("time_tracking", False),
}


@pytest.fixture(scope="module")
def troubled_runs(spark, odd_dir, tmp_path_factory):
    """Run each stream over three batches, injecting one failure just before a store commit and one just after."""
    tables = load_tables(odd_dir)
    create_text = folders.create_text
    pending_failures = {}

    def create_text_or_fail(session, path: str, text: str) -> None:
        failure_point = pending_failures.pop(path.partition("/_manifests")[0], None)
        if failure_point != "before":
            create_text(session, path, text)
        if failure_point:
            raise OSError("stopped for the test")

    def run_with_failures(name: str, data_dir) -> list[tuple]:
        (source_table, ordered), store_dir = INPUTS[name], str(data_dir / "store")
        for table in set(ALL_TABLES) - {source_table}:
            append_file(data_dir, table, tables[table])
        rows = sorted(tables[source_table], key=lambda row: row[0])
        if not ordered:
            random.Random(name).shuffle(rows)
        batch_size = len(rows) // 3

        for batch, failure_point in [
            (rows[:batch_size], "before"),
            (rows[batch_size : 2 * batch_size], "after"),
        ]:
            append_file(data_dir, source_table, batch)
            pending_failures[store_dir] = failure_point
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                discover_jobs(jobs)[name](
                    spark, str(data_dir), store_dir, files_per_batch=1
                )
        duplicate_rows = rows[:20] if source_table == "write_calls" else []
        append_file(data_dir, source_table, rows[2 * batch_size :] + duplicate_rows)
        return collect_rows(
            discover_jobs(jobs)[name](
                spark, str(data_dir), store_dir, files_per_batch=1
            )
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(folders, "create_text", create_text_or_fail)
        return {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in INPUTS
        }


def test_call_log_stream_matches_sequential_reference(odd_dir, troubled_runs):
    tables = load_tables(odd_dir)
    assert_same_rows(
        troubled_runs["call_log_stream"].result(),
        ReferenceSchool(tables).call_outcomes(tables["write_calls"]),
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs(jobs) if name != "call_log_stream"]
)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    odd_dir, troubled_runs, name
):
    assert_same_rows(
        troubled_runs[name].result(),
        query_duckdb(odd_dir, load_reference_sql("streaming", name))[1],
    )


def test_running_stream_validates_awards_against_verdicts_stored_at_arrival(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        tasks=[("T1", None, 9)],
        checks=[(1, "ann", "T1", date(2024, 1, 1))],
    )
    store = open_store(spark, data_dir, str(tmp_path / "store"))
    append_file(tmp_path, "xp", [(1, 1, 5)])
    awards_df = read_parquet_stream(spark, str(tmp_path / "xp.parquet"), "xp")
    query = ingestion.screen_awards(
        awards_df, StoreSink(store, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        Store(spark, store.location).commit(
            {"verter": Append(make_df(spark, [(1, 1, "Failure", 0)], "verter"))}
        )
        append_file(tmp_path, "xp", [(2, 1, 5), (3, 404, 5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(store[ingestion.ACCEPTED_AWARDS]) == [(1, 1, 5)]
    assert_same_rows(
        store[ingestion.REFUSED_AWARDS],
        [(2, 1, 5, "autocheck_failed"), (3, 404, 5, "unknown_check")],
    )


def test_csv_stream_ingests_new_files_and_deduplicates_resent_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", peers=[("a\nn", date(2000, 1, 1))])
    input_dir = tmp_path / "inbox"
    store = open_store(spark, data_dir, str(tmp_path / "store"))
    input_dir.mkdir()
    for name in ("gate.csv", "gate [copy].csv"):
        (input_dir / name).write_text(
            '\n1;"a\nn";2025-01-02;08:00:00;1\n2;stranger;2025-01-02;08:00:00;1\n'
        )
        ingestion.import_file_stream(
            str(input_dir), "time_tracking", StoreSink(store), ";"
        ).awaitTermination()
    assert collect_rows(store["time_tracking"]) == [
        (1, "a\nn", date(2025, 1, 2), 28_800, 1)
    ]
    assert_same_rows(
        store[ingestion.FILE_COUNTS].drop("file_name"), [(1, 0, 1), (0, 1, 1)]
    )


def test_late_swipe_deduplication_reads_only_matching_date_partitions(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    store_dir = tmp_path / "store"
    append_file(
        tmp_path, "time_tracking", [(n, "ann", day, 0, 1) for n, day in enumerate(days)]
    )
    jobs.badge_traffic_stream(spark, str(tmp_path), str(store_dir))
    # Corrupt the middle date's partition so that reading it would fail.
    (middle_partition_file,) = store_dir.glob(
        f"{live_tables.DISTINCT_SWIPES}/*/date={days[1]}/*.parquet"
    )
    middle_partition_file.write_bytes(b"not Parquet")

    append_file(
        tmp_path,
        "time_tracking",
        [(7, "ann", days[0], 0, 1), (8, "bo", days[0], 0, 1), (9, "bo", days[2], 0, 2)],
    )
    traffic_df = jobs.badge_traffic_stream(spark, str(tmp_path), str(store_dir))
    assert_same_rows(
        traffic_df, [(days[0], 0, 2, 0), (days[1], 0, 1, 0), (days[2], 0, 1, 1)]
    )


def test_award_for_unknown_check_is_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        checks=[(1, "ann", "T1", date(2024, 1, 1))],
        xp=[(1, 1, 5), (2, 404, 7)],
    )
    assert collect_rows(
        jobs.xp_totals_stream(spark, data_dir, str(tmp_path / "store"))
    ) == [("ann", 1, 5, True)]
    assert collect_rows(
        Store(spark, str(tmp_path / "store"))[live_tables.UNCOUNTED_AWARDS]
    ) == [(2, 404, 7)]


def test_xp_leader_handles_unchanged_lead_ties_and_peers_outside_batch(spark, tmp_path):
    for table in set(ALL_TABLES) - {"xp", "checks"}:
        append_file(tmp_path, table, [])
    append_file(
        tmp_path,
        "checks",
        [
            (n, peer, "T1", date(2024, 1, 1))
            for n, peer in enumerate(["ann", "bo", "cy"])
        ],
    )
    batches = [
        ([(1, 0, 5), (2, 1, 9), (3, 2, 1)], ("bo", 9)),
        ([(4, 2, -1)], ("bo", 9)),
        ([(5, 0, 4)], ("ann", 9)),
        ([(6, 0, -1)], ("bo", 9)),
    ]
    for awards, expected_leader in batches:
        append_file(tmp_path, "xp", awards)
        totals_df = jobs.xp_totals_stream(spark, str(tmp_path), str(tmp_path / "store"))
        assert collect_rows(totals_df.filter("is_leader").select("peer", "xp")) == [
            expected_leader
        ]
