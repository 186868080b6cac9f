"""Tests for the maintenance jobs: database refresh, table repair and partitioning the badge log by date."""

from collections import Counter
from datetime import date

import pytest

from studyhall.definitions import load_reference_sql
from studyhall.plans import bookkeeping, jobs, refresh
from studyhall.plans.loading import FILE_LOG
from studyhall.plans.publishing import STANDARD_REPORTS
from studyhall.reports import jobs as reports
from studyhall.schema import LEDGER, TABLES
from studyhall.sources.store import Store
from tests import one_by_one
from tests.helpers import (
    assert_same_rows,
    load_rows,
    load_tables,
    query_duckdb,
    collect_rows,
    write_tables,
)


def peer_totals(reference: one_by_one.ReferenceSchool) -> list[tuple]:
    totals = Counter()
    peer_by_check = {id_: peer for id_, peer, _, _ in reference.rows("checks")}
    totals.update((peer, "checks") for peer in peer_by_check.values())
    totals.update(
        (peer_by_check[row[1]], table)
        for table in ("p2p", "verter")
        for row in reference.rows(table)
    )
    totals.update((row[1], "time_tracking") for row in reference.rows("time_tracking"))
    for _, check_id, amount in reference.rows("xp"):
        totals[peer_by_check[check_id], "xp"] += amount
    for _, payee, payer, amount in reference.rows(LEDGER):
        totals[payee, LEDGER] += amount
        totals[payer, LEDGER] -= amount
    columns = ("checks", "p2p", "verter", "xp", LEDGER, "time_tracking")
    return [
        (peer, *(totals[peer, column] for column in columns))
        for peer in reference.tables["peers"]
    ]


def test_refresh_matches_reference_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = load_tables(small_dir)
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "reports"
    reference = one_by_one.ReferenceSchool(tables)
    reference.refresh(tables["csv_lines"], tables["write_calls"])

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(bookkeeping, "judge_awards", interrupt)
        jobs.database_refresh(spark, small_dir, store_dir, str(output_dir))
    assert_same_rows(
        jobs.database_refresh(spark, small_dir, store_dir, str(output_dir)),
        peer_totals(reference),
    )

    store = Store(spark, store_dir)
    refresh.refresh_store(store, store["csv_lines"], store["write_calls"])
    for table in TABLES:
        assert_same_rows(store[table], reference.rows(table))
    assert_same_rows(
        store[FILE_LOG].select("file_name"), {line[1:2] for line in tables["csv_lines"]}
    )
    updated_dir = write_tables(
        tmp_path / "updated", **{table: reference.rows(table) for table in TABLES}
    )
    for name in STANDARD_REPORTS:
        assert_same_rows(
            spark.read.parquet(str(output_dir / name)),
            query_duckdb(updated_dir, load_reference_sql("reports", name))[1],
        )


def test_refresh_updates_ledger_in_file_order_and_validates_awards_against_imported_events(
    spark, tmp_path
):
    day = date(2024, 1, 1)
    files = [
        ("a", "xp", ["1,1,5", "2,2,5"]),
        ("b", "xp", ["1,1,9"]),
        (
            "c",
            "p2p",
            [
                "9,1,bo,Success,10:00:00",
                "8,1,bo,Start,09:00:00",
                "7,2,ann,Failure,11:00:00",
            ],
        ),
        ("d", LEDGER, ["40,bo,bo,3"]),
    ]
    lines = [
        (name, table, ",", n, text)
        for name, table, records in files
        for n, text in enumerate(["", *records], 1)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        peers=[("ann", day), ("bo", day)],
        tasks=[("T1", None, 9)],
        checks=[(1, "ann", "T1", day), (2, "ann", "T1", day)],
        csv_lines=[(n, *line) for n, line in enumerate(lines)],
    )
    store = Store(spark, str(tmp_path / "store"), data_dir)
    refresh.refresh_store(store, store["csv_lines"], store["write_calls"])
    assert_same_rows(
        store[LEDGER],
        [(40, "bo", "bo", 3), (41, "bo", "ann", 2), (42, "ann", "ann", 1)],
    )
    assert collect_rows(store["xp"]) == [(1, 1, 9)]
    rejected_df = (
        store[FILE_LOG]
        .filter("NOT loaded")
        .select("file_name", "first_bad_line", "reason")
    )
    assert collect_rows(rejected_df) == [("a", 3, "review_failed")]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_repair_matches_reference(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    repaired_tables, removed_rows = one_by_one.repair(load_tables(data_dir))
    assert_same_rows(jobs.table_repair(spark, data_dir, str(tmp_path)), removed_rows)
    for table in TABLES:
        assert_same_rows(load_rows(str(tmp_path), table), repaired_tables[table])
    assert not any(
        any(row[2:]) for row in collect_rows(reports.table_audit(spark, str(tmp_path)))
    )


def test_repair_preserves_cycles_deduplicates_and_is_idempotent(spark, tmp_path):
    tasks = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("below", "b", 1),
        ("below", "b", 1),
        ("x", "gone", 1),
        ("y", "x", 1),
    ]
    data_dir = write_tables(tmp_path / "data", tasks=tasks)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        jobs.table_repair(spark, data_dir, output_dir)
    assert_same_rows(load_rows(output_dir, "tasks"), tasks[:3])
    removed_rows = [
        (None, *task, "missing_parent", "parent_task") for task in tasks[4:]
    ]
    removed_rows.append((None, *tasks[3], "duplicate_key", "title"))
    assert_same_rows(load_rows(f"{output_dir}/removed", "tasks"), removed_rows)


def test_late_batch_and_date_reports_access_only_relevant_partitions(
    spark, odd_dir, tmp_path
):
    swipes = load_rows(odd_dir, "time_tracking")
    store_dir = tmp_path / "store"
    late_day = date(2023, 10, 10)
    late_swipes = [swipe for swipe in swipes if swipe[2] == late_day][:9]
    initial_dir = write_tables(
        tmp_path / "earlier",
        time_tracking=[swipe for swipe in swipes if swipe not in late_swipes],
    )
    jobs.badge_log_by_date(spark, initial_dir, str(store_dir))
    files_before = set(store_dir.rglob("*.parquet"))

    manifest = jobs.badge_log_by_date(spark, odd_dir, str(store_dir))
    assert_same_rows(
        manifest,
        query_duckdb(odd_dir, load_reference_sql("plans", "badge_log_by_date"))[1],
    )
    assert_same_rows(Store(spark, str(store_dir))["time_tracking"], swipes)
    assert {
        file.parent.name for file in set(store_dir.rglob("*.parquet")) ^ files_before
    } == {f"date={late_day}"}

    # Corrupt another date's partition to verify pruning: reading it would fail.
    for file in store_dir.rglob("date=2023-10-09/*.parquet"):
        file.write_bytes(b"not Parquet")
    for report in (reports.peers_no_exit, reports.frequent_exits):
        assert_same_rows(
            report(spark, str(store_dir)), collect_rows(report(spark, odd_dir))
        )
    assert Store(spark, str(store_dir))["peers"].isEmpty()
