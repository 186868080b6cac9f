"""Tests that erasure fully removes peers from the store, keeps referential integrity and leaves others unaffected."""

import shutil
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from studyhall import cli
from studyhall.plans import jobs
from studyhall.reports import jobs as reports
from studyhall.schema import LEDGER, TABLES
from studyhall.sources import folders
from studyhall.sources.store import Store
from studyhall.streaming import jobs as streams
from tests.helpers import (
    assert_same_rows,
    append_file,
    load_tables,
    collect_rows,
    write_tables,
)
from tests.one_by_one import erase_inactive_peers
from tests.test_inserting import make_unchecked_rows

PLACEHOLDER = "erased_peer"


def compute_peer_stats(tables: dict[str, list[tuple]]) -> Counter:
    """Return each peer's check count, received review events by state, total XP and net points."""
    peer_by_check = {id_: peer for id_, peer, _, _ in tables["checks"]}
    totals = Counter((peer, "checks") for peer in peer_by_check.values())
    totals.update(
        (peer_by_check[check_id], state) for _, check_id, _, state, _ in tables["p2p"]
    )
    for _, check_id, amount in tables["xp"]:
        totals[peer_by_check[check_id], "xp"] += amount
    for _, payee, payer, amount in tables[LEDGER]:
        totals[payee, "points"] += amount
        totals[payer, "points"] -= amount
    return totals


def test_erasure_matches_reference_after_interrupted_run(
    spark, small_dir, tmp_path, monkeypatch
):
    before = load_tables(small_dir)
    store_dir = str(tmp_path)
    after, expected_report = erase_inactive_peers(before, date(2024, 6, 1), PLACEHOLDER)
    assert {change for _, _, change in expected_report} == {
        "deleted",
        "renamed",
        "added",
    }

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "create_text", raise_interrupt)
        jobs.peer_erasure(spark, small_dir, "2024-06-01", store_dir=store_dir)
    assert_same_rows(
        jobs.peer_erasure(spark, small_dir, "2024-06-01", store_dir=store_dir),
        expected_report,
    )
    store = Store(spark, store_dir)
    for table in TABLES:
        assert_same_rows(store[table], after[table])

    assert not any(
        any(row[2:]) for row in collect_rows(reports.table_audit(spark, store_dir))
    )
    retained_peers = {nickname for nickname, _ in after["peers"]} - {PLACEHOLDER}
    old_stats, new_stats = (
        {
            key: n
            for key, n in compute_peer_stats(tables).items()
            if key[0] in retained_peers
        }
        for tables in (before, after)
    )
    assert old_stats == new_stats

    assert jobs.peer_erasure(
        spark, small_dir, "2024-06-01", store_dir=store_dir
    ).isEmpty()
    assert Store(spark, store_dir).layouts() == store.layouts()


def test_erased_name_is_purged_from_logs_and_remains_only_in_retired_dirs(
    spark, tmp_path, capsys
):
    old_date = date(2023, 12, 31)
    new_date = date(2024, 1, 1)
    erased_peer = "zed the leaver"
    store_dir = tmp_path / "store"
    calls = [
        (1, "ann", erased_peer, "T1", "Start"),
        (2, erased_peer, "ann", "T1", "?"),
        (3, erased_peer, "ann", "T1", "Success"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        peers=[
            ("ann", old_date),
            (erased_peer, old_date),
            ("idle", old_date),
            ("somebody", old_date),
        ],
        tasks=[("T1", None, 9)],
        checks=[
            (1, "ann", "T1", new_date),
            (2, erased_peer, "T1", old_date),
            (3, "somebody", "T1", old_date),
        ],
        write_calls=[
            (n, datetime(2025, 1, 1), "review", *call, "10:00:00", *[None] * 3)
            for n, *call in calls
        ],
        csv_lines=[(1, "file", "friends", ",", 2, f"broken,{erased_peer}")],
        unchecked_rows=make_unchecked_rows(
            ("friends", (None, "ann", erased_peer)), ("friends", (None, "ann", "idle"))
        ),
    )
    for job in (
        streams.call_log_stream,
        jobs.csv_import_quarantine,
        jobs.guarded_insert,
    ):
        job(spark, data_dir, str(store_dir))
    append_file(tmp_path, "xp", [(1, 2, 9), (2, 1, 5)])
    streams.xp_totals_stream(spark, str(tmp_path), str(store_dir))

    report_df = jobs.peer_erasure(
        spark, data_dir, placeholder="somebody", store_dir=str(store_dir)
    )
    deleted = [
        ("peers", erased_peer, "deleted"),
        ("checks", "2", "deleted"),
        ("p2p", "2", "deleted"),
    ]
    assert_same_rows(
        report_df,
        [
            *deleted,
            ("p2p", "1", "renamed"),
            (LEDGER, "1", "renamed"),
            (LEDGER, "2", "renamed"),
        ],
    )
    cli.main(["retired", str(store_dir)])
    for retired_dir in capsys.readouterr().out.splitlines():
        shutil.rmtree(retired_dir.removeprefix("file:"))
    assert not any(
        erased_peer in str(pq.read_table(file).to_pylist())
        for file in store_dir.rglob("*.parquet")
    )

    store = Store(spark, str(store_dir))
    assert not any(erased_peer in str(store[name].collect()) for name in store)
    assert store["refused_rows"].count() == 1 and store["call_outcomes"].count() == 3
    append_file(tmp_path, "xp", [(3, 3, 1)])
    totals_df = streams.xp_totals_stream(spark, str(tmp_path), str(store_dir))
    assert_same_rows(totals_df, [("ann", 1, 5, True), ("somebody", 1, 1, False)])
