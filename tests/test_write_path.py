"""Test that batched calls and events match sequential processing across batch boundaries, failures and replays."""

from datetime import date

import pytest

from studyhall.operators import joins
from studyhall.plans import jobs
from studyhall.plans.bookkeeping import UNBOOKED_EVENTS, post_review_events
from studyhall.plans.write_path import CALL_LOG, REFUSED_CALLS, apply_calls
from studyhall.schema import LEDGER
from studyhall.sources import folders
from studyhall.sources.store import Store
from studyhall.sources.tables import open_store
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_tables,
    collect_rows,
    settings,
    track_shuffled_rows,
    write_tables,
)
from tests.one_by_one import ReferenceSchool

WRITTEN_TABLES = ("checks", "p2p", "verter", "xp", LEDGER)


def assert_all_applied(store: Store, tables: dict) -> None:
    reference = ReferenceSchool(tables)
    accepted = reference.apply_calls(tables["write_calls"])
    for table in WRITTEN_TABLES:
        assert_same_rows(store[table], reference.rows(table))
    accepted_df = store[CALL_LOG].filter("outcome = 'accepted'")
    assert_same_rows(accepted_df.select("seq", "kind", "check_id", "row_id"), accepted)
    accepted_seqs = {seq for seq, *_ in accepted}
    assert_same_rows(
        store[REFUSED_CALLS].drop("reason"),
        {c for c in tables["write_calls"] if c[0] not in accepted_seqs},
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_call_log_replay_matches_sequential_reference(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    tables = load_tables(data_dir)
    expected = ReferenceSchool(tables).apply_calls(tables["write_calls"])
    assert {kind for _, kind, _, _ in expected} == {"review", "autocheck", "award"}
    assert_same_rows(jobs.call_log_replay(spark, data_dir, str(tmp_path)), expected)
    assert_all_applied(Store(spark, str(tmp_path)), tables)


def test_calls_apply_exactly_once_despite_overlapping_batches_and_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    """Also covers initially empty target tables and treats every batch as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    tables = load_tables(odd_dir) | dict.fromkeys(WRITTEN_TABLES, [])
    data_dir = write_tables(tmp_path / "data", **tables)
    store_dir = str(tmp_path / "store")
    calls = sorted(tables["write_calls"], key=lambda call: call[0])

    def apply_batch(batch: list[tuple]) -> None:
        apply_calls(
            open_store(spark, data_dir, store_dir), make_df(spark, batch, "write_calls")
        )

    def interrupt_commit(*_):
        raise KeyboardInterrupt

    apply_batch(calls[:300])
    committed_rows = collect_rows(Store(spark, store_dir)["p2p"])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "create_text", interrupt_commit)
        apply_batch(calls[250:])
    assert_same_rows(Store(spark, store_dir)["p2p"], committed_rows)

    apply_batch(calls[250:])
    apply_batch(calls)
    assert_all_applied(Store(spark, store_dir), tables)


def test_events_post_exactly_once_across_batches_and_unknown_checks_are_reported(
    spark, odd_dir, tmp_path
):
    tables = load_tables(odd_dir)
    reference = ReferenceSchool(tables)
    events = sorted(tables["p2p"])
    unmatched_event = (2**62 + 5, -404, "ann", "Start", 0)
    for _, check_id, checking_peer, state, _ in events:
        reference.book(checking_peer, reference.tables["checks"][check_id][1], state)

    store = open_store(spark, odd_dir, str(tmp_path))
    for batch_id, batch in [
        (0, events[:9]),
        (1, events[9:200]),
        (1, events[9:200]),
        (2, [*events[200:], unmatched_event]),
    ]:
        post_review_events(store, make_df(spark, batch, "p2p"), "events", batch_id)
    assert_same_rows(store[LEDGER], reference.rows(LEDGER))
    assert collect_rows(store[UNBOOKED_EVENTS]) == [unmatched_event]


@pytest.mark.parametrize("job", [jobs.ledger_backfill, jobs.ledger_update])
def test_ledger_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, odd_dir, str(tmp_path)))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_incremental_ledger_update_adds_points_only_for_new_events(
    spark, odd_dir, tmp_path
):
    tables = load_tables(odd_dir)
    store_dir = str(tmp_path / "store")
    initial_data_dir = write_tables(
        tmp_path / "earlier", **tables | {"p2p": sorted(tables["p2p"])[:200]}
    )
    jobs.ledger_update(spark, initial_data_dir, store_dir)
    assert_same_rows(
        jobs.ledger_update(spark, odd_dir, store_dir),
        collect_rows(jobs.ledger_update(spark, odd_dir)),
    )


def test_small_batch_does_not_shuffle_stored_tables(spark, odd_dir, tmp_path):
    tables = load_tables(odd_dir)
    num_rows = 20_000
    day = date(2024, 1, 1)
    extra_peers = [(10**6 + n, f"other {n}") for n in range(num_rows)]
    tables["peers"] += [(name, day) for _, name in extra_peers]
    tables["checks"] += [(id_, name, "CPP1", day) for id_, name in extra_peers]
    tables["p2p"] += [(id_, id_, name, "Success", 0) for id_, name in extra_peers]
    tables[LEDGER] += [(id_, name, name, 1) for id_, name in extra_peers]
    store = open_store(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "store")
    )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffled_rows(spark) as rows_per_stage:
        apply_calls(store, make_df(spark, tables["write_calls"][:30], "write_calls"))
        post_review_events(store, make_df(spark, tables["p2p"][:10], "p2p"), "events")
    assert 0 < max(rows_per_stage) < num_rows / 20
