"""Test that typed inserts and file imports enforce all constraints, match row-by-row insertion and are idempotent."""

from datetime import date

import pytest

from studyhall.operators.integrity import IntegrityError
from studyhall.plans import inserting, jobs
from studyhall.plans.badge_log import store_badge_events
from studyhall.plans.inserting import INSERT_LOG, REFUSED_ROWS, insert_rows
from studyhall.reports.table_functions import register_table_functions
from studyhall.schema import LEDGER, TABLES
from studyhall.sources import folders
from studyhall.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    append_file,
    make_df,
    load_tables,
    collect_rows,
    write_tables,
)
from tests.one_by_one import ReferenceSchool, extract_candidate_rows

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)
INITIAL_LEDGER = [(1, "bo", "ann", 3), (2, "bo", "ann", 4)]


def make_unchecked_rows(*rows: tuple[str, tuple]) -> list[tuple]:
    return [
        (i, table, *(row if name == table else None for name in TABLES))
        for i, (table, row) in enumerate(rows)
    ]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    data_dir = write_tables(
        tmp_path / "data",
        peers=[("ann", DAY), ("bo", DAY)],
        tasks=[("T1", None, 9)],
        checks=[(1, "ann", "T1", DAY), (2, "ann", "T1", DAY)],
        transferred_points=INITIAL_LEDGER,
    )
    seeded_store = Store(spark, str(tmp_path / "store"), data_dir)
    seeded_store.commit({})
    return seeded_store


def test_feed_insert_matches_row_by_row_reference_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = load_tables(odd_dir)
    store_dir = str(tmp_path)
    reference = ReferenceSchool(tables)
    expected = reference.insert_offers(tables["unchecked_rows"])

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "create_text", raise_interrupt)
        jobs.guarded_insert(spark, odd_dir, store_dir)
    for _ in range(2):
        assert_same_rows(jobs.guarded_insert(spark, odd_dir, store_dir), expected)

    store = Store(spark, store_dir)
    for table in TABLES:
        assert_same_rows(store[table], reference.rows(table))
    reasons = {
        row_id: outcome
        for row_id, _, outcome, _ in expected
        if outcome != inserting.INSERTED
    }
    assert_same_rows(
        [
            (row.row_id, tuple(row[row.table_name]), row.reason)
            for row in store[REFUSED_ROWS].collect()
        ],
        [
            (n, row, reasons[n])
            for _, n, row in extract_candidate_rows(tables["unchecked_rows"])
            if n in reasons
        ],
    )


def test_incremental_feed_insert_returns_expected_outcomes(spark, store):
    cases = [
        ("xp", (1, 3, 5), "several_verdicts", None),
        ("xp", (1, 9, 5), "missing_parent", None),
        ("xp", (1, 1, 9), "inserted", None),
        ("xp", (1, 1, 10), "above_max", None),
        ("xp", (1, 9, 5), "duplicate_key", None),
        ("p2p", (9, 3, "ann", "Success", 0), "inserted", 1),
        ("p2p", (8, 3, "ann", "Start", 0), "inserted", 2),
        ("p2p", (7, 1, "bo", "Start", 0), "inserted", 3 + 4 + 10 + 3),
        ("p2p", (7, 1, "bo", "Start", 0), "duplicate_key", None),
        ("p2p", (6, 3, "ann", "Failure", 0), "inserted", 2),
        (LEDGER, (20, "bo", "ann", 10), "inserted", None),
        ("checks", (3, "", "itself", DAY), "inserted", None),
        ("tasks", ("early", "itself", 1), "missing_parent", None),
        ("tasks", ("itself", "itself", 9), "inserted", None),
        ("tasks", ("early", "itself", 2), "inserted", None),
        ("peers", ("", DAY), "inserted", None),
        ("p2p", (5, 2, "bo", "Success", 0), "inserted", 20),
    ]
    feed = make_unchecked_rows(*(case[:2] for case in cases))
    expected = [
        (i, table, outcome, points)
        for i, (table, _, outcome, points) in enumerate(cases)
    ]
    assert_same_rows(
        inserting.insert_feed(store, make_df(spark, feed[:-1], "unchecked_rows")),
        expected[:-1],
    )
    assert_same_rows(
        inserting.insert_feed(store, make_df(spark, feed, "unchecked_rows")), expected
    )
    updated_ledger = [(1, "bo", "ann", 4), (2, "bo", "ann", 5), (20, "bo", "ann", 11)]
    assert_same_rows(store[LEDGER], [*updated_ledger, (21, "ann", "", 2)])
    assert store[INSERT_LOG].count() == len(cases)


def test_invalid_row_aborts_batch_and_existing_session_sees_only_committed_writes(
    spark, store, tmp_path
):
    reader_session = spark.newSession()
    query = "SELECT sum(points_amount) FROM points_pair_net()"
    register_table_functions(reader_session, store.location)
    start_row = (1, 1, "bo", "Start", 0)
    with pytest.raises(IntegrityError, match="1 row.* xp .* id 4: above_max"):
        inserting.insert_feed(
            store,
            make_df(
                spark,
                make_unchecked_rows(("p2p", start_row), ("xp", (4, 1, 10))),
                "unchecked_rows",
            ),
            False,
        )
    assert store["p2p"].isEmpty() and collect_rows(reader_session.sql(query)) == [(7,)]

    append_file(tmp_path, "p2p", [start_row])
    for _ in range(2):
        outcomes_df = jobs.guarded_insert(
            spark,
            store.location,
            store.location,
            False,
            "p2p",
            f"{tmp_path}/p2p.parquet",
        )
        assert collect_rows(outcomes_df.drop("row_id")) == [("p2p", "inserted", 9)]
    assert collect_rows(reader_session.sql(query)) == [(9,)]


def test_typed_rows_are_appended_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    insert_rows(
        store, "peers", make_df(spark, [("", DAY), ("NULL", DAY)], "peers"), "first"
    )
    with pytest.raises(IntegrityError, match="duplicate_key"):
        insert_rows(
            store,
            "peers",
            make_df(spark, [("new", DAY), ("new", DAY)], "peers"),
            "second",
        )
    assert_same_rows(store["peers"], [("", DAY), ("NULL", DAY)])

    events = [
        (1, "", DAY, 5, 1),
        (1, "", DAY, 6, 2),
        (2, "?", DAY, 5, 1),
        (3, "", DAY, 86_400, 1),
        (4, "", None, 5, 3),
    ]
    insert_rows(
        store,
        "time_tracking",
        make_df(spark, events, "time_tracking"),
        "third",
        quarantine=True,
    )
    assert collect_rows(store["time_tracking"]) == events[:1]
    rejected_rows = store[REFUSED_ROWS].orderBy("reason").collect()
    assert [row.reason for row in rejected_rows] == [
        "bad_value",
        "duplicate_key",
        "missing_parent",
        "missing_value",
    ]
    assert '"time":86400' in rejected_rows[0].as_offered


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        ((1, "ann", NEXT_DAY, 0, 1), "id 1: duplicate_key"),
        ((2, "bo", DAY, 0, 1), "id 2: duplicate_key"),
        ((3, "stranger", DAY, 0, 1), "id 3: missing_parent"),
        ((3, "ann", DAY, 0, 7), "id 3: bad_state"),
        ((3, "ann", None, 0, 1), "id 3: missing_value"),
    ],
)
def test_badge_log_rejects_batch_with_invalid_row(spark, store, broken, reason):
    existing_row = (1, "ann", DAY, 0, 1)
    valid_row = (2, "bo", DAY, 0, 1)
    store_badge_events(store, make_df(spark, [existing_row], "time_tracking"))
    with pytest.raises(IntegrityError, match=f"1 row.*{reason}"):
        store_badge_events(
            store, make_df(spark, [existing_row, valid_row, broken], "time_tracking")
        )
    assert collect_rows(Store(spark, store.location)["time_tracking"]) == [existing_row]


@pytest.mark.parametrize("quarantine", [False, True])
def test_import_file_with_bookkeeping_updates_ledger_and_rejects_invalid_xp(
    spark, store, tmp_path, quarantine
):
    def write_and_import_csv(
        table: str, *records: str, bookkeeping: bool = True
    ) -> None:
        (path := tmp_path / f"{table}-{bookkeeping}.csv").write_text(
            "\n".join(["", *records])
        )
        jobs.import_file(
            spark,
            store.location,
            table,
            str(path),
            ",",
            quarantine,
            store.location,
            bookkeeping,
        )
        store.refresh()

    for _ in range(2):
        write_and_import_csv("p2p", "9,1,bo,Start,09:00:00", "8,2,ann,Failure,10:00:00")
    assert_same_rows(
        store[LEDGER], [(1, "bo", "ann", 4), (2, "bo", "ann", 5), (3, "ann", "ann", 1)]
    )
    if quarantine:
        write_and_import_csv("xp", "1,2,5", "1,1,5")
        assert collect_rows(store["refused_records"].select("line_text", "reason")) == [
            ("1,2,5", "review_failed")
        ]
    else:
        with pytest.raises(IntegrityError, match="line 3: review_failed"):
            write_and_import_csv("xp", "1,1,5", "2,2,5")
        write_and_import_csv("xp", "2,2,5", bookkeeping=False)
    assert collect_rows(store["xp"]) == [(1, 1, 5) if quarantine else (2, 2, 5)]


def test_append_rows_with_bookkeeping_updates_ledger(spark, store, tmp_path):
    lines = [
        (1, "events", "p2p", ",", 2, "9,1,bo,Start,09:00:00"),
        (2, "events", "p2p", ",", 3, "9,1,bo,Start,x"),
    ]
    jobs.append_rows(
        spark,
        write_tables(tmp_path / "feed", csv_lines=lines),
        "p2p",
        store.location,
        bookkeeping=True,
    )
    assert_same_rows(
        Store(spark, store.location)[LEDGER], [(1, "bo", "ann", 4), (2, "bo", "ann", 5)]
    )
