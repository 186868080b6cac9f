"""Test the standard reports and the write path against hand-calculated results for a five-peer dataset."""

from datetime import date, datetime

import pytest

from studyhall.plans import jobs as plans
from studyhall.plans.write_path import CALL_LOG, apply_calls
from studyhall.reports import jobs
from studyhall.schema import LEDGER
from studyhall.sources.tables import open_store
from tests.helpers import assert_same_rows, make_df, collect_rows, write_tables


def make_date(month_and_day: str) -> date:
    return date.fromisoformat(f"2023-{month_and_day}")


BIRTHDAYS = {
    "A": "1986-01-01",
    "B": "1999-02-05",
    "C": "2000-03-06",
    "D": "2003-04-18",
    "E": "2005-04-23",
}

# Title, prerequisite, maximum XP and the expected number of prerequisites.
CURRICULUM = [
    ("C2", None, 250, 0),
    ("C3", "C2", 500, 1),
    ("C4", "C2", 300, 1),
    ("C5", "C4", 350, 2),
    ("C6", "C5", 200, 3),
    ("C7", "C6", 500, 4),
    ("C8", "C7", 750, 5),
    ("DO1", "C3", 300, 2),
    ("DO2", "DO1", 250, 3),
    ("DO3", "DO2", 350, 4),
    ("SQL1", "C8", 1500, 6),
]

# One check per row: peer, task, day, checking peer, verdict, auto-check verdict and awards.
HISTORY = [
    ("A", "C2", "01-01", "E", "Success", "Failure", []),
    ("A", "C2", "01-02", "C", "Success", "Success", [210, 210]),
    ("B", "C2", "02-01", "D", "Failure", None, []),
    ("B", "C2", "02-02", "C", "Success", "Success", [230]),
    ("A", "C3", "03-01", "C", "Success", "Success", [490]),
    ("A", "C4", "03-10", "B", "Success", "Success", [300]),
    ("A", "C5", "03-10", "C", "Success", "Success", [301]),
    ("A", "C6", "03-10", "D", "Success", "Success", [161]),
    ("A", "C7", "04-10", "E", "Success", "Success", [490]),
    ("A", "C8", "05-10", "B", "Success", "Success", [749]),
    ("A", "DO1", "05-10", "C", "Success", "Success", [270]),
    ("A", "SQL1", "05-10", "B", "Success", "Success", [1450]),
    ("B", "C4", "02-02", "C", "Success", "Success", []),
    ("C", "C4", "02-02", "D", "Success", "Success", []),
]

# Peer, day, and the hours of entry and exit.
VISITS = [
    ("A", "01-01", 7, 17),
    ("B", "02-01", 7, 17),
    ("B", "02-03", 17, 20),
    ("E", "02-05", 6, 12),
    ("E", "02-05", 13, 19),
    ("C", "03-08", 10, 19),
    ("C", "03-08", 20, 21),
    ("C", "04-08", 10, 19),
    ("C", "04-08", 20, 21),
]

POINTS = [
    ("B", "A", 3),
    ("C", "A", 4),
    ("C", "B", 2),
    ("D", "A", 1),
    ("D", "B", 1),
    ("D", "C", 1),
    ("E", "A", 2),
]
BALANCES = [("C", 5), ("D", 3), ("E", 2), ("B", 0), ("A", -10)]


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory) -> str:
    """Build a store from the sample data above, backfill its ledger and return its path."""
    checks, p2p, verter, xp = [], [], [], []
    for check_id, (
        peer,
        task,
        day,
        checking_peer,
        verdict,
        autocheck_verdict,
        awards,
    ) in enumerate(HISTORY, 1):
        checks.append((peer, task, make_date(day)))
        p2p += [(check_id, checking_peer, "Start", 28_800)] * (check_id <= 12)
        p2p.append((check_id, checking_peer, verdict, 30_000))
        verter += [
            (check_id, state, 30_060)
            for state in ("Start", autocheck_verdict)
            if autocheck_verdict
        ]
        xp += [(check_id, amount) for amount in awards]
    swipes = [
        (peer, make_date(day), 3_600 * hours[state - 1], state)
        for peer, day, *hours in VISITS
        for state in (1, 2)
    ]
    swipes += [
        ("C", make_date("10-10"), 33_010, 1),
        ("C", make_date("10-11"), 76_210, 2),
    ]
    tables_without_ids = {
        "checks": checks,
        "p2p": p2p,
        "verter": verter,
        "xp": xp,
        "time_tracking": swipes,
        "friends": ["AB", "BC", "CD", "DE", "EA"],
        "recommendations": ["AE", "AC", "AB", "BC", "BD"],
    }
    base_dir = tmp_path_factory.mktemp("example")
    data_dir = write_tables(
        base_dir / "data",
        peers=[
            (name, date.fromisoformat(birthday)) for name, birthday in BIRTHDAYS.items()
        ],
        tasks=[task[:3] for task in CURRICULUM],
        **{
            name: [(id_, *row) for id_, row in enumerate(rows, 1)]
            for name, rows in tables_without_ids.items()
        },
    )
    plans.ledger_backfill(spark, data_dir, str(base_dir / "store"))
    return str(base_dir / "store")


@pytest.mark.parametrize(
    ("job", "arguments", "expected"),
    [
        (jobs.points_pair_net, [], POINTS),
        (
            jobs.xp_awards,
            [],
            [
                (peer, task, amount)
                for peer, task, *_, awards in HISTORY
                for amount in awards
            ],
        ),
        (jobs.peers_no_exit, ["2023-10-10"], [("C",)]),
        (jobs.peers_no_exit, ["2023-10-11"], []),
        (jobs.points_change, [], BALANCES),
        (jobs.points_change_from_net, [], BALANCES),
        (jobs.block_finishers, ["C"], [("A", make_date("05-10"))]),
        (jobs.block_finishers, ["NONE"], []),
        (
            jobs.friend_recommendations,
            [],
            [(*pair, 1) for pair in "AC AD BC BE CD EB EC".split()],
        ),
        (jobs.block_participation, ["C", "SQL"], [(60, 20, 20, 40)]),
        (jobs.birthday_outcomes, [], [(20, 0)]),
        (jobs.completed_two_not_third, ["C2", "C3", "DO3"], [("A",)]),
        (jobs.completed_two_not_third, ["C2", "C3", "DO1"], []),
        (jobs.task_depth, [], [(title, depth) for title, _, _, depth in CURRICULUM]),
        (
            jobs.lucky_days,
            [2],
            [(make_date("01-02"), 2), (make_date("03-10"), 3), (make_date("05-10"), 3)],
        ),
        (
            jobs.lucky_day_streaks,
            [2],
            [(make_date("03-10"), 3), (make_date("05-10"), 3)],
        ),
        (jobs.top_xp_peer, [], [("A", 4631)]),
        (jobs.early_peers, ["09:00:00", 1], [("A", 1), ("B", 1), ("E", 1)]),
        (jobs.early_peers, ["07:00:00", 1], [("E", 1)]),
        (jobs.frequent_exits, [360, 2, "2023-10-10"], [("C", 2), ("E", 2)]),
        (
            jobs.birth_month_early_share,
            [],
            [("2023-01", 50), ("2023-02", 25), ("2023-03", 25)],
        ),
    ],
)
def test_report_returns_expected_rows(spark, school, job, arguments, expected):
    assert_same_rows(job(spark, school, *arguments), expected)


def test_top_task_per_day_includes_ties(spark, school):
    single_check_rows = {
        (make_date(day), task, 1) for _, task, day, *_ in HISTORY if day != "02-02"
    }
    assert_same_rows(
        jobs.top_task_per_day(spark, school),
        [*single_check_rows, (make_date("02-02"), "C4", 2)],
    )


def test_apply_calls_logs_outcomes_and_updates_tables(spark, school, tmp_path):
    calls = [
        ("review", "D", "B", "C5", "Start", "10:11:00", None, None, None),
        ("review", "D", "B", "C5", "Failure", "10:11:00", None, None, None),
        ("autocheck", "B", None, "C4", "Success", "21:45:00", None, None, None),
        ("autocheck", "D", None, "C5", "Start", "21:45:00", None, None, None),
        *(
            ("award", *[None] * 5, 12, *award)
            for award in [(14, 301), (3, 100), (1, 100), (14, 300), (13, 1)]
        ),
    ]
    store = open_store(spark, school, str(tmp_path))
    apply_calls(
        store,
        make_df(
            spark,
            [(n, datetime(2023, 11, 1), *call) for n, call in enumerate(calls)],
            "write_calls",
        ),
    )

    assert collect_rows(
        store[CALL_LOG].orderBy("seq").select("outcome", "check_id", "row_id")
    ) == [
        ("accepted", 15, 27),
        ("accepted", 15, 28),
        ("accepted", 13, 27),
        ("no_passed_review", None, None),
        ("above_max", 14, None),
        ("review_failed", 3, None),
        ("autocheck_failed", 1, None),
        ("accepted", 14, 12),
        ("duplicate_id", 13, None),
    ]
    assert collect_rows(store["checks"].filter("id > 14")) == [
        (15, "D", "C5", make_date("11-01"))
    ]
    assert_same_rows(store[LEDGER].drop("id"), [*POINTS, ("B", "D", 1)])
