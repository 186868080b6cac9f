"""Hand-computed results on a tiny dataset covering ties, midnight, duplicates, self-pairs and unmatched rows.

All data, including the malformed CSV lines, is synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from studyhall.cli import JOBS
from tests.helpers import assert_same_rows, collect_rows, write_tables

JAN_30, JAN_31, FEB_1, FEB_2, APR_1 = (
    date(2024, *day) for day in [(1, 30), (1, 31), (2, 1), (2, 2), (4, 1)]
)

RECORDS = [
    ("peers", "nickname,birthday"),
    ("peers", "ann,2000-01-01"),
    ("peers", '"",'),
    ("peers", ","),
    ("peers", "eve,never"),
    ("p2p", "+050,404,eve,start,09:00:00"),
    ("p2p", '50,01,"","",09:00:00'),
    ("p2p", "51,,Ann,,09:00:00"),
    ("time_tracking", "1,NULL,2025-01-01,09:00:00, +03"),
    ("time_tracking", "99,,2025-01-01,09:00:00"),
]

TABLES = {
    "peers": [
        ("ann", date(2000, 1, 5)),
        ("bo", date(2000, 2, 29)),
        ("cy", date(1970, 1, 1)),
        ("di", date(2001, 7, 7)),
    ],
    "tasks": [
        ("C1", None, 100),
        ("C2", "C1", 200),
        ("D1", "C2", 50),
        ("intro", None, 10),
        ("L1", "L1", 5),
    ],
    "checks": [
        (1, "ann", "C1", JAN_30),
        (2, "ann", "C1", JAN_31),
        (3, "ann", "C2", JAN_31),
        (4, "bo", "C2", JAN_31),
        (5, "bo", "C1", FEB_1),
        (6, "cy", "D1", APR_1),
        (7, "ann", "C1", APR_1),
        (8, "cy", "intro", APR_1),
    ],
    "p2p": [
        (1, 1, "bo", "Start", 100),
        (2, 1, "bo", "Failure", 400),
        (3, 2, "cy", "Start", 86_000),
        (4, 2, "cy", "Success", 200),
        (5, 3, "cy", "Start", 85_000),
        (6, 3, "cy", "Success", 86_000),
        (7, 4, "bo", "Success", 50),
        (8, 4, "ann", "Failure", 60),
        (9, 5, "cy", "Start", 199),
        (10, 5, "cy", "Start", 0),
        (11, 5, "cy", "Success", 300),
        (12, 6, "ann", "Start", 0),
    ],
    "verter": [
        (1, 2, "Success", 0),
        (2, 3, "Failure", 0),
        (3, 3, "Success", 1),
        (4, 6, "Start", 0),
    ],
    "xp": [(1, 2, 90), (2, 2, 101), (3, 4, -9), (4, 5, 110)],
    "transferred_points": [
        (1, "ann", "bo", 5),
        (2, "ann", "bo", 5),
        (3, "cy", "cy", 7),
    ],
    "friends": [(1, "ann", "bo"), (2, "bo", "ann"), (3, "cy", "cy")],
    "recommendations": [
        (1, "bo", "cy"),
        (2, "bo", "di"),
        (3, "bo", "ann"),
        (4, "bo", "ann"),
        (5, "cy", "cy"),
    ],
    "time_tracking": [
        (1, "ann", JAN_30, 100, 1),
        (2, "ann", JAN_30, 86_000, 1),
        (3, "ann", FEB_1, 600, 2),
        (4, "bo", JAN_31, 10, 2),
        (5, "bo", FEB_1, 199, 1),
        (6, "bo", FEB_1, 700, 2),
        (7, "bo", FEB_2, 43_200, 1),
        (8, "bo", FEB_2, 43_200, 2),
        (9, "cy", JAN_30, 32_400, 1),
        (10, "cy", FEB_1, 600, 1),
        (11, "cy", FEB_1, 650, 2),
        (12, "cy", date(2024, 12, 2), 0, 2),
        (13, "ann", date(2023, 12, 7), 0, 2),
        (14, "bo", FEB_2, 43_200, 2),
    ],
    "csv_lines": [
        (n, table, table, ",", n + 1, text) for n, (table, text) in enumerate(RECORDS)
    ],
}

# Only bo recommends other peers, so bo's score x satisfies x = 0.15 + 0.85 * (4 - x) / 4.
UNRECOMMENDED_RANK = 1 / (1 + 0.85 / 4)

EXPECTED = {
    "check_not_null": [
        (2, "peers", "birthday"),
        (3, "peers", "nickname"),
        (3, "peers", "birthday"),
        (7, "p2p", "check_id"),
        (7, "p2p", "state"),
    ],
    "check_domain": [(5, "p2p", "start"), (6, "p2p", ""), (8, "time_tracking", "3")],
    "check_primary_key": [
        ("peers", "ann", 1, True, 1),
        ("p2p", "50", 2, False, 5),
        ("time_tracking", "1", 1, True, 8),
    ],
    "check_foreign_key": [
        (5, "p2p", "check_id", "404"),
        (5, "p2p", "checking_peer", "eve"),
        (7, "p2p", "checking_peer", "Ann"),
        (8, "time_tracking", "peer", "NULL"),
    ],
    "campus_visits": [
        (13, "ann", date(2023, 12, 7), 0, "no_entry", None, None),
        (1, "ann", JAN_30, 100, "no_exit", None, None),
        (2, "ann", JAN_30, 86_000, "visit", 3, 400 + 86_400 + 600),
        (4, "bo", JAN_31, 10, "no_entry", None, None),
        (5, "bo", FEB_1, 199, "visit", 6, 501),
        (7, "bo", FEB_2, 43_200, "visit", 8, 0),
        (14, "bo", FEB_2, 43_200, "no_entry", None, None),
        (9, "cy", JAN_30, 32_400, "no_exit", None, None),
        (10, "cy", FEB_1, 600, "visit", 11, 50),
        (12, "cy", date(2024, 12, 2), 0, "no_entry", None, None),
    ],
    "campus_time_per_day": [
        ("ann", JAN_30, 400),
        ("ann", JAN_31, 86_400),
        ("ann", FEB_1, 600),
        ("bo", FEB_1, 501),
        ("cy", FEB_1, 50),
    ],
    "campus_peak_occupancy": [(JAN_30, 1, 86_000), (JAN_31, 1, 0), (FEB_1, 2, 199)],
    "review_presence": [
        (1, 1, "ann", 1, True),
        (3, 2, "ann", 2, True),
        (5, 3, "ann", 2, True),
        (9, 5, "bo", 5, True),
        (10, 5, "bo", 4, False),
        (12, 6, "cy", 11, False),
    ],
    "attendance_streaks": [
        ("ann", 1, 1, JAN_30),
        ("bo", 1, 2, FEB_1),
        ("cy", 2, 1, JAN_30),
    ],
    "early_arrival_days": [("ann", 1, 1), ("bo", 1, 2), ("cy", 1, 2)],
    "frequent_exits_in_period": [("bo", 4, 3)],
    "birth_month_early_entries": [("2024-01", 3, 2, 67), ("2024-02", 2, 1, 50)],
    "review_log_audit": [
        *((2, finding) for finding in ("several_awards", "award_above_max")),
        *(
            (4, finding)
            for finding in ("no_start", "several_verdicts", "conflicting_verdicts")
        ),
        *(
            (4, finding)
            for finding in ("several_reviewers", "self_review", "award_on_failure")
        ),
        *((5, finding) for finding in ("several_starts", "award_above_max")),
        *((6, finding) for finding in ("left_open", "autocheck_without_pass")),
        (7, "no_events"),
        (8, "no_events"),
    ],
    "reviewer_scorecard": [("bo", 2, 0.5, 0, 300.0), ("cy", 3, 0.0, 1, 600.0)],
    "reviewer_double_booking": [(2, "cy", 1), (5, "cy", 1)],
    "friend_review_bias": [
        ("C1", "friend", 1, 0, 0.0),
        ("C1", "other", 2, 2, 1.0),
        ("C2", "other", 1, 1, 1.0),
        ("C2", "self", 1, 1, 1.0),
    ],
    "best_recommended_reviewer": [("ann", "cy", 1), ("ann", "di", 1)],
    "reviewer_influence": [
        ("bo", UNRECOMMENDED_RANK),
        *((peer, (4 - UNRECOMMENDED_RANK) / 3) for peer in ("ann", "cy", "di")),
    ],
    "ledger_reconciliation": [("cy", "bo", 1, 2, 1), ("ann", "cy", 0, 1, 1)],
    "points_daily_balance": [
        ("ann", JAN_30, 0, 1, 9),
        ("ann", JAN_31, 0, 2, 7),
        ("ann", APR_1, 1, 0, 8),
        ("bo", JAN_30, 1, 0, -9),
        ("bo", FEB_1, 0, 2, -11),
        ("cy", JAN_31, 2, 0, 2),
        ("cy", FEB_1, 2, 0, 4),
        ("cy", APR_1, 0, 1, 3),
    ],
    "xp_leaderboard": [
        ("ann", 1, 101, 1),
        ("bo", 2, 101, 1),
        ("cy", 0, 0, 3),
        ("di", 0, 0, 3),
    ],
    "check_outcomes": [
        (1, "ann", "C1", JAN_30, "failed", "none", "failed", None),
        (2, "ann", "C1", JAN_31, "passed", "passed", "passed", 191),
        (3, "ann", "C2", JAN_31, "passed", "failed", "failed", None),
        (4, "bo", "C2", JAN_31, "failed", "none", "failed", -9),
        (5, "bo", "C1", FEB_1, "passed", "none", "passed", 110),
        (6, "cy", "D1", APR_1, "open", "open", "pending", None),
        (7, "ann", "C1", APR_1, "none", "none", "pending", None),
        (8, "cy", "intro", APR_1, "none", "none", "pending", None),
    ],
    "block_completion": [("C", "ann", JAN_31), ("C", "bo", FEB_1)],
    "task_funnel": [
        ("task", "C1", 4, 2, 2, 2, 2),
        ("task", "C2", 2, 2, 2, 0, 0),
        ("task", "D1", 1, 1, 0, 0, 0),
        ("task", "intro", 1, 1, 0, 0, 0),
        ("task", "L1", 0, 0, 0, 0, 0),
        ("block", "C", 6, 2, 4, 2, 2),
        ("block", "D", 1, 1, 0, 0, 0),
        ("block", "(none)", 1, 1, 0, 0, 0),
        ("block", "L", 0, 0, 0, 0, 0),
        ("all", "all", 8, 3, 4, 2, 2),
    ],
    "peer_transcript": [
        ("ann", "C1", 3, JAN_30, JAN_31, 2, 101),
        ("ann", "C2", 1, JAN_31, None, None, None),
        ("bo", "C2", 1, JAN_31, None, None, -9),
        ("bo", "C1", 1, FEB_1, FEB_1, 1, 110),
        ("cy", "D1", 1, APR_1, None, None, None),
        ("cy", "intro", 1, APR_1, None, None, None),
    ],
    "peer_profile": [
        ("ann", 4, 191, 1, 10, 1, 1, 3, APR_1),
        ("bo", 2, 101, 2, -10, 1, 0, 3, FEB_2),
        ("cy", 2, 0, 3, 0, 0, 1, 3, date(2024, 12, 2)),
        ("di", 0, 0, 0, 0, 0, 1, 0, None),
    ],
    "cohort_retention": [
        ("2024-01", 0, 2, 2, 1.0),
        ("2024-01", 1, 1, 2, 0.5),
        ("2024-01", 3, 1, 2, 0.5),
        ("2024-04", 0, 1, 1, 1.0),
    ],
    "prerequisite_violations": [
        (4, "bo", "C2", "C1", FEB_1),
        (6, "cy", "D1", "C2", None),
    ],
    "unlocked_tasks": [
        ("ann", "C2", 1),
        ("ann", "intro", 0),
        ("bo", "D1", 0),
        ("bo", "intro", 0),
        ("cy", "C1", 0),
        ("cy", "intro", 1),
        ("di", "C1", 0),
        ("di", "intro", 0),
    ],
    "remaining_prerequisites": [
        ("ann", "D1", 2, 250, "C2"),
        ("bo", "D1", 1, 50, "D1"),
        ("cy", "D1", 3, 350, "C1"),
        ("di", "D1", 3, 350, "C1"),
        *((peer, "intro", 1, 10, "intro") for peer in ("ann", "bo", "cy", "di")),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(name: str) -> list[tuple]:
        return collect_rows(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in (*EXPECTED, "table_scan")}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_table_scan_counts_nulls_separately_from_distinct_values(results):
    counts = {row[:2]: row[2:] for row in results["table_scan"].result()}
    assert len(counts) == 36
    assert counts["tasks", "parent_task"] == (5, 2, 3) and counts["checks", "date"] == (
        8,
        0,
        4,
    )
    assert counts["time_tracking", "state"] == (14, 0, 2) and counts[
        "transferred_points", "points_amount"
    ] == (3, 0, 2)


def test_invariants_hold_on_edge_case_data(spark, odd_dir):
    def sum_by_key(job: str, key: str, value_expr: str) -> dict:
        rows = collect_rows(
            JOBS[job](spark, odd_dir)
            .selectExpr(key, f"{value_expr} AS value")
            .groupBy(key)
            .sum("value")
        )
        return {key: value for key, value in rows if value}

    swipe_ids_df = (
        JOBS["campus_visits"](spark, odd_dir)
        .selectExpr("explode(array(id, exit_id))")
        .dropna()
    )
    assert_same_rows(
        swipe_ids_df,
        collect_rows(
            spark.read.parquet(f"{odd_dir}/time_tracking.parquet").select("id")
        ),
    )
    assert sum_by_key("campus_time_per_day", "peer", "seconds") == sum_by_key(
        "campus_visits", "peer", "seconds"
    )
    assert not sum_by_key("points_daily_balance", "date", "earned - paid")
    assert all(
        count % 2 == 0
        for count in sum_by_key(
            "reviewer_double_booking", "checking_peer", "overlapping"
        ).values()
    )
    funnel_violation = (
        "attempts < review_passed OR review_passed < passed OR passed < awarded"
    )
    assert not sum_by_key("task_funnel", "label", f"int({funnel_violation})")
    assert not sum_by_key(
        "cohort_retention", "cohort", "int(months_after = 0 AND retention != 1)"
    )


@pytest.mark.parametrize(
    ("name", "repeated"),
    [
        ("xp_leaderboard", ["xp"]),
        ("check_outcomes", ["p2p", "verter"]),
        ("friend_review_bias", ["friends"]),
    ],
)
def test_duplicate_rows_do_not_change_result(spark, tmp_path, name, repeated):
    with_duplicates = {
        table: [*TABLES[table], *((id_ + 100, *rest) for id_, *rest in TABLES[table])]
        for table in repeated
    }
    assert_same_rows(
        JOBS[name](spark, write_tables(tmp_path, **TABLES | with_duplicates)),
        EXPECTED[name],
    )
