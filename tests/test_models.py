"""Test model accuracy on held-out data, absence of data leakage, and handling of edge-case and empty tables."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from studyhall.definitions import discover_jobs, load_reference_sql
from studyhall.models import difficulty, jobs, recommender, segments
from studyhall.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_rows,
    load_tables,
    query_duckdb,
    collect_rows,
    write_tables,
)

CUTOFF = date(2024, 10, 1)
OUTCOMES_SQL = f"""
    SELECT check_id, peer, task, verdict = 'Failure' AS failed, date
    FROM ({load_reference_sql("reports", "first_events")}) JOIN checks ON id = check_id
"""
REVIEW_PAIRS_SQL = """
    SELECT DISTINCT peer, checking_peer FROM p2p JOIN checks ON checks.id = check_id
    WHERE state <> 'Start' AND peer <> checking_peer
"""


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("name", discover_jobs(jobs))
def test_jobs_handle_empty_tables(spark, empty_dir, name):
    assert discover_jobs(jobs)[name](spark, empty_dir).count() == (
        672 if name == "campus_entries_forecast" else 0
    )


def test_review_failure_model_is_accurate_and_reproducible_after_reload(
    spark, medium_dir, tmp_path
):
    actual = collect_rows(
        jobs.review_failure_model(spark, medium_dir, output_dir=str(tmp_path))
    )
    expected = query_duckdb(
        medium_dir,
        f"SELECT check_id, failed FROM ({OUTCOMES_SQL}) WHERE date >= '{CUTOFF}'",
    )[1]
    assert_same_rows((row[:2] for row in actual), expected)
    _, failed, probabilities = zip(*actual)
    assert area_under_curve(failed, probabilities) >= 0.70
    assert np.mean(probabilities) == pytest.approx(np.mean(failed), abs=0.05)
    assert_same_rows(
        jobs.review_failure_model(
            spark, medium_dir, saved_model=str(tmp_path / "review_failure")
        ),
        actual,
    )


def test_dropout_risk_model_is_accurate_and_reproducible_after_reload(
    spark, medium_dir, tmp_path
):
    actual = collect_rows(
        jobs.dropout_risk_model(spark, medium_dir, output_dir=str(tmp_path))
    )
    query = f"""
        SELECT peer, NOT bool_or(date - DATE '{CUTOFF}' BETWEEN 0 AND 89)
        FROM (FROM checks UNION ALL BY NAME FROM time_tracking)
        GROUP BY peer HAVING bool_or(DATE '{CUTOFF}' - date BETWEEN 1 AND 90)
    """
    assert_same_rows((row[:2] for row in actual), query_duckdb(medium_dir, query)[1])
    _, dropped_out, risks = zip(*actual)
    assert area_under_curve(dropped_out, risks) >= 0.80
    assert_same_rows(
        jobs.dropout_risk_model(
            spark, medium_dir, saved_model=str(tmp_path / "dropout_risk")
        ),
        actual,
    )


@pytest.mark.parametrize(
    "job",
    [jobs.review_failure_model, jobs.dropout_risk_model, jobs.campus_entries_forecast],
)
def test_predictions_ignore_data_on_or_after_cutoff(spark, odd_dir, tmp_path, job):
    tables = load_tables(odd_dir)
    holdout_ids = {check[0] for check in tables["checks"] if check[3] >= CUTOFF}
    flipped_state = {"Start": "Start", "Success": "Failure", "Failure": "Success"}
    tables["p2p"] = [
        (*e[:3], flipped_state[e[3]], 7) if e[1] in holdout_ids else e
        for e in tables["p2p"]
    ]
    tables["time_tracking"] = [
        swipe for swipe in tables["time_tracking"] if swipe[2] < CUTOFF
    ]

    original_df, modified_df = (
        job(spark, path, str(CUTOFF))
        for path in (odd_dir, write_tables(tmp_path, **tables))
    )
    label_col = original_df.columns[-2]
    assert (
        original_df.filter(f"{original_df.columns[-1]} >= 0").count()
        == original_df.count()
        > 0
    )
    assert_same_rows(
        modified_df.drop(label_col), collect_rows(original_df.drop(label_col))
    )


def exact_pass_probabilities(outcomes: list[tuple]) -> dict[tuple, tuple]:
    """Return the outcome count and pass probability of each peer and task, fitted jointly with Newton's method."""
    counts = Counter(
        key for peer, task, _ in outcomes for key in (("peer", peer), ("task", task))
    )
    column_index = {key: n for n, key in enumerate(counts)}
    design = np.zeros((len(outcomes), len(counts)))
    for n, (peer, task, _) in enumerate(outcomes):
        design[n, [column_index["peer", peer], column_index["task", task]]] = 1
    passed, weights = np.array([not failed for *_, failed in outcomes]), np.zeros(
        len(counts)
    )
    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(counts)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - passed) + weights
        )
    return {
        key: (counts[key], 1 / (1 + np.exp(-weights[n])))
        for key, n in column_index.items()
    }


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "lopsided"])
def test_difficulties_and_abilities_converge_to_optimum(spark, request, data):
    if data == "lopsided":
        outcomes = [("grinder", "wall", True)] * 5_000 + [
            ("ace", "stroll", False)
        ] * 900
        outcomes += [("even", "toss", n % 3 == 0) for n in range(3_000)] + [
            ("ace", "wall", False),
            ("x", "y", True),
        ]
    else:
        outcomes = query_duckdb(
            request.getfixturevalue(data),
            f"SELECT peer, task, failed FROM ({OUTCOMES_SQL})",
        )[1]
    actual_df = difficulty.fit_abilities_and_difficulties(
        make_df(spark, outcomes, "peer string, task string, failed boolean")
    )
    expected = {
        key: pytest.approx(value, rel=0.003)
        for key, value in exact_pass_probabilities(outcomes).items()
    }
    assert {row[:2]: row[2:] for row in collect_rows(actual_df)} == expected


def test_recommender_hit_rate_beats_popularity_baseline(spark, medium_dir):
    train_pairs = set(
        query_duckdb(medium_dir, f"{REVIEW_PAIRS_SQL} AND date < '{CUTOFF}'")[1]
    )
    holdout_pairs = set(
        query_duckdb(medium_dir, f"{REVIEW_PAIRS_SQL} AND date >= '{CUTOFF}'")[1]
    )
    by_popularity = [
        name
        for name, _ in sorted(
            Counter(name for _, name in train_pairs).items(),
            key=lambda x: (-x[1], x[0]),
        )
    ]
    baseline = [
        (peer, name)
        for peer in dict(train_pairs)
        for name in [
            n for n in by_popularity if n != peer and (peer, n) not in train_pairs
        ][:5]
    ]
    suggested = [
        (peer, name)
        for peer, _, name in collect_rows(jobs.reviewer_recommender(spark, medium_dir))
    ]
    assert len(set(suggested) - train_pairs) == len(baseline)
    assert len(dict(holdout_pairs & set(suggested))) >= 1.5 * len(
        dict(holdout_pairs & set(baseline))
    )


@pytest.mark.parametrize("count", [3, 50])
def test_suggestions_match_brute_force_ranking(spark, odd_dir, count):
    interactions_df = recommender.count_review_interactions(
        *read_tables(spark, odd_dir, "checks", "p2p")
    )
    pairs = set(query_duckdb(odd_dir, REVIEW_PAIRS_SQL)[1])
    group_by_peer = dict(collect_rows(recommender.assign_study_groups(interactions_df)))
    popularity = Counter(name for _, name in pairs)
    votes = Counter((group_by_peer[peer], name) for peer, name in pairs)
    expected = []
    for peer in dict(pairs):
        ranked = sorted(
            (
                -votes[group_by_peer[peer], name] - ((name, peer) in pairs),
                -popularity[name],
                name,
            )
            for name in popularity
            if name != peer and (peer, name) not in pairs
        )
        expected += [
            (peer, rank, name) for rank, (*_, name) in enumerate(ranked[:count], 1)
        ]
    assert_same_rows(recommender.suggest_reviewers(interactions_df, count), expected)


def test_segments_explain_most_variance_and_are_deterministic(
    spark, medium_dir, tmp_path
):
    entries = defaultdict(lambda: np.zeros(8))
    for _, peer, _, time, state in load_rows(medium_dir, "time_tracking"):
        entries[peer][time // 10_800] += state == 1
    actual = collect_rows(
        jobs.attendance_segments(spark, medium_dir, output_dir=str(tmp_path))
    )
    assert {row[:2] for row in actual} == {
        (peer, slots.sum()) for peer, slots in entries.items() if slots.sum() >= 10
    }

    profiles = np.array([entries[peer] / count for peer, count, _ in actual])
    labels = np.array([segment for *_, segment in actual])
    inertia = 0.0
    for segment, size, centroid in collect_rows(
        spark.read.parquet(str(tmp_path / "attendance_segments"))
    ):
        members = profiles[labels == segment]
        assert size == len(members) and centroid == pytest.approx(members.mean(axis=0))
        inertia += ((members - centroid) ** 2).sum()
    assert set(labels) == {0, 1, 2, 3}
    assert inertia <= 0.2 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    repartitioned_df = segments.arrival_profiles(
        *read_tables(spark, medium_dir, "time_tracking"), 10
    ).repartition(5)
    assert_same_rows(
        segments.assign_segments(repartitioned_df, 4).drop("profile"), actual
    )


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(
    spark, tmp_path
):
    arrivals = (
        [("lark", 20_000)] * 10
        + [("early", 19_000)] * 30
        + [("owl", 80_000)] * 10
        + [("rare", 0)] * 9
    )
    swipes = [(n, peer, CUTOFF, time, 1) for n, (peer, time) in enumerate(arrivals)]
    actual_df = jobs.attendance_segments(
        spark, write_tables(tmp_path, time_tracking=swipes)
    )
    assert_same_rows(actual_df, [("lark", 10, 0), ("early", 30, 0), ("owl", 10, 1)])


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    swipes = load_rows(medium_dir, "time_tracking")
    entries = Counter(
        (day, time // 3600) for *_, day, time, state in swipes if state == 1
    )
    hours = [
        (date(2024, 12, 4) + timedelta(n), hour)
        for n in range(28)
        for hour in range(24)
    ]
    forecast_rows = sorted(
        collect_rows(jobs.campus_entries_forecast(spark, medium_dir))
    )
    assert [row[:3] for row in forecast_rows] == [
        (*hour, entries[hour]) for hour in hours
    ]
    baseline = [entries[day - timedelta(7), hour] for day, hour in hours[:168]] * 4
    actual, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert (
        forecast.min() >= 0
        and np.abs(forecast - actual).sum() < 0.85 * np.abs(baseline - actual).sum()
    )


def test_colluding_pair_ranks_above_lenient_reviewer(spark, tmp_path):
    rng = random.Random(5)
    honest_peers = [f"peer{n}" for n in range(15)]
    reviews = [
        (*rng.sample([*honest_peers, "mick", "mack"], 2), rng.random() < 0.6, 1_500)
        for _ in range(900)
    ]
    reviews += [("mentor", peer, True, 1_500) for peer in honest_peers * 8] + [
        ("mick", "mick", True, 1)
    ] * 20
    reviews += [("mick", "mack", True, 60), ("mack", "mick", True, 90)] * 6
    data_dir = write_tables(
        tmp_path,
        checks=[(n, peer, "T1", CUTOFF) for n, (_, peer, _, _) in enumerate(reviews)],
        p2p=[
            event
            for n, (reviewer, _, passed, seconds) in enumerate(reviews)
            for event in [
                (2 * n, n, reviewer, "Start", 0),
                (2 * n + 1, n, reviewer, "Success" if passed else "Failure", seconds),
            ]
        ],
    )
    ranked = jobs.collusion_risk_score(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in ranked] == list(
        range(1, len({r[:2] for r in reviews if r[0] != r[1]}) + 1)
    )
    assert {(row.checking_peer, row.checked_peer) for row in ranked[:2]} == {
        ("mick", "mack"),
        ("mack", "mick"),
    }
    assert ranked[1].risk_score > 2 * ranked[2].risk_score
