"""Tests that sketch estimates stay within their stated error bounds and that sampling is unbiased."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from studyhall.definitions import load_reference_sql
from studyhall.reports import estimates, experience, jobs
from studyhall.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_rows,
    query_duckdb,
    collect_rows,
    settings,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_peers(spark, folder):
    peers_by_day = defaultdict(set)
    for _, peer, day, _, _ in load_rows(folder, "time_tracking"):
        peers_by_day[day].add(peer)
    actual = collect_rows(jobs.active_peers_approx(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(peers_by_day)
    for day, daily, monthly in actual:
        monthly_peers = set().union(
            *(
                peers
                for other_day, peers in peers_by_day.items()
                if 0 <= (day - other_day).days < 30
            )
        )
        assert (daily, monthly) == pytest.approx(
            (len(peers_by_day[day]), len(monthly_peers)), rel=0.05
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    swipes_df = spark.range(90_000).selectExpr(
        "string(id) AS peer", "DATE '2024-01-01' + int(id % 3) AS date"
    )
    actual = sorted(collect_rows(estimates.active_peers_approx(swipes_df, 2)))
    assert [row[2] for row in actual] == pytest.approx(
        [30_000, 60_000, 60_000], rel=0.05
    )
    assert_same_rows(
        estimates.active_peers_approx(swipes_df.union(swipes_df).repartition(3), 2),
        actual,
    )


def test_block_overlap(spark, folder):
    blocks_sql = load_reference_sql("reports", "title_blocks")
    query = f"SELECT block, list(peer) FROM checks JOIN ({blocks_sql}) USING (task) WHERE block NOTNULL GROUP BY 1"
    peers_by_block = {
        block: set(members) for block, members in query_duckdb(folder, query)[1]
    }
    actual = collect_rows(jobs.block_overlap_approx(spark, folder))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(peers_by_block), 2)
    )
    for first, second, union_size, overlap_size in actual:
        exact = len(peers_by_block[first] | peers_by_block[second]), len(
            peers_by_block[first] & peers_by_block[second]
        )
        assert (union_size, overlap_size) == pytest.approx(
            exact, abs=0.05 * exact[0]
        ) and 0 <= overlap_size <= union_size


def test_block_overlap_in_sketch_estimation_mode(spark):
    block_a_df = spark.range(0, 300_000).selectExpr(
        "string(id) AS peer", "'A1' AS task"
    )
    block_b_df = spark.range(200_000, 400_000).selectExpr(
        "string(id) AS peer", "'B1' AS task"
    )
    ((_, _, union_size, overlap_size),) = collect_rows(
        estimates.block_overlap_approx(block_a_df.union(block_b_df))
    )
    assert (union_size, overlap_size) == pytest.approx((400_000, 100_000), abs=20_000)


def test_duration_quantiles(spark, folder):
    reviews_sql = load_reference_sql("reports", "first_events")
    query = f"SELECT task, list(seconds) FROM ({reviews_sql}) JOIN checks ON id = check_id AND seconds >= 0 GROUP BY 1"
    durations = dict(query_duckdb(folder, query)[1])
    actual = collect_rows(jobs.review_duration_quantiles(spark, folder))
    assert_same_rows(
        (row[:2] for row in actual),
        [(task, len(values)) for task, values in durations.items()],
    )
    for task, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(seconds < value for seconds in durations[task]) / count
                <= probability + 0.005
            )
            assert (
                sum(seconds <= value for seconds in durations[task]) / count
                >= probability - 0.005
            )


@pytest.mark.parametrize("per_mille", [1, 20])
def test_heavy_reviewers(spark, folder, per_mille):
    verdict_counts = Counter(
        peer for _, _, peer, state, _ in load_rows(folder, "p2p") if state != "Start"
    )
    expected = [
        (peer, count)
        for peer, count in verdict_counts.items()
        if count * 1_000 >= per_mille * verdict_counts.total()
    ]
    assert_same_rows(
        jobs.heavy_reviewers_approx(spark, folder, per_mille / 1_000), expected
    )


def test_audit_sample_has_exact_sizes_and_is_independent_of_partitioning(spark, folder):
    eligible = query_duckdb(
        folder,
        "SELECT id, task, peer FROM checks WHERE id IN (SELECT check_id FROM xp)",
    )[1]
    eligible_counts = Counter(task for _, task, _ in eligible)
    sample = collect_rows(jobs.review_audit_sample(spark, folder, size=5))
    assert Counter(row[1] for row in set(sample)) == {
        task: min(count, 5) for task, count in eligible_counts.items()
    }
    assert set(sample) <= {(*check, eligible_counts[check[1]]) for check in eligible}

    checks_df, xp_df = read_tables(spark, folder, "checks", "xp")
    assert_same_rows(
        experience.review_audit_sample(
            checks_df.repartition(7), xp_df.union(xp_df), size=5, seed=1
        ),
        sample,
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "4"}):
        assert_same_rows(
            experience.review_audit_sample(checks_df, xp_df, size=5, seed=1), sample
        )


def test_audit_sample_is_uniform(spark):
    checks_df = make_df(
        spark,
        [(n, "ann", f"T{n // 4}", date(2024, 1, 1)) for n in range(4_000)],
        "checks",
    )
    xp_df = checks_df.selectExpr("id AS check_id")
    samples = [
        {
            row[0]
            for row in collect_rows(
                experience.review_audit_sample(checks_df, xp_df, 1, seed)
            )
        }
        for seed in (1, 2)
    ]
    assert list(Counter(n % 4 for n in samples[0]).values()) == pytest.approx(
        [250] * 4, abs=55
    )
    assert len(samples[0] & samples[1]) == pytest.approx(250, abs=55)
