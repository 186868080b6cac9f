"""Test the physical plan properties that let jobs scale to large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from studyhall import lineage
from studyhall.definitions import discover_jobs
from studyhall.operators import joins
from studyhall.reports import jobs, points, social
from studyhall.reports.table_functions import run_sql
from studyhall.session import run_concurrently
from tests.helpers import load_rows, settings, track_shuffled_rows, write_tables

# Simulate a large table with a few megabytes by disabling automatic broadcast joins and lowering skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reports_avoid_cartesian_products_python_udfs_and_unpartitioned_windows(
    spark, small_dir, plan_of
):
    reports = discover_jobs(jobs)
    results = run_concurrently(
        spark, lambda job: job(spark, small_dir), reports.values()
    )
    for name, result_df in zip(reports, results):
        plan = plan_of(result_df)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
        ), name
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        ), name


@pytest.mark.parametrize(
    ("job", "pushed", "columns"),
    [
        (
            jobs.peers_no_exit,
            "EqualTo(date,2023-10-10)",
            "peer:string,date:date,state:int",
        ),
        (
            jobs.frequent_exits,
            "GreaterThan(date,2023-12-07)",
            "peer:string,date:date,state:int",
        ),
        (jobs.early_peers, "LessThan(time,32400)", "peer:string,time:int"),
        (jobs.lucky_days, "EqualTo(state,Success)", "check_id:bigint,state:string"),
        (jobs.completed_two_not_third, "In(task,", "check_id:bigint"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of, job, pushed, columns
):
    plan = plan_of(job(spark, small_dir))
    assert pushed in plan and f"ReadSchema: struct<{columns}>" in plan


def test_lookup_on_aggregate_splits_hot_key_unlike_plain_join(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS load"
    )
    totals_df = skewed_df.groupBy("key").count()

    def get_max_partition_rows(joined_df: DataFrame) -> int:
        partition_ids = joined_df.select(
            spark_partition_id().alias("task"), "load", "count"
        ).toArrow()["task"]
        return max(partition_ids.value_counts().field("counts").to_pylist())

    with settings(spark, LARGE_SCALE_SETTINGS):
        assert get_max_partition_rows(skewed_df.join(totals_df, "key", "left")) > 30_000
        assert (
            get_max_partition_rows(joins.lookup(skewed_df, totals_df, ["key"])) < 9_000
        )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, tmp_path):
    pairs = [("ann", "bo"), ("bo", "ann")] * 1_600 + [("cy", "ann")]
    data_dir = write_tables(
        tmp_path, transferred_points=[(n, *pair, n) for n, pair in enumerate(pairs)]
    )
    ledger_df = spark.read.parquet(f"{data_dir}/transferred_points.parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        for net_df in (
            points.points_pair_net(ledger_df),
            run_sql(spark, data_dir, "SELECT * FROM points_pair_net()"),
        ):
            partition_stats = (
                net_df.groupBy(spark_partition_id())
                .agg(count("*"), F.sum("points_amount"))
                .collect()
            )
            _, counts, sums = zip(*partition_stats)
            assert sum(counts) == 2 * 1_600**2 + 1 and sum(sums) == 3_200
            assert max(counts) < 0.3 * sum(counts)


def test_friend_recommendations_are_unchanged_by_join_tiling(
    spark, odd_dir, monkeypatch
):
    tables = [
        spark.read.parquet(f"{odd_dir}/{name}.parquet")
        for name in ("friends", "recommendations")
    ]
    expected = Counter(social.friend_recommendations(*tables).collect())
    monkeypatch.setattr(joins, "_TILE_SIDE", 2)
    assert Counter(social.friend_recommendations(*tables).collect()) == expected


def test_badge_events_are_partially_aggregated_before_shuffle(spark, small_dir, capsys):
    with settings(spark, LARGE_SCALE_SETTINGS):
        jobs.birth_month_early_share(spark, small_dir).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan parquet [peer")[0]
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]


def test_peers_are_cross_joined_with_target_tasks_not_prerequisites(
    spark, small_dir, monkeypatch
):
    cross_join_sizes = []

    def record_cross_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        cross_join_sizes.append(left_df.count() * right_df.count())
        return joins.for_every(left_df, right_df)

    monkeypatch.setattr("studyhall.reports.curriculum.for_every", record_cross_join)
    assert [jobs.remaining_prerequisites(spark, small_dir).count()] == cross_join_sizes


def test_heavy_reviewers_avoids_rescan_and_single_partition(spark, small_dir, plan_of):
    assert not re.search(
        "Scan parquet|SinglePartition",
        plan_of(jobs.heavy_reviewers_approx(spark, small_dir)),
    )


@pytest.mark.parametrize("job", [jobs.birthday_outcomes, jobs.block_finishers])
def test_selective_reports_filter_events_before_shuffle(spark, medium_dir, job):
    with track_shuffled_rows(spark) as counts:
        assert job(spark, medium_dir).collect()
    assert max(counts) < len(load_rows(medium_dir, "checks")) / 10


def test_distinct_integer_counts_are_exact_and_shuffled_as_bitmaps(spark, tmp_path):
    ids = [-(2**63), *range(-3_200, 3_200), 2**40, 2**63 - 1]
    data_dir = write_tables(
        tmp_path, xp=[(n, n // 2, None if n % 2 else 63) for n in ids]
    )
    with track_shuffled_rows(spark) as counts:
        profile = {
            row[:2]: row[2:] for row in jobs.table_scan(spark, data_dir).collect()
        }
    assert profile["xp", "id"] == (6_403, 0, 6_403)
    assert profile["xp", "check_id"] == (6_403, 0, 3_203)
    assert profile["xp", "xp_amount"] == (6_403, 3_201, 1)
    assert max(counts) < 200


def test_prefilter_broadcasts_keys_only_within_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    df = spark.range(100)
    assert joins.prefilter_by_keys(df, spark.range(10)).count() == 10
    assert "Broadcast" not in plan_of(joins.prefilter_by_keys(df, spark.range(11)))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copies_df = joins.repeat_rows(spark.range(1), lit(200_001)).withColumn(
        "task", spark_partition_id()
    )
    num_rows, num_positions, max_position, num_partitions = copies_df.selectExpr(
        "count(*)", "count(DISTINCT position)", "max(position)", "count(DISTINCT task)"
    ).first()
    assert num_rows == num_positions == max_position == 200_001 and num_partitions > 4


def test_work_dirs_are_under_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or lineage.get_checkpoint_dir(spark)
    assert checkpoint_dir.rstrip("/") in lineage.new_work_dir(spark, "test")


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.materialize(spark.range(1))
