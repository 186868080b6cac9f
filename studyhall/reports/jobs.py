"""Job entry points that run each report on ``data_dir``, a directory of Parquet tables or a store.

Dates are given as ``yyyy-MM-dd`` and times of day as ``HH:mm:ss``.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from studyhall.lineage import new_work_dir
from studyhall.operators.communities import MIN_GAIN
from studyhall.operators.ledger import reconcile_ledgers
from studyhall.reports import (
    attendance,
    curriculum,
    days,
    estimates,
    experience,
    points,
    profiles,
    progress,
    reviews,
    social,
    table_functions,
    table_health,
    visits,
)
from studyhall.schema import LEDGER
from studyhall.sources.tables import open_tables, publish_table, read_tables

# Review points


def points_pair_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net review points between each checking and checked peer."""
    return points.points_pair_net(*read_tables(spark, data_dir, LEDGER))


def points_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's review points earned minus points paid."""
    return points.points_change(*read_tables(spark, data_dir, LEDGER))


def points_change_from_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's points balance from the pairwise net amounts."""
    return points.points_change_from_net(*read_tables(spark, data_dir, LEDGER))


def points_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's points earned and paid per day, with a running balance from the opening ledger."""
    return points.points_daily_balance(
        *read_tables(spark, data_dir, "p2p", "checks", LEDGER)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer pairs where a ledger rebuilt from history differs from one maintained incrementally."""
    return reconcile_ledgers(*read_tables(spark, data_dir, "p2p", "checks"))


# Experience


def xp_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every XP award with its peer and task."""
    return experience.xp_awards(*read_tables(spark, data_dir, "xp", "checks", "peers"))


def top_xp_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer with the most XP."""
    return experience.top_xp_peer(*read_tables(spark, data_dir, "xp", "checks"))


def xp_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all peers by XP, counting only the best award per task."""
    return experience.xp_leaderboard(
        *read_tables(spark, data_dir, "peers", "checks", "xp")
    )


def review_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a uniform, reproducible sample of awarded checks per task for staff to audit."""
    return experience.review_audit_sample(
        *read_tables(spark, data_dir, "checks", "xp"), size, seed
    )


# Progress


def check_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with one row per attempt, combining its review, auto-check and XP."""
    outcomes = progress.check_outcomes(
        *read_tables(spark, data_dir, "checks", "p2p", "verter", "xp")
    )
    return publish_table(
        outcomes, output_dir or new_work_dir(spark, "facts"), "check_outcomes"
    )


def block_finishers(spark: SparkSession, data_dir: str, block: str = "C") -> DataFrame:
    """Return peers who passed the last task of a block, with the pass date."""
    return progress.block_finishers(
        *read_tables(spark, data_dir, "tasks", "checks", "p2p", "verter"), block
    )


def block_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each block, return the peers who passed every task, with the completion date."""
    return progress.block_completion(
        *read_tables(spark, data_dir, "tasks", "checks", "p2p", "verter")
    )


def block_participation(
    spark: SparkSession, data_dir: str, block_1: str = "C", block_2: str = "SQL"
) -> DataFrame:
    """Compute the percentages of all peers who started the first block, the second, both or neither."""
    return progress.block_participation(
        *read_tables(spark, data_dir, "peers", "checks"), block_1, block_2
    )


def completed_two_not_third(
    spark: SparkSession,
    data_dir: str,
    first: str = "C2_lantern_log",
    second: str = "C3_ribbon_buffer",
    third: str = "NET3_Signal Fires",
) -> DataFrame:
    """Return peers who completed two given tasks but not a third."""
    return progress.completed_two_not_third(
        *read_tables(spark, data_dir, "checks", "xp"), first, second, third
    )


def task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from attempts to passes and awards, per task, per block and overall."""
    return progress.task_funnel(
        *read_tables(spark, data_dir, "tasks", "checks", "p2p", "verter", "xp")
    )


def peer_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each peer's attempts, first pass and best award per task."""
    return progress.peer_transcript(
        *read_tables(spark, data_dir, "checks", "p2p", "verter", "xp")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peers in each starting-month cohort who still attempt tasks in later months."""
    return progress.cohort_retention(*read_tables(spark, data_dir, "checks"))


# Days


def top_task_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most attempted task, including ties."""
    return days.top_task_per_day(*read_tables(spark, data_dir, "checks"))


def lucky_days(spark: SparkSession, data_dir: str, minimum: int = 2) -> DataFrame:
    """Return days with at least ``minimum`` successful reviews that earned 80% or more of the task's XP."""
    return days.lucky_days(
        *read_tables(spark, data_dir, "checks", "p2p", "xp", "tasks"), minimum
    )


def lucky_day_streaks(
    spark: SparkSession, data_dir: str, minimum: int = 2
) -> DataFrame:
    """Return days on which at least ``minimum`` consecutive checks passed with a good award."""
    return days.lucky_day_streaks(
        *read_tables(spark, data_dir, "checks", "p2p", "verter", "xp", "tasks"), minimum
    )


def birthday_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of all peers who passed, and who failed, a review on their birthday."""
    return days.birthday_outcomes(
        *read_tables(spark, data_dir, "peers", "checks", "p2p")
    )


# Curriculum


def task_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's direct and indirect prerequisites."""
    return curriculum.task_depth(*read_tables(spark, data_dir, "tasks"))


def task_prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and indirect prerequisites of every task, flagging cycles."""
    return curriculum.task_prerequisite_closure(*read_tables(spark, data_dir, "tasks"))


def prerequisite_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts made before the peer had completed the task's prerequisite."""
    return curriculum.prerequisite_violations(
        *read_tables(spark, data_dir, "checks", "tasks", "xp")
    )


def unlocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that each peer can attempt next."""
    return curriculum.unlocked_tasks(
        *read_tables(spark, data_dir, "peers", "tasks", "checks", "xp")
    )


def remaining_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining task count, remaining XP and next task on each peer's path to each leaf task."""
    return curriculum.remaining_prerequisites(
        *read_tables(spark, data_dir, "peers", "tasks", "checks", "xp")
    )


# Reviews


def review_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks whose stored history is incomplete or violates the write rules."""
    return reviews.review_log_audit(
        *read_tables(spark, data_dir, "checks", "tasks", "p2p", "verter", "xp")
    )


def reviewer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's volume, strictness, speed and passes overturned by the auto-check."""
    return reviews.reviewer_scorecard(*read_tables(spark, data_dir, "p2p", "verter"))


def reviewer_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that overlap in time with others by the same reviewer."""
    return reviews.reviewer_double_booking(
        *read_tables(spark, data_dir, "p2p", "checks")
    )


def friend_review_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pass rates per task by whether the reviewer is a friend, a non-friend or the checked peer."""
    return reviews.friend_review_bias(
        *read_tables(spark, data_dir, "p2p", "checks", "friends")
    )


def review_rings(spark: SparkSession, data_dir: str, minimum: int = 2) -> DataFrame:
    """Find cycles of three peers who repeatedly pass one another's work."""
    return reviews.review_rings(*read_tables(spark, data_dir, "p2p", "checks"), minimum)


# Friends and recommendations


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviewers recommended by each peer's friends."""
    return social.friend_recommendations(
        *read_tables(spark, data_dir, "friends", "recommendations")
    )


def best_recommended_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer most recommended by each peer's friends."""
    return social.best_recommended_reviewer(
        *read_tables(spark, data_dir, "friends", "recommendations")
    )


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return social.friend_circles(*read_tables(spark, data_dir, "peers", "friends"))


def friend_communities(
    spark: SparkSession, data_dir: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Detect communities in the friendship graph.

    Communities are merged until an iteration improves modularity by less than ``min_gain``.
    """
    return social.friend_communities(
        *read_tables(spark, data_dir, "peers", "friends"), min_gain
    )


def friend_hops_to_helper(
    spark: SparkSession, data_dir: str, task: str = "ALG10_star_chart"
) -> DataFrame:
    """For each peer, find the nearest peer in the friendship graph who has completed ``task``."""
    return social.friend_hops_to_helper(
        *read_tables(spark, data_dir, "peers", "friends", "checks", "xp"), task
    )


def reviewer_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank-style score per peer, giving more weight to recommendations from well-recommended peers."""
    return social.reviewer_influence(
        *read_tables(spark, data_dir, "peers", "recommendations"), iterations, damping
    )


# Attendance


def peers_no_exit(
    spark: SparkSession, data_dir: str, day: str = "2023-10-10"
) -> DataFrame:
    """Return peers with a campus entry but no exit on the given day."""
    return attendance.peers_no_exit(_read_swipes(spark, data_dir), _parse_date(day))


def early_peers(
    spark: SparkSession, data_dir: str, before: str = "09:00:00", minimum: int = 1
) -> DataFrame:
    """Return peers with at least ``minimum`` badge swipes before the given time of day."""
    return attendance.early_peers(
        _read_swipes(spark, data_dir), _parse_seconds_of_day(before), minimum
    )


def early_arrival_days(
    spark: SparkSession, data_dir: str, before: str = "09:00:00", minimum: int = 1
) -> DataFrame:
    """Return peers whose first entry was before the given time of day on at least ``minimum`` days."""
    return attendance.early_arrival_days(
        _read_swipes(spark, data_dir), _parse_seconds_of_day(before), minimum
    )


def frequent_exits(
    spark: SparkSession,
    data_dir: str,
    last_days: int = 360,
    minimum: int = 2,
    as_of: str = "2024-12-01",
) -> DataFrame:
    """Return peers with at least ``minimum`` exits on a single recent day. ``as_of`` may be ``today``."""
    return attendance.frequent_exits(
        _read_swipes(spark, data_dir), last_days, minimum, _parse_date(as_of)
    )


def frequent_exits_in_period(
    spark: SparkSession,
    data_dir: str,
    last_days: int = 360,
    minimum: int = 2,
    as_of: str = "2024-12-01",
) -> DataFrame:
    """Return peers with at least ``minimum`` total exits in the lookback window. ``as_of`` may be ``today``."""
    return attendance.frequent_exits_in_period(
        _read_swipes(spark, data_dir), last_days, minimum, _parse_date(as_of)
    )


def birth_month_early_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's percentage of swipes before noon among peers born in that calendar month."""
    return attendance.birth_month_early_share(
        *read_tables(spark, data_dir, "time_tracking", "peers")
    )


def birth_month_early_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's percentage of entries before noon among peers born in that calendar month."""
    return attendance.birth_month_early_entries(
        *read_tables(spark, data_dir, "time_tracking", "peers")
    )


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each peer's longest streak of consecutive days on campus."""
    return attendance.attendance_streaks(_read_swipes(spark, data_dir))


def campus_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize badge swipes into visits by pairing entries with exits, retaining unmatched swipes."""
    return visits.campus_visits(_read_swipes(spark, data_dir))


def campus_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's time on campus per day, splitting overnight stays at midnight."""
    return visits.campus_time_per_day(_read_swipes(spark, data_dir))


def campus_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak campus occupancy and the time it was first reached."""
    return visits.campus_peak_occupancy(_read_swipes(spark, data_dir))


def review_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the checked peer was badged in at the start of each review."""
    return visits.review_presence(
        *read_tables(spark, data_dir, "p2p", "checks", "time_tracking")
    )


# Estimates


def active_peers_approx(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate distinct peers on campus per day and over a trailing window of ``window_days`` days."""
    return estimates.active_peers_approx(_read_swipes(spark, data_dir), window_days)


def review_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 review durations per task."""
    return estimates.review_duration_quantiles(
        *read_tables(spark, data_dir, "p2p", "checks")
    )


def heavy_reviewers_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Return peers who gave at least ``share`` of all verdicts."""
    return estimates.heavy_reviewers_approx(*read_tables(spark, data_dir, "p2p"), share)


def block_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of blocks, estimate how many peers started either block and how many started both."""
    return estimates.block_overlap_approx(*read_tables(spark, data_dir, "checks"))


# Overviews


def peer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per peer summarizing study, reviews, points, friendships and attendance."""
    table_names = (
        "peers",
        "checks",
        "xp",
        "p2p",
        LEDGER,
        "friends",
        "recommendations",
        "time_tracking",
    )
    return profiles.peer_profile(*read_tables(spark, data_dir, *table_names))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ten tables with their declared schemas and count each column's rows, nulls and values."""
    return table_health.profile_columns(open_tables(spark, data_dir))


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the rows with a missing value, invalid state, orphaned foreign key or duplicate key."""
    return table_health.count_rule_violations(open_tables(spark, data_dir))


def sql_table_functions(
    spark: SparkSession, data_dir: str, day: str = "2023-10-10"
) -> DataFrame:
    """Return net points, awards and overnight stays per peer using one SQL query over the table functions."""
    return table_functions.peer_overview(spark, data_dir, _parse_date(day))


def _read_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["time_tracking"]


def _parse_date(text: str) -> datetime.date:
    return (
        datetime.date.today() if text == "today" else datetime.date.fromisoformat(text)
    )


def _parse_seconds_of_day(text: str) -> int:
    time = datetime.time.fromisoformat(text)
    return (time.hour * 60 + time.minute) * 60 + time.second
