"""Reports on checks by calendar day: popular tasks, lucky days and birthdays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, dayofmonth, lit, month

from studyhall.functions.events import is_success
from studyhall.functions.numbers import reaches_percent, truncated_percent
from studyhall.lineage import materialize
from studyhall.operators.check_facts import (
    any_failure,
    rename_id_to_check_id,
    check_facts,
    event_totals_for_checks,
    event_totals,
)
from studyhall.operators.joins import union_by_name
from studyhall.operators.ordering import with_running_values

# Minimum percentage of a task's maximum XP for an award to count as good.
GOOD_AWARD_PERCENT = 80


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """Return each day's most attempted task, including ties, sorted by date."""
    return (
        leading_tasks(attempts_per_day(checks))
        .drop("day_total")
        .orderBy("date", "task")
    )


def attempts_per_day(checks: DataFrame) -> DataFrame:
    """Count checks per date and task as ``amount``. Also supports streaming DataFrames."""
    return checks.groupBy("date", "task").agg(count("*").alias("amount"))


def leading_tasks(attempts: DataFrame) -> DataFrame:
    """Return the ``attempts_per_day`` rows with each day's highest count, plus that day's total check count."""
    date_window = Window.partitionBy("date")
    return (
        attempts.withColumns(
            {
                "most": F.max("amount").over(date_window),
                "day_total": F.sum("amount").over(date_window),
            }
        )
        .filter(col("amount") == col("most"))
        .select("date", "task", "amount", "day_total")
    )


def lucky_days(
    checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, min_count: int
) -> DataFrame:
    """Return days with at least ``min_count`` pairs of a review ``Success`` and a good award on the same check."""
    award_counts = xp.groupBy("check_id", "xp_amount").agg(count("*").alias("awards"))
    passed_checks = (
        rename_id_to_check_id(checks)
        .join(event_totals(p2p.filter(is_success())), "check_id")
        .join(award_counts, "check_id")
    )
    return (
        _with_max_xp(passed_checks, tasks)
        .filter(_is_good_award(col("xp_amount")))
        .groupBy(col("date").alias("day"))
        .agg(F.sum(col("successes") * col("awards")).alias("amount"))
        .filter(col("amount") >= min_count)
    )


def lucky_day_streaks(
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
    tasks: DataFrame,
    min_streak: int,
) -> DataFrame:
    """Return days on which at least ``min_streak`` consecutive checks, by verdict time, passed with a good award."""
    is_good_check = coalesce(
        ~any_failure() & _is_good_award(col("best_xp")), lit(False)
    )
    checks_with_verdict = materialize(
        _with_max_xp(check_facts(checks, p2p, verter, xp), tasks)
        .dropna(subset="first_verdict_time")
        .select("date", "first_verdict_time", "check_id", is_good_check.alias("good"))
    )
    # Gaps and islands: within a day, the running count of bad checks identifies each streak of good checks.
    streak_breaks = {"breaks": (~col("good")).cast("int")}
    return (
        with_running_values(
            checks_with_verdict,
            ["date"],
            ["first_verdict_time", "check_id"],
            sums=streak_breaks,
        )
        .filter("good")
        .groupBy("date", "breaks")
        .count()
        .groupBy(col("date").alias("day"))
        .agg(F.max("count").alias("longest_run"))
        .filter(col("longest_run") >= min_streak)
    )


def birthday_outcomes(peers: DataFrame, checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Return the truncated percentages of all peers who passed, and who failed, a review on their birthday.

    The result is empty if no birthday check has a review event.
    """
    is_birthday = [
        col("peer") == col("nickname"),
        month("date") == month("birthday"),
        dayofmonth("date") == dayofmonth("birthday"),
    ]
    peer_outcomes = (
        event_totals_for_checks(
            checks.join(peers, is_birthday, "left_semi").select("id", "peer"), p2p
        )
        .groupBy("peer")
        .agg(
            (F.max("successes") > 0).alias("passed"),
            (F.max("failures") > 0).alias("failed"),
        )
    )
    totals = union_by_name(
        [peer_outcomes, peers.select(lit(True).alias("enrolled"))]
    ).agg(
        count("peer").alias("reviewed"),
        truncated_percent(count_if("passed"), count("enrolled")).alias(
            "successful_checks"
        ),
        truncated_percent(count_if("failed"), count("enrolled")).alias(
            "unsuccessful_checks"
        ),
    )
    return totals.filter(col("reviewed") > 0).drop("reviewed")


def _with_max_xp(checks: DataFrame, tasks: DataFrame) -> DataFrame:
    return checks.join(
        tasks.select(col("title").alias("task"), "max_xp"), "task", "left"
    )


def _is_good_award(xp_amount: Column) -> Column:
    return reaches_percent(xp_amount, col("max_xp"), GOOD_AWARD_PERCENT)
