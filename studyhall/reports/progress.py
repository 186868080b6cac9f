"""How peers get on with tasks and with blocks, the families of tasks that share a title prefix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    month,
    struct,
    trunc,
    when,
    year,
)

from studyhall.functions.clock import format_month
from studyhall.functions.events import is_success
from studyhall.functions.numbers import rounded_percent
from studyhall.functions.titles import extract_block_prefix
from studyhall.operators.check_facts import (
    any_failure,
    awarded_checks,
    rename_id_to_check_id,
    check_facts,
    event_totals_for_checks,
    is_passed,
)
from studyhall.operators.joins import lookup, repeat_rows

NO_BLOCK = "(none)"


def check_outcomes(
    checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame
) -> DataFrame:
    """One row per attempt with the state of its review and auto-check, its outcome and its XP."""

    def stage(failures: str, successes: str, begun: str) -> Column:
        return (
            when(col(failures) > 0, "failed")
            .when(col(successes) > 0, "passed")
            .when(col(begun) > 0, "open")
            .otherwise("none")
        )

    return check_facts(checks, p2p, verter, xp).select(
        "check_id",
        "peer",
        "task",
        "date",
        stage("failures", "successes", "starts").alias("review"),
        stage("auto_failures", "auto_successes", "auto_events").alias("autocheck"),
        when(any_failure(), "failed")
        .when(is_passed(), "passed")
        .otherwise("pending")
        .alias("outcome"),
        col("total_xp").alias("xp"),
    )


def block_finishers(
    tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, block: str
) -> DataFrame:
    """Who passed the block's alphabetically last task, once per review and auto-check ``Success``."""
    last_task = (
        tasks.filter(extract_block_prefix("title") == block)
        .agg(F.max("title"))
        .scalar()
    )
    attempts = checks.filter(col("task") == last_task).select("id", "peer", "date")
    passes = event_totals_for_checks(
        attempts, p2p.filter(is_success()), verter.filter(is_success())
    ).select(
        "peer",
        col("date").alias("day"),
        (col("successes") * col("auto_successes")).alias("times"),
    )
    return repeat_rows(passes.filter("times > 0"), col("times")).select("peer", "day")


def block_completion(
    tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame
) -> DataFrame:
    """Who has passed every task of a block, and since when. An auto-check is needed only where one ran."""
    blocks = tasks.select(
        col("title").alias("task"), extract_block_prefix("title").alias("block")
    ).dropna()
    sizes = blocks.groupBy("block").agg(count("*").alias("tasks"))
    tested = (col("auto_successes") > 0) | (col("auto_events") == 0)
    return (
        check_facts(checks, p2p, verter)
        .filter((col("successes") > 0) & tested)
        .groupBy("peer", "task")
        .agg(F.min("date").alias("day"))
        .join(blocks, "task")
        .groupBy("block", "peer")
        .agg(count("*").alias("tasks"), F.max("day").alias("day"))
        .join(sizes, ["block", "tasks"], "left_semi")
        .select("block", "peer", "day")
    )


def block_participation(
    peers: DataFrame, checks: DataFrame, block_1: str, block_2: str
) -> DataFrame:
    """The rounded percentages of all peers who attempted the first block, the second, both and neither."""
    block = col("block")
    first = col("first")
    second = col("second")
    starters = (
        checks.select("peer", extract_block_prefix("task").alias("block"))
        .filter(block.isin(block_1, block_2))
        .groupBy("peer")
        .agg(
            bool_or(block == block_1).alias("first"),
            bool_or(block == block_2).alias("second"),
        )
    )

    def share(condition: Column) -> Column:
        return rounded_percent(count_if(condition), count("*"))

    return peers.join(starters, col("nickname") == col("peer"), "left").agg(
        share(first).alias("started_block_1"),
        share(second).alias("started_block_2"),
        share(first & second).alias("started_both_blocks"),
        (100 - share(first | second)).alias("didnt_start_any_blocs"),
    )


def completed_two_not_third(
    checks: DataFrame, xp: DataFrame, first: str, second: str, third: str
) -> DataFrame:
    """Peers with an award for the first and the second task but none for the third, by name."""
    task = col("task")
    qualifies = (
        bool_or(task == first) & bool_or(task == second) & ~bool_or(task == third)
    )
    return (
        awarded_checks(checks.filter(task.isin(first, second, third)), xp)
        .groupBy("peer")
        .agg(qualifies.alias("qualifies"))
        .filter("qualifies")
        .select("peer")
        .orderBy("peer")
    )


def task_funnel(
    tasks: DataFrame,
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
) -> DataFrame:
    """How attempts narrow down to passed reviews, passes and awards: per task, per block and overall."""
    stages = {
        "attempts": lit(True),
        "review_passed": col("successes") > 0,
        "passed": is_passed(),
        "awarded": is_passed() & (col("awards") > 0),
    }
    labels = {
        "task": col("task"),
        "block": coalesce(extract_block_prefix("task"), lit(NO_BLOCK)),
        "all": lit("all"),
    }
    levels = explode(map_from_arrays(lit(list(labels)), array(*labels.values()))).alias(
        "level", "label"
    )
    sums = [F.sum(name).alias(name) for name in stages]

    measured = (
        check_facts(checks, p2p, verter, xp)
        .select(
            "peer",
            levels,
            *(reached.cast("int").alias(name) for name, reached in stages.items())
        )
        .groupBy("level", "label", "peer")
        .agg(*sums)
        .groupBy("level", "label")
        .agg(count("*").alias("peers"), *sums)
    )
    overall = tasks.sparkSession.range(1).select(lit("all"), lit("all"))
    listed = (
        tasks.select(col("title").alias("task"))
        .select(levels)
        .union(overall)
        .distinct()
    )
    return (
        listed.join(measured, ["level", "label"], "left")
        .fillna(0)
        .select(
            "level", "label", "attempts", "peers", "review_passed", "passed", "awarded"
        )
    )


def peer_transcript(
    checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame
) -> DataFrame:
    """Per peer and task: the attempts, when and at which of them the first pass came, and the best award.

    The pass's position is counted in a second aggregation, so no peer's attempts need sorting in one task.
    """
    position = struct("date", "check_id")
    records = (
        check_facts(checks, p2p, verter, xp)
        .groupBy("peer", "task")
        .agg(
            F.min(when(is_passed(), position)).alias("first_pass"),
            F.max("best_xp").alias("best_xp"),
        )
    )
    return (
        lookup(rename_id_to_check_id(checks), records, ["peer", "task"], "inner")
        .groupBy("peer", "task")
        .agg(
            count("*").alias("attempts"),
            F.min("date").alias("first_date"),
            F.min("first_pass.date").alias("passed_date"),
            F.sum((position <= col("first_pass")).cast("int")).alias(
                "attempts_to_pass"
            ),
            F.max("best_xp").alias("best_xp"),
        )
    )


def cohort_retention(checks: DataFrame) -> DataFrame:
    """Of the peers who began in a month, how many attempted something in each month since."""
    # Both windows see at most one row per calendar month.
    active = (
        checks.select("peer", trunc("date", "month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("peer")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_peers"))
        .withColumn(
            "cohort_size",
            F.first("active_peers").over(Window.partitionBy("cohort").orderBy("month")),
        )
    )
    return active.select(
        format_month("cohort").alias("cohort"),
        (
            (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
        ).alias("months_after"),
        "active_peers",
        "cohort_size",
        (col("active_peers") / col("cohort_size")).alias("retention"),
    )
