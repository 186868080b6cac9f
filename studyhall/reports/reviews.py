"""Reports on peer review quality: log gaps, workload, friendship bias and review rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    median,
    stack,
    when,
)

from studyhall.functions.clock import to_epoch_seconds
from studyhall.functions.events import is_failure, is_start, is_success
from studyhall.lineage import materialize
from studyhall.operators.check_facts import (
    any_failure,
    rename_id_to_check_id,
    decided_checks,
    event_totals,
    is_passed,
    paired_reviews,
    aggregate_by_check_and_reviewer,
)
from studyhall.operators.graphs import directed_triangles, friendships
from studyhall.operators.joins import lookup
from studyhall.operators.ordering import with_running_values


def review_log_audit(
    checks: DataFrame,
    tasks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
) -> DataFrame:
    """Return one row per check and finding for histories that are incomplete or violate the write rules."""
    starts, successes, failures, awards = map(
        col, ("starts", "successes", "failures", "awards")
    )
    verdicts = successes + failures
    audit_rules = {
        "no_events": starts + verdicts == 0,
        "left_open": (starts > 0) & (verdicts == 0),
        "no_start": (starts == 0) & (verdicts > 0),
        "several_starts": starts > 1,
        "several_verdicts": verdicts > 1,
        "conflicting_verdicts": (successes > 0) & (failures > 0),
        "several_reviewers": col("involved") > 1,
        "self_review": col("own"),
        "autocheck_without_pass": (col("auto_events") > 0) & (successes == 0),
        "several_awards": awards > 1,
        "award_above_max": col("best_xp") > col("max_xp"),
        "award_on_failure": (awards > 0) & any_failure(),
        "award_missing": (awards == 0) & is_passed(),
    }
    filters = {
        "starts": is_start(),
        "successes": is_success(),
        "failures": is_failure(),
    }
    counts = p2p.groupBy("check_id", "checking_peer").agg(
        *(count_if(filters[name]).alias(name) for name in filters)
    )
    facts = (
        rename_id_to_check_id(checks)
        .join(counts, "check_id", "left")
        .groupBy("check_id", "task")
        .agg(
            *(F.sum(name).alias(name) for name in filters),
            count("checking_peer").alias("involved"),
            bool_or(col("checking_peer") == col("peer")).alias("own"),
        )
        .join(event_totals(p2p.limit(0), verter, xp).drop(*filters), "check_id", "left")
        .fillna(0, [*filters, "auto_failures", "awards"])
        .join(tasks, col("task") == col("title"), "left")
    )
    findings = array(
        *(when(condition, name) for name, condition in audit_rules.items())
    )
    return facts.select("check_id", explode(findings).alias("finding")).dropna(
        subset="finding"
    )


def reviewer_scorecard(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Summarize first verdicts per reviewer: count, failure rate, overturned passes and median duration.

    The exact median stores a count per distinct duration, so its state is bounded by the 86,400 seconds in a day.
    """
    autocheck_failures = (
        verter.filter(is_failure())
        .select("check_id", lit(True).alias("test_failed"))
        .distinct()
    )
    return (
        paired_reviews(p2p)
        .dropna(subset="failed")
        .join(autocheck_failures, "check_id", "left")
        .groupBy(col("decided_by").alias("checking_peer"))
        .agg(
            count("*").alias("reviews"),
            (count_if("failed") / count("*")).alias("failure_rate"),
            count_if(~col("failed") & col("test_failed")).alias("overturned"),
            median("seconds").alias("median_seconds"),
        )
    )


def reviewer_double_booking(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Return reviews that overlap others by the same reviewer, with the overlap count.

    A sweep line avoids a self-join. A review overlaps every other review that started before it ended, except
    those that had ended by the time it started. Both numbers are running counts over the reviewer's timeline.
    """
    start_ts = to_epoch_seconds("date", "start_time")
    is_opening = col("opens")
    boundaries = stack(
        lit(2), start_ts, lit(True), start_ts + col("seconds"), lit(False)
    )
    timeline = materialize(
        paired_reviews(p2p)
        .filter(col("seconds") > 0)
        .join(rename_id_to_check_id(checks), "check_id")
        .select(
            "check_id",
            col("started_by").alias("checking_peer"),
            boundaries.alias("moment", "opens"),
        )
    )
    # End events sort before start events in the same second, so back-to-back reviews don't overlap.
    counts = {"begun": is_opening.cast("int"), "ended": (~is_opening).cast("int")}
    return (
        with_running_values(
            timeline, ["checking_peer"], ["moment", "opens", "check_id"], sums=counts
        )
        .groupBy("check_id", "checking_peer")
        .agg(
            (F.sum(when(is_opening, -col("ended")).otherwise(col("begun"))) - 1).alias(
                "overlapping"
            )
        )
        .filter(col("overlapping") > 0)
    )


def friend_review_bias(
    p2p: DataFrame, checks: DataFrame, friends: DataFrame
) -> DataFrame:
    """Compute pass rates per task by who gave the first verdict: the checked peer, a friend or someone else."""
    friend_pairs = friendships(friends).select(
        "peer", col("friend").alias("reviewer"), lit(True).alias("linked")
    )
    relation = (
        when(col("peer") == col("reviewer"), "self")
        .when(col("linked"), "friend")
        .otherwise("other")
    )
    return (
        lookup(decided_checks(checks, p2p), friend_pairs, ["peer", "reviewer"])
        .groupBy("task", relation.alias("relation"))
        .agg(count("*").alias("reviews"), count_if(~col("failed")).alias("successes"))
        .withColumn("success_rate", col("successes") / col("reviews"))
    )


def review_rings(p2p: DataFrame, checks: DataFrame, minimum: int) -> DataFrame:
    """Find three-peer cycles in which each peer approved at least ``minimum`` of the next peer's checks."""
    approval_edges = (
        aggregate_by_check_and_reviewer(p2p.filter(is_success()), checks)
        .groupBy(col("checking_peer").alias("source"), col("peer").alias("target"))
        .agg(count("*").alias("weight"))
        .filter((col("weight") >= minimum) & (col("source") != col("target")))
    )
    return directed_triangles(approval_edges).toDF(
        "peer_a", "peer_b", "peer_c", "weakest_link"
    )
