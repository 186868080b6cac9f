"""Per-check event aggregates.

Events can be missing, duplicated or contradictory, so they are aggregated to one row per check before
any join. This also prevents join fan-out and skew from checks with many events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when

from studyhall.functions.clock import elapsed_seconds
from studyhall.functions.events import is_failure, is_start, is_success, is_verdict
from studyhall.lineage import materialize_with_metrics
from studyhall.operators.joins import prefilter_by_keys, union_by_name


def event_totals(
    p2p: DataFrame, verter: DataFrame | None = None, xp: DataFrame | None = None
) -> DataFrame:
    """Aggregate the given tables in a single shuffle to one row per ``check_id`` that has events.

    Columns from ``p2p``: starts, successes, failures, first_verdict_time. From ``verter``: auto_events,
    auto_successes, auto_failures. From ``xp``: awards, total_xp, best_xp (the last two are null without an award).
    """
    event_dfs = [p2p.select("check_id", "state", "time", lit(True).alias("by_peer"))]
    is_peer_review = col("by_peer")
    aggregations = {
        "starts": count_if(is_peer_review & is_start()),
        "successes": count_if(is_peer_review & is_success()),
        "failures": count_if(is_peer_review & is_failure()),
        "first_verdict_time": F.min(when(is_peer_review & is_verdict(), col("time"))),
    }
    if verter is not None:
        event_dfs.append(
            verter.select("check_id", "state", lit(False).alias("by_peer"))
        )
        aggregations |= {
            "auto_events": count_if(~is_peer_review),
            "auto_successes": count_if(~is_peer_review & is_success()),
            "auto_failures": count_if(~is_peer_review & is_failure()),
        }
    if xp is not None:
        event_dfs.append(xp.select("check_id", "xp_amount"))
        aggregations |= {
            "awards": count("xp_amount"),
            "total_xp": F.sum("xp_amount"),
            "best_xp": F.max("xp_amount"),
        }
    return (
        union_by_name(event_dfs)
        .groupBy("check_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def check_facts(
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame | None = None,
    xp: DataFrame | None = None,
) -> DataFrame:
    """Left join checks to their ``event_totals``, filling counts with 0 for checks without events."""
    totals = event_totals(p2p, verter, xp)
    count_columns = set(totals.columns) - {
        "check_id",
        "first_verdict_time",
        "total_xp",
        "best_xp",
    }
    return (
        rename_id_to_check_id(checks)
        .join(totals, "check_id", "left")
        .fillna(0, sorted(count_columns))
    )


def event_totals_for_checks(checks: DataFrame, *event_dfs: DataFrame) -> DataFrame:
    """Join a subset of checks to their ``event_totals``, dropping checks without events.

    If the subset is small, events for other checks are filtered out before the shuffle.
    """
    checks, metrics = materialize_with_metrics(
        rename_id_to_check_id(checks), checks=count("*")
    )
    filtered_events = (
        prefilter_by_keys(df, checks.select("check_id"), metrics["checks"])
        for df in event_dfs
    )
    return checks.join(event_totals(*filtered_events), "check_id")


def any_failure() -> Column:
    """Return a ``check_facts`` predicate: the review or the auto-check failed at least once."""
    return col("failures") + col("auto_failures") > 0


def is_passed() -> Column:
    """Return a ``check_facts`` predicate: the review succeeded, with no review or auto-check failures."""
    return (col("successes") > 0) & ~any_failure()


def aggregate_review_events(p2p: DataFrame, keys: list[str]) -> DataFrame:
    """Return start and verdict counts per key, along with the ``first_event`` and ``first_start`` ids."""
    return p2p.groupBy(*keys).agg(
        count_if(is_start()).alias("starts"),
        count_if(is_verdict()).alias("verdicts"),
        F.min("id").alias("first_event"),
        F.min(when(is_start(), col("id"))).alias("first_start"),
    )


def aggregate_by_check_and_reviewer(
    p2p: DataFrame, checks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Aggregate review events per check and ``checking_peer``, then join the check's columns."""
    return aggregate_review_events(p2p, ["check_id", "checking_peer"]).join(
        rename_id_to_check_id(checks), "check_id", how
    )


def paired_reviews(p2p: DataFrame) -> DataFrame:
    """Pair each check's first Start with its first verdict, ordered by id. Also supports streaming input.

    Returns check_id, started_by, start_time, decided_by, failed and seconds (from Start to verdict). A column
    is null if its source event is missing.
    """
    start_id = when(is_start(), col("id"))
    verdict_id = when(is_verdict(), col("id"))
    start_time = min_by("time", start_id)
    return p2p.groupBy("check_id").agg(
        min_by("checking_peer", start_id).alias("started_by"),
        start_time.alias("start_time"),
        min_by("checking_peer", verdict_id).alias("decided_by"),
        min_by(is_failure(), verdict_id).alias("failed"),
        elapsed_seconds(start_time, min_by("time", verdict_id)).alias("seconds"),
    )


def decided_checks(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Return checks that have a verdict, with the first verdict's ``reviewer`` and ``failed`` flag."""
    verdicts = paired_reviews(p2p.filter(is_verdict()))
    return rename_id_to_check_id(checks).join(
        verdicts.select("check_id", col("decided_by").alias("reviewer"), "failed"),
        "check_id",
    )


def awarded_checks(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Return one row per check with an XP award. An award marks the check's task as completed."""
    return rename_id_to_check_id(checks).join(
        xp.select("check_id").distinct(), "check_id", "left_semi"
    )


def rename_id_to_check_id(checks: DataFrame) -> DataFrame:
    """Rename ``id`` to ``check_id`` to match the join key in the event tables."""
    return checks.withColumnRenamed("id", "check_id")
