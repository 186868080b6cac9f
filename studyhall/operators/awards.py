"""Validate XP awards: the check must exist and not have failed, and the amount must not exceed the task's maximum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from studyhall.functions.events import is_failure, is_start, is_verdict
from studyhall.lineage import materialize
from studyhall.operators.calls import ACCEPTED, REVIEW, is_accepted, new_checks
from studyhall.operators.check_facts import check_facts
from studyhall.operators.joins import lookup, union_by_name
from studyhall.operators.pruning import KeyFilter

# Rejection conditions for awards whose check exists, in reporting priority order.
AWARD_RULES = {
    "above_max": "xp_amount > max_xp",
    "several_verdicts": "verdicts > 1",
    "review_failed": "failures > 0",
    "autocheck_failed": "auto_failures > 0",
}


def judge_awards(
    awards: DataFrame,
    checks: DataFrame,
    tasks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
) -> DataFrame:
    """Add an ``outcome`` to rows with ``check_id`` and ``xp_amount``: ``accepted``, or the first violated rule."""
    with_status = _with_check_status(awards, checks, tasks, p2p, verter)
    return with_status.select(
        *awards.columns,
        coalesce(_first_violated_rule(), lit(ACCEPTED)).alias("outcome")
    )


def resolve_award_calls(
    calls: DataFrame,
    checks: DataFrame,
    tasks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
    events: DataFrame | None = None,
) -> DataFrame:
    """Resolve award calls as if applied in ``seq`` order, accepting the first valid call for each unused id.

    ``events`` holds the resolved review and auto-check calls from the same batch, if any. Each award is
    validated against the events that precede it.
    """
    if events is None:
        with_status = _with_check_status(calls, checks, tasks, p2p, verter)
    else:
        checks = checks.unionByName(new_checks(events.filter(col("kind") == REVIEW)))
        with_status = _check_status_as_of_call(
            _with_check_status(calls, checks, tasks, p2p, verter),
            events.filter(is_accepted()),
        )

    has_missing_value = (
        col("xp_id").isNull() | col("check_id").isNull() | col("xp_amount").isNull()
    )
    violation = when(has_missing_value, "missing_value").otherwise(
        _first_violated_rule()
    )
    evaluated = materialize(
        with_status.select(*calls.columns, violation.alias("fault"))
    )

    valid_calls = evaluated.filter(col("fault").isNull()).select("xp_id", "seq")
    accepted = (
        union_by_name(
            [
                valid_calls,
                KeyFilter(valid_calls.select("xp_id"))(
                    xp.select(col("id").alias("xp_id"))
                ),
            ]
        )
        .groupBy(col("xp_id").alias("row_id"))
        .agg(F.min("seq").alias("seq"), bool_or(col("seq").isNull()).alias("stored"))
        .filter("NOT stored")
    )
    outcome = coalesce(
        "fault", when(col("row_id").isNull(), "duplicate_id").otherwise(ACCEPTED)
    )
    return materialize(
        evaluated.join(accepted, "seq", "left").select(
            *calls.columns, outcome.alias("outcome"), "row_id"
        )
    )


def new_awards(resolved_calls: DataFrame) -> DataFrame:
    """Return the rows to insert into ``xp`` for accepted award calls."""
    return resolved_calls.filter(is_accepted()).select(
        col("row_id").alias("id"), "check_id", "xp_amount"
    )


def _first_violated_rule() -> Column:
    violations = (
        when(expr(condition), rule) for rule, condition in AWARD_RULES.items()
    )
    return coalesce(when(~col("check_exists"), "unknown_check"), *violations)


def _with_check_status(
    awards: DataFrame,
    checks: DataFrame,
    tasks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
) -> DataFrame:
    """Add the check status columns used by the award rules, reading history only for the referenced checks."""
    key_filter = KeyFilter(awards.select("check_id"))
    facts = check_facts(
        key_filter(checks, "id"),
        key_filter(p2p.filter(is_verdict())),
        key_filter(verter.filter(is_failure())),
    )
    check_status = facts.join(tasks, col("task") == col("title"), "left").select(
        "check_id",
        "max_xp",
        (col("successes") + col("failures")).alias("verdicts"),
        "failures",
        "auto_failures",
    )
    return lookup(awards, check_status, ["check_id"]).withColumn(
        "check_exists", col("verdicts").isNotNull()
    )


def _check_status_as_of_call(awards: DataFrame, events: DataFrame) -> DataFrame:
    """Update each award's check status as of its ``seq``, using only the few state transitions per check."""
    is_review = col("kind") == REVIEW
    is_review_verdict = is_review & is_verdict()
    first_verdicts = (
        events.filter(is_review_verdict)
        .groupBy("check_id")
        .agg(F.min("seq").alias("first_verdict"))
    )
    transitions = {
        "opened": is_review & is_start(),
        "decided": is_review_verdict,
        "decided_again": is_review_verdict & (col("seq") > col("first_verdict")),
        "failed": is_review & is_failure(),
        "auto_failed": ~is_review & is_failure(),
    }
    timeline = (
        lookup(events, first_verdicts, ["check_id"])
        .groupBy("check_id")
        .agg(
            *(
                F.min(when(condition, col("seq"))).alias(name)
                for name, condition in transitions.items()
            )
        )
    )

    def occurred_before_call(transition: str) -> Column:
        return when(col(transition) < col("seq"), 1).otherwise(0)

    return lookup(awards, timeline, ["check_id"]).withColumns(
        {
            "check_exists": coalesce(col("opened") < col("seq"), "check_exists"),
            "verdicts": col("verdicts")
            + occurred_before_call("decided")
            + occurred_before_call("decided_again"),
            "failures": col("failures") + occurred_before_call("failed"),
            "auto_failures": col("auto_failures") + occurred_before_call("auto_failed"),
        }
    )
