"""Resolve a batch of review and auto-check calls with the same result as applying them sequentially by ``seq``.

Each ``resolve_*`` function takes validated calls of one kind, with unique ``seq`` values, and adds an ``outcome``.
Accepted calls also get the ``row_id`` of the row they insert and the ``check_id`` it references.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from studyhall.functions.clock import parse_time
from studyhall.functions.events import is_start, is_success
from studyhall.lineage import materialize
from studyhall.operators.joins import lookup, union_by_name
from studyhall.operators.ordering import number_rows, with_running_values
from studyhall.operators.pruning import KeyFilter
from studyhall.schema import CHECK_STATES

REVIEW = "review"
AUTOCHECK = "autocheck"
AWARD = "award"
ACCEPTED, INVALID = "accepted", "invalid"

PEER_TASK_KEY = ["peer", "task"]


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def validate_calls(calls: DataFrame, reference_keys: dict[str, DataFrame]) -> DataFrame:
    """Add a ``valid`` flag for calls with a peer, a task, an allowed state, a parsable time and valid references.

    ``reference_keys`` maps a column name to a single-column DataFrame of unique keys that must contain its value.
    """
    has_required_fields = (
        col("peer").isNotNull()
        & col("task").isNotNull()
        & parse_time(col("time")).isNotNull()
    )
    calls = calls.drop("check_id").withColumn(
        "valid",
        (has_required_fields & col("state").isin(*CHECK_STATES)).eqNullSafe(True),
    )
    base_calls = calls
    call_count = calls.count() if reference_keys else 0
    for column, keys in reference_keys.items():
        pruned_keys = KeyFilter(base_calls.select(column), call_count)(
            keys.toDF(column)
        )
        joined = calls.join(
            pruned_keys.toDF("known"), col(column) == col("known"), "left"
        )
        calls = joined.withColumn(
            "valid", col("valid") & col("known").isNotNull()
        ).drop("known")
    return materialize(calls) if reference_keys else calls


def latest_checks(checks: DataFrame, p2p: DataFrame | None = None) -> DataFrame:
    """Return the highest check id per peer and task as ``latest_check``.

    If ``p2p`` is given, also return the highest check id with a successful review as ``latest_passed``.
    """
    if p2p is None:
        return checks.groupBy(*PEER_TASK_KEY).agg(F.max("id").alias("latest_check"))
    passed_check_ids = p2p.filter(is_success()).select("check_id").distinct()
    attempts = checks.join(passed_check_ids, col("id") == col("check_id"), "left")
    return attempts.groupBy(*PEER_TASK_KEY).agg(
        F.max("id").alias("latest_check"), F.max("check_id").alias("latest_passed")
    )


def find_latest_checks_for_calls(
    calls: DataFrame, checks: DataFrame, p2p: DataFrame | None = None
) -> DataFrame:
    """Return ``latest_checks`` for the given calls, scanning the history once without shuffling unrelated rows."""
    attempts = KeyFilter(calls.select(*PEER_TASK_KEY))(
        checks.select("id", *PEER_TASK_KEY)
    )
    if p2p is None:
        return latest_checks(attempts)
    attempts = materialize(attempts)
    return latest_checks(attempts, KeyFilter(attempts.select("id"))(p2p, "check_id"))


def resolve_review_calls(
    calls: DataFrame, stored_latest: DataFrame, last_check_id: int, last_event_id: int
) -> DataFrame:
    """Create a check for each Start and assign each verdict to the latest preceding check for its peer and task.

    ``stored_latest`` is ``latest_checks`` over the stored data. New ids follow ``last_check_id`` and
    ``last_event_id``. Rejected calls get the outcome ``invalid`` or ``no_check`` and do not consume an id.
    """
    check_lookup = (
        union_by_name(
            [
                stored_latest,
                calls.filter(col("valid") & is_start()).select(*PEER_TASK_KEY, "seq"),
            ]
        )
        .groupBy(*PEER_TASK_KEY)
        .agg(
            F.max("latest_check").alias("stored_check"),
            F.min("seq").alias("first_start"),
        )
    )
    has_check = col("stored_check").isNotNull() | (col("first_start") <= col("seq"))
    calls_with_outcome = materialize(
        lookup(calls, check_lookup, PEER_TASK_KEY).withColumn(
            "outcome", _outcome(has_check, "no_check")
        )
    )

    counters = {"events": lit(1), "starts": is_start().cast("int")}
    numbered = materialize(
        with_running_values(
            calls_with_outcome.filter(is_accepted()), [], ["seq"], sums=counters
        )
        .withColumn("row_id", last_event_id + col("events"))
        .withColumn("new_check", when(is_start(), last_check_id + col("starts")))
    )
    accepted = with_running_values(
        numbered, PEER_TASK_KEY, ["seq"], latest={"latest_check": col("new_check")}
    ).withColumn("check_id", coalesce("latest_check", "stored_check"))
    return _with_rejected_calls(accepted, calls_with_outcome)


def resolve_autocheck_calls(
    calls: DataFrame,
    stored_latest: DataFrame,
    last_event_id: int,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Assign each auto-check to the latest check for its peer and task with a preceding review ``Success``.

    ``stored_latest`` is ``latest_checks`` over the stored data, and ``reviews`` holds any resolved review calls from
    the same batch. Rejected calls get the outcome ``invalid`` or ``no_passed_review``.
    """
    calls = lookup(
        calls,
        stored_latest.select(*PEER_TASK_KEY, col("latest_passed").alias("check_id")),
        PEER_TASK_KEY,
    )

    if reviews is not None:
        # Verdicts are assigned to the highest check id, so the batch's latest Success also has the highest id.
        calls = materialize(calls)
        passed_reviews = reviews.filter(is_accepted() & is_success()).select(
            *PEER_TASK_KEY, "seq", col("check_id").alias("passed")
        )
        enriched_calls = (
            with_running_values(
                union_by_name([calls.filter("valid"), passed_reviews]),
                PEER_TASK_KEY,
                ["seq"],
                latest={"passed": col("passed")},
            )
            .filter("valid")
            .withColumn("check_id", coalesce("passed", "check_id"))
        )
        calls = union_by_name([enriched_calls, calls.filter("NOT valid")])

    calls_with_outcome = materialize(
        calls.withColumn(
            "outcome", _outcome(col("check_id").isNotNull(), "no_passed_review")
        )
    )
    return _with_rejected_calls(
        number_rows(
            calls_with_outcome.filter(is_accepted()), ["seq"], "row_id", last_event_id
        ),
        calls_with_outcome,
    )


def new_checks(reviews: DataFrame) -> DataFrame:
    """Build the rows to insert into ``checks`` from resolved review calls."""
    starts = reviews.filter(is_accepted() & is_start())
    return starts.select(
        col("check_id").alias("id"),
        *PEER_TASK_KEY,
        col("called_at").cast("date").alias("date")
    )


def new_events(resolved_calls: DataFrame) -> DataFrame:
    """Build event rows from resolved review or auto-check calls, with an extra ``checked_peer`` column."""
    return resolved_calls.filter(is_accepted()).select(
        col("row_id").alias("id"),
        "check_id",
        "checking_peer",
        "state",
        parse_time(col("time")).alias("time"),
        col("peer").alias("checked_peer"),
    )


def _outcome(has_check: Column, rejection_reason: str) -> Column:
    return (
        when(~col("valid"), INVALID)
        .when(has_check, ACCEPTED)
        .otherwise(rejection_reason)
    )


def _with_rejected_calls(
    accepted: DataFrame, calls_with_outcome: DataFrame
) -> DataFrame:
    resolved_calls = union_by_name(
        [accepted, calls_with_outcome.filter(~is_accepted()).drop("check_id")]
    )
    call_columns = [
        "seq",
        "called_at",
        "kind",
        "peer",
        "checking_peer",
        "task",
        "state",
        "time",
    ]
    return materialize(
        resolved_calls.select(*call_columns, "outcome", "row_id", "check_id")
    )
