"""Apply the log of review, auto-check and award calls to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.operators.awards import new_awards, resolve_award_calls
from studyhall.operators.calls import (
    AUTOCHECK,
    AWARD,
    INVALID,
    REVIEW,
    is_accepted,
    new_checks,
    new_events,
    find_latest_checks_for_calls,
    resolve_autocheck_calls,
    resolve_review_calls,
    validate_calls,
)
from studyhall.operators.check_facts import (
    rename_id_to_check_id,
    aggregate_review_events,
)
from studyhall.operators.joins import semi_join, union_by_name
from studyhall.operators.ledger import PAIR_KEY
from studyhall.plans.bookkeeping import build_ledger_upsert
from studyhall.plans.latest_checks import LATEST_CHECKS, LatestChecksCache
from studyhall.schema import LEDGER, key_of
from studyhall.sources.store import Append, Change, Store

KINDS = (REVIEW, AUTOCHECK, AWARD)

# Log tables in the store: the outcome of every call, and the full records of rejected calls.
CALL_LOG = "call_outcomes"
REFUSED_CALLS = "refused_calls"

# Tables in which calls look up rows by the table's sort key.
LOOKUP_TABLES = (
    "peers",
    "checks",
    "p2p",
    "verter",
    "xp",
    LEDGER,
    LATEST_CHECKS,
    CALL_LOG,
)

_REFERENCED_TABLE_BY_COLUMN = {
    "peer": "peers",
    "checking_peer": "peers",
    "task": "tasks",
}


def apply_calls(
    store: Store,
    calls: DataFrame,
    check_tested_names: bool = True,
    keep_latest: bool = False,
) -> None:
    """Apply a batch of calls as if run sequentially in ``seq`` order, with earlier writes visible to later calls.

    All tables and logs are updated in a single commit. Duplicate and previously applied ``seq`` values are
    skipped, so replaying a batch is idempotent and the log can be split into batches at any point.

    An auto-check for an unknown peer or task is invalid. If ``check_tested_names`` is false, its names are not
    validated and it is instead rejected for having no passed review. If ``keep_latest`` is true, checks are read
    from ``LatestChecksCache`` instead of scanning the history, which is worthwhile when more batches follow.
    """
    call_columns = calls.columns
    new_calls = calls.dropDuplicates(["seq"])
    if CALL_LOG in store:
        # Calls arrive nearly in order, so the range filter lets Parquet statistics skip most of the log.
        applied_calls = store[CALL_LOG].filter(
            col("seq").between(*calls.agg(F.min("seq"), F.max("seq")).first())
        )
        new_calls = new_calls.join(applied_calls, "seq", "left_anti")
    calls, counts = materialize_with_metrics(
        new_calls,
        all=count("*"),
        **{kind: count_if(col("kind") == kind) for kind in KINDS}
    )
    if not counts["all"] and CALL_LOG in store:
        return

    cache = LatestChecksCache(store, calls) if keep_latest else None
    resolved = _resolve_calls(
        store,
        calls,
        [kind for kind in KINDS if counts[kind]],
        check_tested_names,
        cache,
    )
    unknown_kind_calls = calls.filter(~col("kind").isin(*KINDS)).withColumns(
        {"outcome": lit(INVALID), "row_id": lit(None).cast("bigint")}
    )
    results = union_by_name([unknown_kind_calls, *resolved.values()])
    log_changes = {
        CALL_LOG: Append(
            results.select(
                "seq", "kind", "outcome", "check_id", "row_id", "xp_id", "xp_amount"
            )
        ),
        REFUSED_CALLS: Append(
            results.filter(~is_accepted()).select(
                *call_columns, col("outcome").alias("reason")
            )
        ),
    }
    store.commit(
        _table_changes(store, resolved)
        | log_changes
        | (cache.changes(resolved.get(REVIEW)) if cache else {})
    )


def get_call_outcomes(store: Store, calls: DataFrame) -> DataFrame:
    """Return the logged outcomes of the given calls, omitting calls that have not been applied."""
    return semi_join(store[CALL_LOG], calls.select("seq"))


def recorded_reviews(store: Store, outcomes: DataFrame) -> DataFrame:
    """Return the review events inserted by the logged calls, with the peer, task and date of each check."""
    inserted_ids = outcomes.filter(is_accepted() & (col("kind") == REVIEW)).select(
        col("row_id").alias("id")
    )
    events = semi_join(store["p2p"], inserted_ids)
    return events.join(rename_id_to_check_id(store["checks"]), "check_id").select(
        *events.columns, "peer", "task", "date"
    )


def _resolve_calls(
    store: Store,
    calls: DataFrame,
    kinds: list[str],
    check_tested_names: bool,
    cache: LatestChecksCache | None,
) -> dict[str, DataFrame]:
    """Resolve calls in dependency order and return the results keyed by kind.

    Three passes suffice: reviews depend on no other kind, auto-checks depend on reviews, and awards on both.
    """
    checks = store["checks"]
    p2p = store["p2p"]
    resolved = {}

    def filter_by_kind(kind: str) -> DataFrame:
        return calls.filter(col("kind") == kind)

    def get_validated_calls(kind: str, *columns: str) -> DataFrame:
        valid_keys = {
            column: store[_REFERENCED_TABLE_BY_COLUMN[column]].select(
                key_of(_REFERENCED_TABLE_BY_COLUMN[column])
            )
            for column in columns
        }
        return validate_calls(filter_by_kind(kind), valid_keys)

    if REVIEW in kinds:
        reviews = get_validated_calls(REVIEW, "peer", "task", "checking_peer")
        latest = cache.rows if cache else find_latest_checks_for_calls(reviews, checks)
        resolved[REVIEW] = resolve_review_calls(
            reviews, latest, store.highest_id("checks"), store.highest_id("p2p")
        )
    if AUTOCHECK in kinds:
        autochecks = (
            get_validated_calls(AUTOCHECK, "peer", "task")
            if check_tested_names
            else get_validated_calls(AUTOCHECK)
        )
        latest = (
            cache.rows
            if cache
            else find_latest_checks_for_calls(autochecks, checks, p2p)
        )
        resolved[AUTOCHECK] = resolve_autocheck_calls(
            autochecks, latest, store.highest_id("verter"), resolved.get(REVIEW)
        )
    if AWARD in kinds:
        events = union_by_name(resolved.values()) if resolved else None
        resolved[AWARD] = resolve_award_calls(
            filter_by_kind(AWARD),
            checks,
            store["tasks"],
            p2p,
            store["verter"],
            store["xp"],
            events,
        )
    return resolved


def _table_changes(store: Store, resolved: dict[str, DataFrame]) -> dict[str, Change]:
    changes = {}
    if REVIEW in resolved:
        events = new_events(resolved[REVIEW])
        changes["checks"] = Append(new_checks(resolved[REVIEW]))
        changes["p2p"] = Append(events)
        changes[LEDGER] = build_ledger_upsert(
            store, materialize(aggregate_review_events(events, PAIR_KEY))
        )
    if AUTOCHECK in resolved:
        changes["verter"] = Append(new_events(resolved[AUTOCHECK]))
    if AWARD in resolved:
        changes["xp"] = Append(new_awards(resolved[AWARD]))
    return changes
