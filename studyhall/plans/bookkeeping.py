"""Write-time bookkeeping: post points for review events to the ledger and validate awards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.operators.awards import AWARD_RULES, judge_awards
from studyhall.operators.check_facts import (
    rename_id_to_check_id,
    aggregate_by_check_and_reviewer,
)
from studyhall.operators.joins import lookup
from studyhall.operators.ledger import (
    PAIR_KEY,
    backfill_ledger,
    ledger_changes,
    pair_totals,
)
from studyhall.operators.pruning import KeyFilter
from studyhall.schema import LEDGER
from studyhall.sources.store import Append, Change, Replace, Store, Upsert

# Tables of review event ids already received from a feed, and of events not posted because their check is missing.
SEEN_EVENTS = "seen_events"
UNBOOKED_EVENTS = "unbooked_events"


def rebuild_ledger(store: Store, occasion: str | None = None) -> None:
    """Overwrite the ledger with a backfill from all stored verdicts. ``occasion`` is an optional idempotency key."""
    if occasion is None or not store.has_applied(occasion):
        store.commit(
            {LEDGER: Replace(backfill_ledger(store["p2p"], store["checks"]))}, occasion
        )


def post_review_events(
    store: Store, events: DataFrame, source: str, batch: int = 0
) -> None:
    """Post the points for a batch of review events to the ledger. Retrying a batch is idempotent."""
    if not store.has_applied(source, batch):
        store.commit(build_posting_changes(store, events), source, batch)


def post_new_events(store: Store, events: DataFrame) -> None:
    """Post points only for event ids that no earlier run has seen, so that a growing feed is processed incrementally."""
    if SEEN_EVENTS in store:
        events = materialize(
            events.join(
                KeyFilter(events.select("id"))(store[SEEN_EVENTS]), "id", "left_anti"
            )
        )
    store.commit(
        build_posting_changes(store, events)
        | {SEEN_EVENTS: Append(events.select("id"))}
    )


def build_posting_changes(store: Store, events: DataFrame) -> dict[str, Change]:
    """Build the changes that post review events to the ledger in ``id`` order."""
    checks = KeyFilter(events.select("check_id"))(store["checks"], "id")
    pairs, metrics = materialize_with_metrics(
        pair_totals(aggregate_by_check_and_reviewer(events, checks, "left")),
        strays=count_if(isnull("checked_peer")),
    )
    changes = {LEDGER: build_ledger_upsert(store, pairs.dropna(subset="checked_peer"))}
    if metrics["strays"]:
        changes[UNBOOKED_EVENTS] = Append(
            lookup(events, rename_id_to_check_id(checks), ["check_id"], "left_anti")
        )
    return changes


def get_ledger_rows(store: Store, pairs: DataFrame) -> DataFrame:
    """Return a superset of the ledger rows for ``pairs``. With few pairs, almost all other rows are pruned from the scan."""
    return store.subset(LEDGER, KeyFilter(pairs.select(*PAIR_KEY)))


def build_ledger_upsert(
    store: Store, pairs: DataFrame, existing: DataFrame | None = None
) -> Upsert:
    """Build the upsert for materialized totals per pair. Pass ``existing`` to reuse a result of ``get_ledger_rows``."""
    existing = get_ledger_rows(store, pairs) if existing is None else existing
    return Upsert(ledger_changes(existing, pairs, store.highest_id(LEDGER)), ["id"])


def flag_award_violations(store: Store, awards: DataFrame) -> DataFrame:
    """Set ``fault``, where it is null, to the rule the award violates. Awards for unknown checks violate no rule."""
    evaluated = judge_awards(
        awards, *(store[name] for name in ("checks", "tasks", "p2p", "verter"))
    )
    violation = coalesce(
        "fault", when(col("outcome").isin(*AWARD_RULES), col("outcome"))
    )
    return evaluated.withColumn("fault", violation).drop("outcome")
