"""Maintain the badge log partitioned by date, so that reports and late-arriving data touch only the relevant partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from studyhall.functions.events import is_entry
from studyhall.lineage import materialize
from studyhall.operators.constraints import (
    has_violations,
    validate_rows,
    row_level_violation,
    find_related_keys,
)
from studyhall.operators.pruning import KeyFilter
from studyhall.plans.inserting import build_integrity_error
from studyhall.schema import schema_of
from studyhall.sources.store import Append, Store

BADGE_LOG = "time_tracking"


def store_badge_events(store: Store, events: DataFrame) -> None:
    """Append a batch of events to their date partitions, skipping exact duplicates of stored events.

    Raises ``IntegrityError`` and writes nothing if a remaining event has a null, an invalid state, an id already used
    in any partition or an unknown peer. Peers aren't checked if the store has only the badge log and no peers table.
    """
    events = events.to(StructType.fromDDL(schema_of(BADGE_LOG)))
    if BADGE_LOG in store:
        events = materialize(
            events.join(
                KeyFilter(events.select("id"))(store[BADGE_LOG]),
                events.columns,
                "left_anti",
            )
        )
    existing_keys = find_related_keys(events, BADGE_LOG, store)
    if "peers" not in store:
        del existing_keys["peers"]
    if has_violations({BADGE_LOG: events}, existing_keys):
        flagged = events.withColumns(
            {
                "row_id": monotonically_increasing_id(),
                "fault": row_level_violation(BADGE_LOG),
            }
        )
        raise build_integrity_error(
            validate_rows(materialize(flagged), BADGE_LOG, existing_keys), BADGE_LOG
        )
    store.commit({BADGE_LOG: Append(events)})


def daily_manifest(swipes: DataFrame) -> DataFrame:
    """Return the event, entry and distinct peer counts and the id range for each date with a swipe."""
    return swipes.groupBy("date").agg(
        count("*").alias("events"),
        count_if(is_entry()).alias("entries"),
        count_distinct("peer").alias("peers"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
    )
