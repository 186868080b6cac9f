"""A persisted lookup table of the latest check and latest passed check per peer and task.

Calls are keyed by peer and task, while ``checks`` and ``p2p`` are sorted by check, so resolving a call's check requires
scanning both. A stream of calls therefore caches the results in a separate table, updated in the same commits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from studyhall.functions.events import is_success
from studyhall.lineage import materialize
from studyhall.operators.calls import PEER_TASK_KEY, is_accepted, latest_checks
from studyhall.operators.joins import semi_join, union_by_name
from studyhall.operators.pruning import KeyFilter
from studyhall.sources.store import Change, Replace, Store, Upsert

LATEST_CHECKS = "latest_checks"


class LatestChecksCache:
    """Cached ``rows`` for a batch of calls. Fully recomputed if another writer has changed the source tables."""

    def __init__(self, store: Store, calls: DataFrame):
        self._is_current = store.written_in(LATEST_CHECKS) >= max(
            1, *map(store.written_in, ("checks", "p2p"))
        )
        if self._is_current:
            self.rows = materialize(
                store.subset(LATEST_CHECKS, KeyFilter(calls.select(*PEER_TASK_KEY)))
            )
        else:
            self.rows = materialize(latest_checks(store["checks"], store["p2p"]))

    def changes(self, reviews: DataFrame | None) -> dict[str, Change]:
        """Return the cache updates to commit with the batch's resolved review calls, if any."""
        if reviews is None:
            return {} if self._is_current else {LATEST_CHECKS: Replace(self.rows)}
        check = col("check_id")
        updates = reviews.filter(is_accepted())
        updates = updates.select(
            *PEER_TASK_KEY,
            check.alias("latest_check"),
            when(is_success(), check).alias("latest_passed")
        )
        existing = (
            semi_join(self.rows, updates.select(*PEER_TASK_KEY))
            if self._is_current
            else self.rows
        )
        rows = (
            union_by_name([existing, updates])
            .groupBy(*PEER_TASK_KEY)
            .agg(*(F.max(name).alias(name) for name in updates.columns[2:]))
        )
        return {
            LATEST_CHECKS: (
                Upsert(rows, PEER_TASK_KEY) if self._is_current else Replace(rows)
            )
        }
