"""Incrementally refresh a live store: import files with ledger posting and award validation, then apply calls.

Each step is a single commit and skips files and calls already recorded in the store's logs, so it is safe to rerun
after an interruption or when the feeds have new data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studyhall.operators.records import parse_lines
from studyhall.plans.loading import (
    import_parsed_files,
    repartition_lines,
    filter_new_files,
)
from studyhall.plans.write_path import apply_calls
from studyhall.sources.store import Store

_DELIVERY = "refresh"


def refresh_store(store: Store, lines: DataFrame, calls: DataFrame) -> None:
    """Import each new file in ``lines`` atomically, then apply the new ``calls``.

    Review events are loaded after all other tables except awards, and are posted to the ledger in file and line order.
    Awards are loaded last; an invalid award causes its whole file to be rejected.
    """
    lines = filter_new_files(store, lines)
    table = col("table_name")
    for booked, predicate in [
        (None, ~table.isin("p2p", "xp")),
        ("p2p", table == "p2p"),
        ("xp", table == "xp"),
    ]:
        batch = lines.filter(predicate)
        if count := batch.count():
            import_parsed_files(
                store,
                parse_lines(repartition_lines(batch, count)),
                _DELIVERY,
                booked=booked,
            )
    apply_calls(store, calls)
