"""Erase peers from a store's base tables, stream-derived tables and quarantine tables.

Erasure is one atomic commit: a rerun finds the same peers if the job stopped before the commit, and none if after.
Folders from earlier commits become unreferenced but are not deleted; ``list_unreferenced_folders`` lists them.
"""

import datetime
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, when

from studyhall.lineage import materialize_with_metrics
from studyhall.operators.erasure import ADDED, DELETED, PERSONAL_COLUMNS, Erasure
from studyhall.operators.joins import union_by_name
from studyhall.plans.inserting import REFUSED_ROWS
from studyhall.plans.latest_checks import LATEST_CHECKS
from studyhall.plans.loading import REFUSED_RECORDS
from studyhall.plans.write_path import CALL_LOG
from studyhall.schema import FEEDS, TABLES, key_of
from studyhall.sources import folders
from studyhall.sources.store import Change, Replace, Store

PLACEHOLDER_BIRTHDAY = datetime.date(1970, 1, 1)

_STORE_FOLDER_PATTERN = re.compile(r"/\d{6,}-[0-9a-f]{32}[^/]*$")


def erase_peers(store: Store, nicknames: DataFrame, placeholder: str) -> DataFrame:
    """Erase the given peers and return the ``table_name``, ``key_value`` and ``change`` of each affected row.

    Deletion cascades to their checks (with all events and awards), swipes, friendships and recommendations. In reviews
    of other peers and ledger rows shared with them, they are replaced by ``placeholder``, which is added as a peer.
    The report identifies the erased peers, so it is not persisted in the store.
    """
    erasure = Erasure(nicknames, store["checks"], placeholder)
    flagged = {
        table: erasure.apply(store[table]) for table in TABLES if table != "tasks"
    }
    if store["peers"].filter(col("nickname") == placeholder).isEmpty():
        placeholder_row = store.spark.range(0, 1, 1, 1).select(
            *map(lit, (placeholder, PLACEHOLDER_BIRTHDAY, ADDED))
        )
        flagged["peers"] = flagged["peers"].union(placeholder_row)

    def get_affected_rows(table: str) -> DataFrame:
        key = col(key_of(table)).cast("string").alias("key_value")
        return (
            flagged[table]
            .select(lit(table).alias("table_name"), key, "change")
            .dropna(subset="change")
        )

    report, metrics = materialize_with_metrics(
        union_by_name(map(get_affected_rows, flagged)), tables=collect_set("table_name")
    )
    changes = {
        table: Replace(_drop_deleted_rows(flagged[table]))
        for table in metrics["tables"]
    }
    if not erasure.leavers.isEmpty():
        changes |= _build_log_erasure_changes(store, erasure)
    if changes:
        store.commit(changes)
    return report


def list_unreferenced_folders(store: Store) -> list[str]:
    """List the store's folders that no table references: those from earlier commits and aborted or in-progress writes."""
    spark = store.spark
    root = folders.qualify_path(store.spark, store.location)
    referenced_paths = {
        path for layout in store.layouts().values() for path in layout.paths
    }
    table_paths = [f"{root}/{name}" for name in folders.list_visible_names(spark, root)]
    paths = (
        f"{table_path}/{name}"
        for table_path in table_paths
        for name in folders.list_visible_names(spark, table_path)
    )
    return sorted(
        path
        for path in paths
        if path not in referenced_paths and _STORE_FOLDER_PATTERN.search(path)
    )


def _drop_deleted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~col("change").eqNullSafe(DELETED)).drop("change")


def _build_log_erasure_changes(store: Store, erasure: Erasure) -> dict[str, Change]:
    """Build the erasure changes for tables outside ``TABLES``, preserving the state that keeps other jobs idempotent."""
    changes = {}
    for name in set(store) - TABLES.keys():
        rows = store[name]
        if name in FEEDS or name == LATEST_CHECKS:
            # Safe to drop: feeds only reference files in the initial data folder, and the latest checks are rebuilt.
            changes[name] = None
        elif name == REFUSED_RECORDS:
            # A malformed line can contain a name anywhere, so redact it. Its file and line number still locate it.
            changes[name] = Replace(
                rows.withColumn("line_text", lit(None).cast("string"))
            )
        elif name == REFUSED_ROWS:
            changes[name] = Replace(_drop_erased_peer_rejections(rows, erasure))
        elif name == CALL_LOG:
            redacted_cols = {
                column: when(isnull("change"), col(column))
                for column in rows.columns[3:]
            }
            changes[name] = Replace(erasure.apply(rows).withColumns(redacted_cols))
        elif set(PERSONAL_COLUMNS) & set(rows.columns):
            changes[name] = Replace(_drop_deleted_rows(erasure.apply(rows)))
    return changes


def _drop_erased_peer_rejections(rejected: DataFrame, erasure: Erasure) -> DataFrame:
    table_columns = [
        (table, field.name) for table, fields in TABLES.items() for field in fields
    ]
    personal_cols = {
        name: coalesce(
            *(f"{table}.{column}" for table, column in table_columns if column == name)
        )
        for name in PERSONAL_COLUMNS
    }
    return erasure.apply(rejected.withColumns(personal_cols)).filter("change IS NULL")
