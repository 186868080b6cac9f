"""Erase peers from all tables while preserving referential integrity and what other peers have earned."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from studyhall.lineage import materialize_with_stats
from studyhall.operators.joins import lookup, union_by_name
from studyhall.operators.ledger import PAIR_KEY

DELETED = "deleted"
RENAMED = "renamed"
ADDED = "added"

# Deleting a peer cascades through these columns. ``PAIR_KEY`` columns only record a role in another peer's history.
OWNER_COLUMNS = ("nickname", "peer", "peer_1", "peer_2", "recommended_peer")
PERSONAL_COLUMNS = (*OWNER_COLUMNS, *PAIR_KEY, "check_id")


def find_inactive_peers(
    peers: DataFrame, checks: DataFrame, swipes: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return the ``nickname`` of each peer whose latest check or swipe is before ``cutoff``.

    Peers with no checks or swipes are not considered inactive.
    """
    activity = union_by_name(
        df.select(col("peer").alias("nickname"), "date") for df in (checks, swipes)
    )
    last_seen = activity.groupBy("nickname").agg(F.max("date").alias("date"))
    return (
        last_seen.filter(col("date") < cutoff)
        .join(peers, "nickname", "left_semi")
        .select("nickname")
    )


class Erasure:
    """Determine which rows to delete or anonymize when erasing peers. The ``placeholder`` peer is never erased."""

    def __init__(self, peers_to_erase: DataFrame, checks: DataFrame, placeholder: str):
        self.placeholder = placeholder
        self.leavers = materialize_with_stats(
            peers_to_erase.select("nickname")
            .filter(col("nickname") != placeholder)
            .distinct()
        )
        checks_to_erase = lookup(
            checks.select("id", "peer"),
            self.leavers.toDF("peer"),
            ["peer"],
            "left_semi",
        )
        self._checks = materialize_with_stats(checks_to_erase.select("id"))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``change`` column (null for unchanged rows) and anonymize renamed rows with the placeholder.

        A row is marked as deleted if it belongs to an erased peer or one of their checks, or if both ``PAIR_KEY``
        peers are erased.
        """
        flagged, erasure_flags = df, {}
        for column in (column for column in PERSONAL_COLUMNS if column in df.columns):
            keys = (self._checks if column == "check_id" else self.leavers).toDF(column)
            flagged = lookup(
                flagged, keys.withColumn(f"_{column}_goes", lit(True)), [column]
            )
            erasure_flags[column] = isnotnull(f"_{column}_goes")

        def is_any_erased(*columns: str) -> Column:
            return greatest(
                *(erasure_flags.get(column, lit(False)) for column in columns),
                lit(False),
            )

        is_deleted = is_any_erased(*OWNER_COLUMNS, "check_id") | is_any_erased(
            PAIR_KEY[0]
        ) & is_any_erased(PAIR_KEY[1])
        anonymized_columns = {
            name: when(erasure_flags[name], self.placeholder).otherwise(col(name))
            for name in PAIR_KEY
            if name in erasure_flags
        }
        change_type = when(is_deleted, DELETED).when(is_any_erased(*PAIR_KEY), RENAMED)
        return flagged.withColumns(anonymized_columns).select(
            *df.columns, change_type.alias("change")
        )
