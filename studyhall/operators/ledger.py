"""The review points ledger: the points each checking peer has earned from each checked peer.

A backfill counts verdicts. An incremental update counts starts, and initializes a new pair with one point
regardless of the type of its first event. The two methods differ for unfinished reviews.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from studyhall.functions.events import is_start, is_verdict
from studyhall.lineage import materialize
from studyhall.operators.check_facts import aggregate_by_check_and_reviewer
from studyhall.operators.joins import lookup
from studyhall.operators.ordering import number_rows, with_running_values

PAIR_KEY = ["checking_peer", "checked_peer"]


def pair_totals(review_counts: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_by_check_and_reviewer`` by checking and checked peer."""
    return review_counts.groupBy(
        "checking_peer", col("peer").alias("checked_peer")
    ).agg(
        *(F.sum(name).alias(name) for name in ("starts", "verdicts")),
        *(F.min(name).alias(name) for name in ("first_event", "first_start")),
    )


def backfill_ledger(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Build the full ledger with one point per verdict, assigning ids from 1 in pair key order."""
    pairs = pair_totals(
        aggregate_by_check_and_reviewer(p2p.filter(is_verdict()), checks)
    )
    points = materialize(
        pairs.select(*PAIR_KEY, col("verdicts").alias("points_amount"))
    )
    return number_rows(points, PAIR_KEY, "id").select("id", *points.columns)


def ledger_changes(existing: DataFrame, pairs: DataFrame, last_id: int) -> DataFrame:
    """Return the ledger rows to upsert for a batch of review events, given its materialized totals per pair.

    ``existing`` must include all ledger rows for these pairs. Each is incremented by its pair's start count. New pairs
    get sequential ids after ``last_id``, ordered by their first event.
    """
    updates = lookup(
        existing, pairs.filter(col("starts") > 0), PAIR_KEY, "inner"
    ).select(
        "id", *PAIR_KEY, (col("points_amount") + col("starts")).alias("points_amount")
    )
    new_pairs = pairs.join(
        existing.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti"
    ).select(*PAIR_KEY, _running_points().alias("points_amount"), "first_event")
    inserts = number_rows(materialize(new_pairs), ["first_event"], "id", after=last_id)
    return updates.unionByName(inserts.drop("first_event"))


def running_pair_points(
    existing: DataFrame, pairs: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each event's ``id`` and ``pair_points``, the sum of its pair's ledger rows just after it is posted.

    ``events`` must be materialized. See ``ledger_changes`` for ``existing`` and ``pairs``.
    """
    balances = existing.groupBy(*PAIR_KEY).agg(
        F.sum("points_amount").alias("points"), count("*").alias("entries")
    )
    opening_balances = pairs.join(balances, PAIR_KEY, "left").select(
        *PAIR_KEY,
        coalesce("points", _running_points() - col("starts")).alias("points"),
        coalesce("entries", lit(1)).alias("entries"),
    )
    running_starts = with_running_values(
        events.select("id", *PAIR_KEY, "state"),
        PAIR_KEY,
        ["id"],
        sums={"starts": is_start().cast("int")},
    )
    return lookup(running_starts, opening_balances, PAIR_KEY).selectExpr(
        "id", "points + entries * starts AS pair_points"
    )


def reconcile_ledgers(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the pairs whose backfilled and incremental points differ when both start from an empty ledger."""
    return (
        pair_totals(aggregate_by_check_and_reviewer(p2p, checks))
        .select(
            *PAIR_KEY,
            col("verdicts").alias("backfill_points"),
            _running_points().alias("running_points"),
        )
        .withColumn("difference", col("running_points") - col("backfill_points"))
        .filter(col("difference") != 0)
    )


def _running_points() -> Column:
    return col("starts") + when(col("first_event") == col("first_start"), 0).otherwise(
        1
    )
