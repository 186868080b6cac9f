"""Summary metrics with one row per peer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from studyhall.functions.events import is_verdict
from studyhall.operators.check_facts import rename_id_to_check_id, check_facts
from studyhall.operators.graphs import friendships
from studyhall.operators.joins import union_by_name
from studyhall.reports.points import ledger_postings

MEASURES = (
    "attempts",
    "xp",
    "reviews_given",
    "points_change",
    "friend_count",
    "recommended_by",
    "campus_days",
)
TOTALS = (
    "attempts",
    "review_events",
    "autocheck_events",
    "xp",
    "points_change",
    "badge_events",
)


def peer_profile(
    peers: DataFrame,
    checks: DataFrame,
    xp: DataFrame,
    p2p: DataFrame,
    ledger: DataFrame,
    friends: DataFrame,
    recommendations: DataFrame,
    swipes: DataFrame,
) -> DataFrame:
    """Aggregate study, review, points, friendship and attendance metrics for each peer."""

    def distinct_indicators(
        df: DataFrame, peer_col: str, value_col: str, measure: str
    ) -> DataFrame:
        return (
            df.select(col(peer_col).alias("peer"), value_col)
            .distinct()
            .withColumn(measure, lit(1))
        )

    xp_per_check = xp.groupBy("check_id").agg(F.sum("xp_amount").alias("xp"))
    non_self_recs = recommendations.withColumnRenamed("peer", "admirer").filter(
        "admirer != recommended_peer"
    )
    metric_dfs = [
        rename_id_to_check_id(checks)
        .join(xp_per_check, "check_id", "left")
        .withColumn("attempts", lit(1)),
        distinct_indicators(
            p2p.filter(is_verdict()), "checking_peer", "check_id", "reviews_given"
        ),
        ledger_postings(ledger).withColumnRenamed("points", "points_change"),
        friendships(friends)
        .filter("peer != friend")
        .withColumn("friend_count", lit(1)),
        distinct_indicators(
            non_self_recs, "recommended_peer", "admirer", "recommended_by"
        ),
        distinct_indicators(swipes, "peer", "date", "campus_days"),
    ]
    return _sums_per_peer(
        peers, metric_dfs, MEASURES, F.max("date").alias("last_active")
    )


def peer_totals(
    peers: DataFrame,
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
    ledger: DataFrame,
    swipes: DataFrame,
) -> DataFrame:
    """Return per-peer control totals for each written table, for reconciliation after a load."""
    attempts = check_facts(checks, p2p, verter, xp).selectExpr(
        "peer",
        "1 AS attempts",
        "starts + successes + failures AS review_events",
        "auto_events AS autocheck_events",
        "total_xp AS xp",
    )
    points = ledger_postings(ledger).withColumnRenamed("points", "points_change")
    return _sums_per_peer(
        peers,
        [attempts, points, swipes.selectExpr("peer", "1 AS badge_events")],
        TOTALS,
    )


def _sums_per_peer(
    peers: DataFrame,
    dfs: list[DataFrame],
    sum_cols: tuple[str, ...],
    *extra_aggs: Column
) -> DataFrame:
    enrolled = peers.select(col("nickname").alias("peer"), lit(True).alias("enrolled"))
    return (
        union_by_name([enrolled, *dfs])
        .groupBy("peer")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols),
            *extra_aggs,
            bool_or("enrolled").alias("enrolled"),
        )
        .filter("enrolled")
        .drop("enrolled")
    )
