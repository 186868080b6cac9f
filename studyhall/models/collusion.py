"""Detect signals of collusion between peers. The score prioritizes pairs for staff review and is not proof."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from studyhall.functions.events import is_failure
from studyhall.lineage import materialize, materialize_with_stats
from studyhall.operators.check_facts import rename_id_to_check_id, paired_reviews
from studyhall.operators.graphs import friendships
from studyhall.operators.joins import lookup
from studyhall.operators.ledger import PAIR_KEY
from studyhall.operators.ordering import number_rows

# A review is hasty if it takes less than this fraction of the geometric mean review duration for its task.
HASTY_SHARE = 0.33
# Smoothing pseudocount: a peer's bias with other peers shrinks toward 0 unless based on far more reviews than this.
PRIOR_REVIEWS = 8

# Weight of each signal in the risk score. The first three are z-scores clipped at 0.
WEIGHTS = {
    "leniency": 1.0,
    "haste": 1.0,
    "overturn": 0.7,
    "reciprocity": 1.0,
    "closeness": 0.3,
}


def collusion_risk(
    checks: DataFrame,
    p2p: DataFrame,
    verter: DataFrame,
    friends: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Rank every (checking peer, checked peer) pair with at least one verdict by ``risk_score``.

    - leniency: more passes than expected from the tasks and from both peers' results with other peers
    - haste: more very short passing reviews than expected for the tasks
    - overturn: more passes that later failed the automated check than expected for the tasks
    - reciprocity: passes returned in the other direction, on a log scale
    - closeness: 0.5 for being friends, plus 0.5 for having transferred points in both directions
    """
    pairs = materialize(_aggregate_pair_stats(checks, p2p, verter))
    enriched = _join_reverse_pair(
        pairs, pairs.select(*PAIR_KEY, col("passes").alias("passes_returned"))
    )
    for role in PAIR_KEY:
        totals = pairs.groupBy(role).agg(
            F.sum("surplus").alias("all_surplus"), F.sum("reviews").alias("all_reviews")
        )
        peer_bias = (col("all_surplus") - col("surplus")) / (
            col("all_reviews") - col("reviews") + PRIOR_REVIEWS
        )
        enriched = (
            lookup(enriched, totals, [role])
            .withColumn(f"{role}_habit", peer_bias)
            .drop(*totals.columns[1:])
        )

    transfers = ledger.filter(col("points_amount") > 0).select(*PAIR_KEY).distinct()
    transfer_flags = _join_reverse_pair(
        transfers, transfers.withColumn("traded_points", lit(True))
    )
    friend_flags = (
        friendships(friends).toDF(*PAIR_KEY).withColumn("are_friends", lit(True))
    )
    combined_bias = col("checking_peer_habit") + col("checked_peer_habit")
    signals = {
        "leniency": _positive_z_score(
            col("surplus") - col("reviews") * combined_bias, col("pass_variance")
        ),
        "haste": _positive_z_score(
            col("hasty_passes") - col("usual_hasty"), col("usual_hasty")
        ),
        "overturn": _positive_z_score(
            col("overturned") - col("usual_overturned"), col("usual_overturned")
        ),
        "reciprocity": log1p(least("passes", "passes_returned")),
        "closeness": (col("are_friends").cast("int") + col("traded_points").cast("int"))
        / 2,
    }
    scored = materialize(
        enriched.join(transfer_flags, PAIR_KEY, "left")
        .join(friend_flags, PAIR_KEY, "left")
        .fillna({"passes_returned": 0, "traded_points": False, "are_friends": False})
        .select(
            *PAIR_KEY,
            *(
                "reviews",
                "passes",
                "hasty_passes",
                "overturned",
                "passes_returned",
                "are_friends",
                "traded_points",
            ),
            *(F.round(signal, 6).alias(name) for name, signal in signals.items()),
        )
        .withColumn(
            "risk_score",
            F.round(sum(col(name) * weight for name, weight in WEIGHTS.items()), 6),
        )
    )
    ranked = number_rows(
        scored.withColumn("highest_first", -col("risk_score")),
        ["highest_first", *PAIR_KEY],
        "place",
    )
    return ranked.select("place", *scored.columns)


def _aggregate_pair_stats(
    checks: DataFrame, p2p: DataFrame, verter: DataFrame
) -> DataFrame:
    """Aggregate observed counts per peer pair, along with the counts expected from per-task base rates."""
    test_failures = (
        verter.filter(is_failure())
        .select("check_id", lit(True).alias("test_failed"))
        .distinct()
    )
    reviews = materialize(
        paired_reviews(p2p)
        .join(rename_id_to_check_id(checks), "check_id")
        .filter(col("decided_by") != col("peer"))
        .join(test_failures, "check_id", "left")
        .select(
            col("decided_by").alias("checking_peer"),
            col("peer").alias("checked_peer"),
            "task",
            "seconds",
            (~col("failed")).cast("int").alias("passed"),
            (~col("failed") & col("test_failed").isNotNull())
            .cast("int")
            .alias("overturned"),
        )
    )
    thresholds = reviews.groupBy("task").agg(
        (HASTY_SHARE * expm1(avg(log1p("seconds")))).alias("hasty_below")
    )
    is_hasty_pass = when(col("seconds") < col("hasty_below"), col("passed")).otherwise(
        0
    )
    reviews = reviews.join(materialize_with_stats(thresholds), "task").withColumn(
        "hasty", is_hasty_pass
    )

    rate_exprs = [
        avg(name).alias(f"{name}_rate") for name in ("passed", "hasty", "overturned")
    ]
    base_rates = reviews.groupBy("task").agg(*rate_exprs)
    pass_rate = col("passed_rate")
    return (
        reviews.join(materialize_with_stats(base_rates), "task")
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("reviews"),
            F.sum("passed").alias("passes"),
            F.sum(col("passed") - pass_rate).alias("surplus"),
            F.sum(pass_rate * (1 - pass_rate)).alias("pass_variance"),
            F.sum("hasty").alias("hasty_passes"),
            F.sum("hasty_rate").alias("usual_hasty"),
            F.sum("overturned").alias("overturned"),
            F.sum("overturned_rate").alias("usual_overturned"),
        )
    )


def _join_reverse_pair(pairs: DataFrame, other: DataFrame) -> DataFrame:
    """Left join ``other`` on the reversed pair key, matching the same two peers with their roles swapped."""
    return pairs.join(
        other.toDF(*reversed(PAIR_KEY), *other.columns[2:]), PAIR_KEY, "left"
    )


def _positive_z_score(residual: Column, variance: Column) -> Column:
    """Return the z-score clipped at 0. Adding 1 to the variance keeps a single review from ranking a pair highly."""
    return greatest(residual / sqrt(variance + 1), lit(0.0))
