"""Experience point (XP) reports: awards, rankings and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, xxhash64

from studyhall.lineage import materialize
from studyhall.operators.check_facts import awarded_checks, rename_id_to_check_id
from studyhall.operators.joins import lookup
from studyhall.operators.ordering import with_running_values


def xp_awards(xp: DataFrame, checks: DataFrame, peers: DataFrame) -> DataFrame:
    """Return every award with its peer and task, sorted by peer.

    Including id in the sort key lets one peer's rows be split across multiple Spark tasks.
    """
    awards = xp.join(rename_id_to_check_id(checks), "check_id").join(
        peers, col("peer") == col("nickname"), "left_semi"
    )
    return awards.orderBy("peer", "id").select(
        "peer", "task", col("xp_amount").alias("xp")
    )


def top_xp_peer(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the peer with the highest total XP, including retakes. Ties are broken by ascending nickname."""
    xp_per_check = xp.groupBy("check_id").agg(F.sum("xp_amount").alias("xp"))
    totals = (
        xp_per_check.join(rename_id_to_check_id(checks), "check_id")
        .groupBy("peer")
        .agg(F.sum("xp").alias("xp"))
    )
    return totals.orderBy(desc("xp"), "peer").limit(1)


def xp_leaderboard(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Rank all peers by the sum of their best award per task. Ties share a rank and leave a gap, like SQL ``RANK``."""
    peer_totals = (
        xp.groupBy("check_id")
        .agg(F.max("xp_amount").alias("best"))
        .join(rename_id_to_check_id(checks), "check_id")
        .groupBy("peer", "task")
        .agg(F.max("best").alias("best"))
        .groupBy("peer")
        .agg(count("*").alias("tasks_completed"), F.sum("best").alias("xp"))
    )
    scores = materialize(
        peers.select(col("nickname").alias("peer"))
        .join(peer_totals, "peer", "left")
        .fillna(0)
    )

    score_counts = (
        scores.groupBy("xp")
        .agg(count("*").alias("holders"))
        .withColumn("descending", -col("xp"))
    )
    ranks = with_running_values(
        score_counts, [], ["descending"], sums={"at_or_above": col("holders")}
    ).select("xp", (col("at_or_above") - col("holders") + 1).alias("place"))
    return lookup(scores, ranks, ["xp"], "inner")


def review_audit_sample(
    checks: DataFrame, xp: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of up to ``size`` awarded checks per task, with each task's population size.

    The checks with the lowest seeded hashes are selected, so the sample doesn't depend on partitioning or row order.
    """
    eligible = awarded_checks(checks, xp).withColumn(
        "lot", xxhash64(lit(seed), "check_id")
    )
    if size <= int(
        checks.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold Spark applies the limit before the shuffle, so even a hot key has few rows to sort.
        ranked = eligible.withColumn(
            "draw", row_number().over(Window.partitionBy("task").orderBy("lot"))
        )
    else:
        ranked = with_running_values(
            materialize(eligible), ["task"], ["lot"], sums={"draw": lit(1)}
        )
    sampled = ranked.filter(col("draw") <= size)
    eligible_counts = eligible.groupBy("task").agg(count("*").alias("eligible"))
    return sampled.join(eligible_counts, "task").select(
        "check_id", "task", "peer", "eligible"
    )
