"""Recommend new reviewers for each peer.

Reviews mostly stay within small study groups, found by community detection on the review graph. A candidate
gets a vote for each member of the peer's group they have reviewed, and one more if the peer has
reviewed them. Ties go to the candidate who has reviewed more peers overall.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, stack

from studyhall.functions.events import is_verdict
from studyhall.lineage import materialize, materialize_with_stats
from studyhall.operators.check_facts import aggregate_by_check_and_reviewer
from studyhall.operators.communities import modularity_communities
from studyhall.operators.joins import lookup, repeat_rows, union_by_name
from studyhall.operators.ordering import number_rows, with_running_values

# Two merge steps produce groups of about seven peers, which predict better than full communities.
GROUPING_STEPS = 2


def count_review_interactions(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Count verdicts per ``peer`` and ``reviewer`` pair as ``weight``, excluding self-reviews."""
    return (
        aggregate_by_check_and_reviewer(p2p.filter(is_verdict()), checks)
        .filter(col("peer") != col("checking_peer"))
        .groupBy("peer", col("checking_peer").alias("reviewer"))
        .agg(F.sum("verdicts").alias("weight"))
    )


def suggest_reviewers(
    interactions: DataFrame, top_k: int, grouping_steps: int = GROUPING_STEPS
) -> DataFrame:
    """Return, for each peer in ``interactions``, the ``top_k`` candidates who have not reviewed them yet.

    The result is exact without scoring all pairs. Candidates are ranked once per group and once globally, and
    each peer takes only enough of each ranking to leave ``top_k`` after excluding themselves and past reviewers.
    """
    interactions = materialize(interactions)
    groups = materialize_with_stats(assign_study_groups(interactions, grouping_steps))
    popularity = materialize(
        interactions.groupBy("reviewer").agg((-count("*")).alias("obscurity"))
    )
    popularity = materialize_with_stats(
        number_rows(popularity, ["obscurity", "reviewer"], "standing").drop("obscurity")
    )
    votes = materialize(
        interactions.join(groups, "peer")
        .groupBy("group", "reviewer")
        .agg(count("*").alias("votes"))
        .join(popularity, "reviewer")
        .withColumn("fewest_last", -col("votes"))
    )
    group_ranks = with_running_values(
        votes, ["group"], ["fewest_last", "standing"], sums={"position": lit(1)}
    )

    exclusion_counts = (
        interactions.groupBy("peer")
        .agg((count("*") + 1).alias("skipped"))
        .join(groups, "peer")
    )
    candidate_positions = repeat_rows(exclusion_counts, col("skipped") + top_k)
    reviewed_by_peer = interactions.select(
        col("reviewer").alias("peer"), col("peer").alias("reviewer")
    )
    candidates = (
        union_by_name(
            [
                candidate_positions.join(group_ranks, ["group", "position"]),
                lookup(
                    candidate_positions,
                    popularity.withColumnRenamed("standing", "position"),
                    ["position"],
                    "inner",
                ),
                reviewed_by_peer.join(exclusion_counts, "peer").withColumn(
                    "favour", lit(1)
                ),
            ]
        )
        .filter(col("peer") != col("reviewer"))
        .groupBy("peer", "reviewer", "group")
        .agg(count("favour").alias("favour"))
        .join(interactions, ["peer", "reviewer"], "left_anti")
    )

    score = col("favour") + coalesce("votes", lit(0))
    rank = row_number().over(
        Window.partitionBy("peer").orderBy(score.desc(), "standing")
    )
    return (
        candidates.join(
            votes.select("group", "reviewer", "votes"), ["group", "reviewer"], "left"
        )
        .join(popularity, "reviewer")
        .select("peer", rank.alias("place"), "reviewer")
        .filter(col("place") <= top_k)
    )


def assign_study_groups(
    interactions: DataFrame, steps: int = GROUPING_STEPS
) -> DataFrame:
    """Assign a ``group`` to every ``peer`` that appears in ``interactions`` as a reviewer or reviewee."""
    both_directions = stack(lit(2), "peer", "reviewer", "reviewer", "peer").alias(
        "source", "target"
    )
    edges = (
        interactions.select(both_directions, "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    return modularity_communities(edges, max_steps=steps).toDF("peer", "group")
