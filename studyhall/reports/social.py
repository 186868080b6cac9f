"""Reports on the friendship and recommendation graphs, for finding reviewers and helpers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, rank

from studyhall.operators import graphs
from studyhall.operators.check_facts import awarded_checks
from studyhall.operators.communities import MIN_GAIN, modularity_communities
from studyhall.operators.joins import join_many_to_many, lookup


def friend_recommendations(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return everyone recommended by each peer's friends, sorted by peer and ascending vote count."""
    return _friend_votes(friends, recommendations).orderBy(
        "peer", "votes", "recommended_peer"
    )


def best_recommended_reviewer(
    friends: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the reviewer most recommended by each peer's friends, including ties.

    Spark applies the rank limit before the shuffle, so even for a high-degree peer only each partition's
    top-ranked rows are shuffled.
    """
    vote_rank = rank().over(Window.partitionBy("peer").orderBy(desc("votes")))
    return (
        _friend_votes(friends, recommendations)
        .withColumn("place", vote_rank)
        .filter("place = 1")
        .drop("place")
    )


def friend_circles(peers: DataFrame, friends: DataFrame) -> DataFrame:
    """Find the connected components of the friendship graph, each labelled with its lowest nickname."""
    return _name_groups(
        peers, graphs.connected_components(_friendship_edges(friends)), "circle"
    )


def friend_communities(
    peers: DataFrame, friends: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Detect communities in the friendship graph by modularity, each labelled with its lowest nickname."""
    return _name_groups(
        peers,
        modularity_communities(_friendship_edges(friends), min_gain=min_gain),
        "community",
    )


def friend_hops_to_helper(
    peers: DataFrame, friends: DataFrame, checks: DataFrame, xp: DataFrame, task: str
) -> DataFrame:
    """For each peer, find the nearest peer in the friendship graph who has completed ``task``, if any."""
    helpers = awarded_checks(checks.filter(col("task") == task), xp).select(
        col("peer").alias("node")
    )
    nearest_helpers = graphs.nearest_origin(
        _friendship_edges(friends), helpers.distinct()
    )
    return (
        _nodes(peers)
        .join(nearest_helpers, "node", "left")
        .toDF("peer", "hops", "helper")
    )


def reviewer_influence(
    peers: DataFrame, recommendations: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over recommendations, so those from well-recommended peers weigh more. Scores average 1."""
    edges = recommendations.select(
        col("peer").alias("source"), col("recommended_peer").alias("target")
    )
    return graphs.page_rank(_nodes(peers), edges, iterations, damping).toDF(
        "peer", "score"
    )


def _friend_votes(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    # Duplicates are collapsed on both sides first, so the join yields one row per peer, friend and candidate.
    votes = recommendations.groupBy(
        col("peer").alias("friend"), "recommended_peer"
    ).count()
    return (
        join_many_to_many(graphs.friendships(friends), votes, ["friend"])
        .filter(col("peer") != col("recommended_peer"))
        .groupBy("peer", "recommended_peer")
        .agg(F.sum("count").alias("votes"))
    )


def _nodes(peers: DataFrame) -> DataFrame:
    return peers.select(col("nickname").alias("node"))


def _friendship_edges(friends: DataFrame) -> DataFrame:
    return graphs.friendships(friends.filter(col("peer_1") != col("peer_2"))).toDF(
        "source", "target"
    )


def _name_groups(peers: DataFrame, labels: DataFrame, group_col: str) -> DataFrame:
    """Map arbitrary group labels to each peer's group name and size. Unlabelled peers form singleton groups."""
    members = labels.join(_nodes(peers), "node", "left_semi")
    groups = members.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return (
        _nodes(peers)
        .join(lookup(members, groups, ["label"], "inner"), "node", "left")
        .select(
            col("node").alias("peer"),
            coalesce("lowest", "node").alias(group_col),
            coalesce("size", lit(1)).alias(f"{group_col}_size"),
        )
    )
