"""Parallel agglomerative community detection that merges communities while modularity improves.

The algorithm follows Riedy, Meyerhenke, Ediger and Bader, "Parallel community detection for massive graphs"
(2011). Each iteration contracts the graph, so the first iteration dominates the cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.operators.graphs import ENDPOINT_COLUMNS, compose_labels, relabel

MIN_GAIN = 0.002


def modularity_communities(
    edges: DataFrame, max_steps: int | None = None, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected graph with an optional integer edge ``weight``.

    Only adjacent communities merge, and the result is deterministic for a given set of edges. An iteration that
    would lower modularity is discarded, and the algorithm stops once the gain is below ``min_gain``. Communities
    roughly triple in size per iteration, so set ``max_steps`` to get smaller ones.
    """
    if "weight" not in edges.columns:
        edges = edges.withColumn("weight", lit(1))
    edges = materialize(edges)
    volumes, total_volume, modularity = _compute_volumes_and_modularity(edges)
    levels = []
    while len(levels) != max_steps:
        labels, metrics = materialize_with_metrics(
            _merge_mutual_best_matches(edges, volumes, total_volume),
            merged=count_if(col("node") != col("label")),
        )
        if not metrics["merged"]:
            break
        edges = materialize(
            relabel(edges, labels)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
        )
        volumes, total_volume, new_modularity = _compute_volumes_and_modularity(edges)
        if new_modularity > modularity:
            levels.append(labels)
        if new_modularity < modularity + min_gain:
            break
        modularity = new_modularity
    return compose_labels(
        levels or [volumes.select("node", col("node").alias("label"))]
    )


def _compute_volumes_and_modularity(edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Return each community's volume (weighted degree), the total volume and the modularity."""
    internal_weight = when(col("source") == col("target"), col("weight")).otherwise(0)
    volume = col("volume").cast("decimal(18, 0)")
    communities, metrics = materialize_with_metrics(
        edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("volume"), F.sum(internal_weight).alias("inside")
        ),
        total=F.sum("volume"),
        inside=F.sum("inside"),
        squares=F.sum(volume * volume).cast("double"),
    )
    total_volume = metrics["total"] or 1
    return (
        communities.drop("inside"),
        total_volume,
        (metrics["inside"] or 0) / total_volume
        - (metrics["squares"] or 0) / total_volume**2,
    )


def _merge_mutual_best_matches(
    edges: DataFrame, volumes: DataFrame, total_volume: int
) -> DataFrame:
    """Merge each pair of mutual best matches, along with all communities whose best match is in that pair."""
    volume_product = col("source_volume").cast("double") * col("target_volume")
    # Observed minus expected edge weight, normalized so that large communities don't absorb all the others.
    affinity = (col("weight") - volume_product / total_volume) / sqrt(volume_product)
    tiebreaker = xxhash64(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
    best_matches = materialize(
        edges.filter("source != target")
        .join(volumes.toDF("source", "source_volume"), "source")
        .join(volumes.toDF("target", "target_volume"), "target")
        .filter(affinity > 0)
        .groupBy(col("source").alias("node"))
        .agg(F.max(struct(affinity, tiebreaker, "target"))["target"].alias("favourite"))
    )
    mutual_matches = best_matches.join(
        best_matches.toDF("favourite", "node"), ["node", "favourite"], "left_semi"
    ).select("favourite", least("node", "favourite").alias("core"))
    return (
        volumes.join(best_matches, "node", "left")
        .join(mutual_matches, "favourite", "left")
        .select("node", coalesce("core", "node").alias("label"))
    )
