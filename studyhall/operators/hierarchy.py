"""Traverse ``(node, parent)`` hierarchies of any depth, including those with cycles.

Each iteration doubles the path length with a self-join (pointer jumping). A hierarchy of depth d takes
log d iterations, whereas a recursive query would take d and stop at a configured recursion limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from studyhall.lineage import materialize_with_metrics


def depths(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``depth`` (distance to the root) for each node that reaches a root."""
    return _walk_to_roots(edges.withColumn("value", lit(True))).select(
        "node", col("depth").cast("int")
    )


def root_values(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that reaches a root, with that root's ``value`` from ``edges``."""
    return _walk_to_roots(edges).select("node", "value")


def flipped_root_values(edges: DataFrame) -> DataFrame:
    """Propagate a boolean as in ``root_values``, negating it at each edge where ``flips`` is true."""
    paths = _walk_to_roots(edges, col("flips"))
    return paths.select(
        "node", (col("value") != (col("depth") % 2 == 1)).alias("value")
    )


def nodes_on_root_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` in ``start_nodes`` and all of its ancestors. The hierarchy must be acyclic."""
    paths = edges.join(start_nodes.withColumn("reached", lit(True)), "node", "full")
    while True:
        reached_ancestors = (
            paths.filter("reached").selectExpr("parent AS node", "reached").dropna()
        )
        extended_paths = paths.join(
            paths.selectExpr("node AS parent", "parent AS next"), "parent", "left"
        )
        paths, metrics = materialize_with_metrics(
            extended_paths.unionByName(reached_ancestors, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("next").alias("parent"), bool_or("reached").alias("reached")),
            walking=expr("count_if(reached AND parent IS NOT NULL)"),
        )
        if not metrics["walking"]:
            return paths.filter("reached").select("node")


def _walk_to_roots(
    edges: DataFrame, counts_toward_depth: Column | bool = True
) -> DataFrame:
    paths = edges.select(
        "node",
        "parent",
        (col("parent").isNotNull() & counts_toward_depth).cast("int").alias("depth"),
        "value",
    )
    prev_finished_count = None
    can_advance = col("further").isNotNull()
    while True:
        parent_paths = paths.toDF("parent", "next", "further", "value_there")
        paths, metrics = materialize_with_metrics(
            paths.join(parent_paths, "parent", "left").select(
                "node",
                when(can_advance, col("next")).otherwise(col("parent")).alias("parent"),
                (col("depth").cast("bigint") + coalesce("further", lit(0))).alias(
                    "depth"
                ),
                when(can_advance, col("value_there"))
                .otherwise(col("value"))
                .alias("value"),
            ),
            finished=count_if(col("parent").isNull()),
            walking=count("parent"),
        )
        # Depths are contiguous, so if no new node reaches a root in this iteration, none will in a later one.
        if not metrics["walking"] or metrics["finished"] == prev_finished_count:
            return paths.filter(col("parent").isNull())
        prev_finished_count = metrics["finished"]


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``node``, ``ancestor`` and the shortest ``distance`` between them.

    A node in a cycle is its own ancestor.
    """
    paths = edges.dropna(subset="parent").select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    max_distance = 1
    while True:
        # Each node has one parent, so it has at most one path of length max_distance. Only that path is extended.
        longest_paths = paths.filter(col("distance") == max_distance).select(
            "node", col("ancestor").alias("via")
        )
        extended_paths = longest_paths.join(
            paths.withColumnRenamed("node", "via"), "via"
        ).select("node", "ancestor", (col("distance") + max_distance).alias("distance"))
        max_distance *= 2
        paths, metrics = materialize_with_metrics(
            paths.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance")),
            unfinished=count_if(col("distance") == max_distance),
        )
        if not metrics["unfinished"]:
            return paths
