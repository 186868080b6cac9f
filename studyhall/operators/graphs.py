"""Graph algorithms on ``(source, target)`` edge lists.

All algorithms use joins and aggregations with map-side combine. Adjacency lists are never collected, so the cost
of a high-degree node is proportional to its edge count. Undirected graphs list every edge in both directions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from studyhall.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_with_stats,
)
from studyhall.operators.joins import lookup, union_by_name

ENDPOINT_COLUMNS = ("source", "target")

# After this many layers, BFS adds shortcut edges if the two-hop path count is within the per-edge or total budget.
_PLAIN_SEARCH_STEPS = 12
_MAX_PATHS_PER_EDGE = 64
_MIN_PATH_BUDGET = 5_000_000


def friendships(friends: DataFrame) -> DataFrame:
    """Return deduplicated ``(peer, friend)`` pairs in both directions, regardless of the stored direction."""
    symmetric_pairs = stack(lit(2), "peer_1", "peer_2", "peer_2", "peer_1").alias(
        "peer", "friend"
    )
    return friends.select(symmetric_pairs).distinct()


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from a ``(node, label)`` mapping."""
    for endpoint in ENDPOINT_COLUMNS:
        labelled = edges.join(
            labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = labelled.withColumn(endpoint, col("label")).select(*edges.columns)
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose ``(node, label)`` mappings into final labels. Each level's labels are the next level's nodes."""
    labels = levels[-1]
    for finer in reversed(levels[:-1]):
        coarser = labels.select(col("node").alias("label"), col("label").alias("final"))
        labels = finer.join(coarser, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` of an undirected graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the lowest hash among itself
    and its neighbours, and nodes with the same result merge. The graph shrinks by a constant factor per iteration
    on average, so even a long chain needs only O(log n) iterations.
    """
    edges, levels = materialize(edges), []
    while True:
        hashed_endpoints = [
            struct(xxhash64(lit(len(levels)), endpoint), col(endpoint).alias("node"))
            for endpoint in ENDPOINT_COLUMNS
        ]
        labels = edges.groupBy(col("source").alias("node")).agg(
            F.min(least(*hashed_endpoints))["node"].alias("label")
        )
        levels.append(materialize_with_stats(labels))
        edges, metrics = materialize_with_metrics(
            relabel(edges, levels[-1]).filter("source != target").distinct(),
            edges=count("*"),
        )
        if not metrics["edges"]:
            return compose_labels(levels)


def nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable ``node`` of an undirected graph.

    Uses multi-source breadth-first search (BFS), breaking ties by lowest origin. Edges from the frontier can only
    revisit the last two layers, so earlier layers need not be checked. A deep search implies long, sparse chains,
    where shortcut edges are cheap, so the stride keeps doubling while they stay within the path budget.
    """
    edges = materialize(edges.withColumn("length", lit(1)))
    layers = [
        materialize_with_stats(
            origins.select("node", lit(0).alias("hops"), col("node").alias("origin"))
        )
    ]
    depth = 0
    stride = 1
    next_shortcut_layer = _PLAIN_SEARCH_STEPS
    while True:
        frontier_edges = edges.join(
            layers[-1].filter(col("hops") == depth), col("source") == col("node")
        )
        layer, metrics = materialize_with_metrics(
            union_by_name(
                [
                    frontier_edges.selectExpr(
                        "target AS node", "hops + length AS hops", "origin"
                    ),
                    *layers[-2:],
                ]
            )
            .groupBy("node")
            .agg(F.min(struct("hops", "origin")).alias("nearest"))
            .select("node", "nearest.*")
            .filter(col("hops") > depth),
            farthest=F.max("hops"),
        )
        layers.append(layer)
        depth += stride
        if metrics["farthest"] != depth:
            return union_by_name(layers)
        if len(layers) >= next_shortcut_layer:
            edges = materialize_with_stats(
                edges.join(
                    union_by_name(layers), col("target") == col("node"), "left_anti"
                )
            )
            if _has_few_two_step_paths(edges):
                edges = materialize_with_stats(_add_two_hop_edges(edges))
                stride = 2 * stride
            else:
                next_shortcut_layer = 2 * len(layers)


def _has_few_two_step_paths(edges: DataFrame) -> bool:
    """Return whether a self-join of the edges fits the path budget, computing its size from node degrees."""
    endpoints = edges.select(
        stack(lit(2), "source", lit(True), "target", lit(False)).alias("node", "leaves")
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("leaves").alias("outgoing"), count("*").alias("total")
    )
    path_count, edge_count = degrees.selectExpr(
        "sum(double(outgoing) * (total - outgoing))", "sum(outgoing)"
    ).first()
    return edge_count is not None and path_count <= max(
        _MAX_PATHS_PER_EDGE * edge_count, _MIN_PATH_BUDGET
    )


def _add_two_hop_edges(edges: DataFrame) -> DataFrame:
    two_hop_edges = (
        edges.selectExpr("source", "target AS via", "length AS so_far")
        .join(edges.withColumnRenamed("source", "via"), "via")
        .selectExpr("source", "target", "so_far + length AS length")
    )
    return (
        union_by_name([edges, two_hop_edges])
        .filter("source != target")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.min("length").alias("length"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of PageRank iterations, with scores initialized to 1.

    Duplicate edges, self-loops and edges with an endpoint outside ``nodes`` are ignored. The score of dangling nodes
    (those without outgoing edges) is redistributed evenly, so the scores always sum to the node count.
    """
    edges = edges.filter("source != target").distinct()
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(
            nodes.select(col("node").alias(endpoint)), endpoint, "left_semi"
        )
    edges = materialize(edges)

    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("out_degree")
    )
    scores = nodes.join(out_degrees, "node", "left").withColumn("score", lit(1.0))
    dangling_share = avg(when(col("out_degree").isNull(), col("score")).otherwise(0.0))
    for _ in range(iterations):
        scores, metrics = materialize_with_metrics(scores, stranded=dangling_share)
        contributions = edges.join(scores, col("source") == col("node")).select(
            col("target").alias("node"),
            (damping * col("score") / col("out_degree")).alias("score"),
        )
        base_scores = scores.withColumn(
            "score", lit(1 - damping + damping * (metrics["stranded"] or 0.0))
        )
        scores = (
            union_by_name([base_scores, contributions])
            .groupBy("node")
            .agg(F.max("out_degree").alias("out_degree"), F.sum("score").alias("score"))
        )
    return scores.select("node", "score")


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle a -> b -> c -> a, starting at its lowest node, with its minimum edge weight.

    Edges must be distinct and weighted. Each cycle is enumerated only from its lowest-degree node, which avoids
    expanding paths through high-degree nodes. For m edges this yields O(m^1.5) candidates, matching the worst-case
    number of triangles.
    """
    edges = materialize(edges)
    degrees = (
        edges.select(explode(array("source", "target")).alias("node"))
        .groupBy("node")
        .count()
    )
    ranked_edges = lookup(
        edges, degrees.toDF("source", "source_degree"), ["source"], "inner"
    )
    ranked_edges = lookup(
        ranked_edges, degrees.toDF("target", "target_degree"), ["target"], "inner"
    )
    is_ascending = (col("source_degree") < col("target_degree")) | (
        (col("source_degree") == col("target_degree")) & (col("source") < col("target"))
    )
    ranked_edges = materialize(
        ranked_edges.select("source", "target", "weight", is_ascending.alias("climbs"))
    )

    cycles = (
        ranked_edges.filter("climbs")
        .drop("climbs")
        .toDF("a", "b", "ab")
        .join(
            ranked_edges.filter("NOT climbs").drop("climbs").toDF("c", "a", "ca"), "a"
        )
        .join(ranked_edges.drop("climbs").toDF("b", "c", "bc"), ["b", "c"])
    )
    canonical_rotation = least(
        array("a", "b", "c"), array("b", "c", "a"), array("c", "a", "b")
    )
    return cycles.select(
        *(canonical_rotation[i].alias(name) for i, name in enumerate("abc")),
        least("ab", "bc", "ca").alias("weight"),
    )
