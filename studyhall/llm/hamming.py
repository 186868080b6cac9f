"""Cluster 64-bit fingerprints by Hamming distance using deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within distance ``k`` have a segment that differs in at most
one bit. That is about half the segments that exact matching needs, so they are twice as long and far more selective.
Fingerprints are bucketed by each segment's value. A bucket is indexed by its exact value and by each variant with one
bit replaced by a wildcard, and an equi-join on these signatures finds the candidate bucket pairs to compare.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_and,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    xxhash64,
)

from studyhall.lineage import materialize
from studyhall.llm.runtime import Columns, map_arrow_partitions
from studyhall.operators.graphs import connected_components
from studyhall.operators.joins import lookup

BUCKET_SIZE = 1024

_MAX_PENDING_EDGES = 1 << 20


def hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``fingerprint`` and component ``label`` for each fingerprint with a neighbour within ``max_distance``.

    Input fingerprints must be distinct. Skewed segment values are salted into buckets of about ``bucket_size``, which
    are compared in separate tasks. Tasks emit only enough edges to preserve connectivity, never all pairs of a group.
    """
    buckets = materialize(_bucket_by_segment(fingerprints, max_distance, bucket_size))
    pairs = _pair_neighbouring_buckets(buckets, max_distance)
    for side in ("left", "right"):
        members = buckets.select(
            col("list").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(members, side)
    verify = partial(_verify_edges, max_distance)
    edges = map_arrow_partitions(
        pairs.select("left_members", "right_members"),
        verify,
        "source long, target long",
    )
    symmetric_edges = edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("source", "target")
    )
    return connected_components(symmetric_edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _bucket_by_segment(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    num_segments = max_distance // 2 + 1
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            col("fingerprint")
            .bitwiseAND(_to_signed_int64((1 << high) - (1 << low)))
            .alias("value"),
        )
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    entries = fingerprints.select("fingerprint", inline(array(*segments)))
    hot_keys = (
        entries.groupBy("low", "value")
        .agg(ceil(count("*") / bucket_size).alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup(entries, hot_keys, ["low", "value"])
        .groupBy(
            "low", "high", "value", pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("all_set"),
            bit_or("fingerprint").alias("any_set"),
        )
        .withColumn("list", monotonically_increasing_id())
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _pair_neighbouring_buckets(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate bucket pairs (``left``, ``right``) whose segment values differ in at most one bit."""
    # -1 means no wildcard. When two values differ in the wildcard bit, the left one has a 0 there.
    variants = buckets.withColumn(
        "wildcard", explode(array_prepend(sequence("low", col("high") - 1), -1))
    )
    variants = variants.withColumn(
        "deleted", expr("if(wildcard < 0, 0L, value & shiftleft(1L, wildcard))")
    )

    def build_join_side(name: str, condition: str) -> DataFrame:
        signature = col("value").bitwiseXOR(col("deleted")).alias("signature")
        filtered = variants.filter(condition).select(
            "low", "wildcard", signature, "list", "all_set", "any_set"
        )
        return filtered.withColumnsRenamed(
            {"list": name, "all_set": f"{name}_all", "any_set": f"{name}_any"}
        )

    # Count the bits set in every member of one bucket and none of the other. Exact for single-member buckets.
    distance_lower_bound = expr(
        "bit_count(left_all & ~right_any | right_all & ~left_any)"
    )
    return (
        build_join_side("left", "deleted = 0")
        .join(
            build_join_side("right", "deleted != 0 OR wildcard < 0"),
            ["low", "wildcard", "signature"],
        )
        .filter(
            "wildcard >= 0 OR `left` < `right` OR `left` = `right` AND left_all != left_any"
        )
        .filter(distance_lower_bound <= max_distance)
        .select("left", "right")
    )


def _verify_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pending, num_pending = [], 0
    for batch in batches:
        for left, right in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            if len(rows):
                pending.append(np.stack([left[rows], right[columns]]))
                num_pending += len(rows)
            if num_pending >= _MAX_PENDING_EDGES:
                yield _spanning_edges(np.hstack(pending))
                pending, num_pending = [], 0
    if pending:
        yield _spanning_edges(np.hstack(pending))


def _spanning_edges(edges: np.ndarray) -> Columns:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[roots[is_leaf]]]
