"""Approximate aggregations using mergeable sketches whose size is bounded regardless of row count."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from studyhall.functions.events import is_verdict
from studyhall.functions.titles import extract_block_prefix
from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.operators.check_facts import rename_id_to_check_id, paired_reviews
from studyhall.operators.joins import for_every

# A theta sketch keeps the 2^13 lowest hashes of a set. Counts are exact up to that cardinality and have a standard
# error of 1.1% above it. Unlike a HyperLogLog estimate, the result doesn't depend on row order.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_peers_approx(swipes: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct peers for each day with a swipe and for the ``window_days`` days ending on that day."""
    daily_sketches = swipes.groupBy("date").agg(_peer_sketch())
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.max(when(col("age") == 0, theta_sketch_estimate("peers"))).alias(
                "daily_peers"
            ),
            theta_sketch_estimate(theta_union_agg("peers", SKETCH_BITS)).alias(
                "monthly_peers"
            ),
        )
        .dropna(subset="daily_peers")
    )


def review_duration_quantiles(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each task's finished review count and approximate review duration quantiles in seconds."""
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        paired_reviews(p2p)
        .dropna(subset="seconds")
        .join(rename_id_to_check_id(checks), "check_id")
        .groupBy("task")
        .agg(
            count("*").alias("reviews"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_reviewers_approx(p2p: DataFrame, min_share: float) -> DataFrame:
    """Return peers who gave at least ``min_share`` of all verdicts.

    Exact counts are used because they are partially aggregated before the shuffle.
    """
    counts = (
        p2p.filter(is_verdict())
        .groupBy("checking_peer")
        .agg(count("*").alias("verdicts"))
    )
    counts, metrics = materialize_with_metrics(counts, total=F.sum("verdicts"))
    return counts.filter(
        col("verdicts") >= math.ceil(Fraction(str(min_share)) * (metrics["total"] or 0))
    )


def block_overlap_approx(checks: DataFrame) -> DataFrame:
    """For each pair of blocks, estimate how many peers attempted either block and how many attempted both."""
    sketches = materialize(
        checks.groupBy("task")
        .agg(_peer_sketch())
        .groupBy(extract_block_prefix("task").alias("block"))
        .agg(theta_union_agg("peers", SKETCH_BITS).alias("peers"))
        .dropna(subset="block")
    )
    union_size = theta_sketch_estimate(theta_union("peers_1", "peers_2", SKETCH_BITS))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("peers_1", "peers_2")), union_size
    )
    return (
        for_every(
            sketches.toDF("block_1", "peers_1"), sketches.toDF("block_2", "peers_2")
        )
        .filter(col("block_1") < col("block_2"))
        .select(
            "block_1",
            "block_2",
            union_size.alias("either_peers"),
            intersection_size.alias("both_peers"),
        )
    )


def _peer_sketch() -> Column:
    """Aggregate a group's peers into a theta sketch. Names are hashed first because sketches ignore empty strings."""
    return theta_sketch_agg(xxhash64("peer"), SKETCH_BITS).alias("peers")
