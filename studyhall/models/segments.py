"""Segment peers by campus arrival time using k-means.

With random initialization, about one run in five converges to a poor local optimum, and which one depends on
input partitioning. Profiles are therefore first aggregated on a coarse grid, where restarts are cheap,
and the best result initializes the iterations over all peers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, floor, lit

from studyhall.functions.clock import hour_of_day
from studyhall.functions.events import is_entry
from studyhall.lineage import materialize

SLOT_HOURS = 3
SLOTS = 24 // SLOT_HOURS

# Shares are rounded down to sixths. As they sum to 1, at most 3,003 cells can be occupied.
GRID_STEPS = 6
RESTARTS = 25
TOLERANCE = 1e-3


def arrival_profiles(swipes: DataFrame, min_entries: int) -> DataFrame:
    """Compute the ``profile`` (share of entries per three-hour slot) of each peer with at least ``min_entries``."""
    slot = floor(hour_of_day(col("time")) / SLOT_HOURS)
    shares = array(*(count_if(slot == n) / count("*") for n in range(SLOTS)))
    return (
        swipes.filter(is_entry())
        .groupBy("peer")
        .agg(count("*").alias("entries"), shares.alias("profile"))
        .filter(col("entries") >= min_entries)
    )


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add each profile's ``segment``. Segments are numbered from 0, from the earliest arrivals to the latest."""
    profiles = materialize(profiles)
    grid_cell = array(*(floor(col("profile")[n] * GRID_STEPS) for n in range(SLOTS)))
    sizes, means = _sizes_and_means(profiles, grid_cell)
    if not len(sizes):
        return profiles.withColumn("segment", lit(0))

    centres = _seed_centres(means, sizes, min(num_segments, len(sizes)))
    while True:
        previous = centres
        centres = _sizes_and_means(profiles, _nearest_centre_index(centres))[1]
        if (
            centres.shape == previous.shape
            and np.abs(centres - previous).max() < TOLERANCE
        ):
            break
    return profiles.withColumn(
        "segment",
        _nearest_centre_index(centres[np.argsort(centres @ np.arange(SLOTS))]),
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's peer count and mean profile. Decimal sums make the result independent of row order."""
    means = array(
        *(
            expr(f"double(avg(cast(profile[{n}] AS decimal(12, 11))))")
            for n in range(SLOTS)
        )
    )
    return segmented.groupBy("segment").agg(
        count("*").alias("peers"), means.alias("mean_profile")
    )


def _sizes_and_means(
    profiles: DataFrame, segment: Column
) -> tuple[np.ndarray, np.ndarray]:
    summaries = sorted(
        describe_segments(profiles.withColumn("segment", segment)).collect()
    )
    return np.array([row.peers for row in summaries]), np.array(
        [row.mean_profile for row in summaries]
    )


def _nearest_centre_index(centres: np.ndarray) -> Column:
    """Return the index of the centre c nearest to the profile p, found by minimizing |c|^2 - 2 c.p."""

    def build_score_sql(centre: np.ndarray) -> str:
        dot_product = " + ".join(
            f"profile[{n}] * {share:.17e}" for n, share in enumerate(centre)
        )
        return f"{centre @ centre:.17e} - 2 * ({dot_product})"

    scores = ", ".join(map(build_score_sql, centres))
    return expr(f"int(array_position(array({scores}), array_min(array({scores})))) - 1")


def _seed_centres(
    points: np.ndarray, weights: np.ndarray, num_centres: int
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs (Arthur and Vassilvitskii, 2007) on grid cells."""
    rng = np.random.default_rng(0)

    def sq_distances(centres) -> np.ndarray:
        return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = []
        while len(centres) < num_centres:
            sampling_weights = (
                weights * sq_distances(centres).min(axis=1) if centres else weights
            )
            centres.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ]
            )
        for _ in range(10):
            nearest = sq_distances(centres).argmin(axis=1)
            centres = [
                np.average(points, axis=0, weights=weights * (nearest == n))
                for n in np.unique(nearest)
            ]
        return np.array(centres)

    return min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=1),
    )
