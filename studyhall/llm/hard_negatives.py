"""Hard negative mining: find candidates with a different label that score almost as high as an anchor's positives.

Anchors are scored against candidates in two blockwise ``VerticalScan`` passes. The first finds the positives, whose
scores define the score windows that the second searches for negatives. Each block emits only its local top matches.
"""

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    row_number,
    struct,
)

from studyhall.lineage import materialize
from studyhall.llm.runtime import Columns, map_arrow_partitions
from studyhall.llm.vector_blocks import (
    as_longs,
    iter_block_pairs,
    checked_score,
    align_for_exact_products,
    pack_vector_blocks,
    cross_join_blocks,
)
from studyhall.llm.vertical_scan import VerticalScan

BLOCK_ROWS = 8192

_POSITIVE_TYPE = "struct<rank: int, vec_id: long, score: long>"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return training triples: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

    Both inputs have ``vec_id``, an integer ``label`` and a ``vector`` produced by ``quantize``. Scores are inner
    products. An anchor's positives are its top candidates with the same label and a different id. Each positive is
    paired with the top ``negatives`` candidates of other labels whose ``negative_score`` is within ``percent_range``
    (inclusive) of the ``positive_score``. That range is empty for a positive that scores below 0. If too few
    candidates qualify, all are returned; ties go to the smaller id.

    Rows with a null id, label or vector are dropped, and other columns are ignored. Missing components count as 0.
    Duplicate rows count separately in every role. If either input is empty, so is the result. Components may have any
    magnitude, but the job fails if the score of a positive or a returned negative overflows 64 bits.
    """
    if min(positives, negatives) < 1:
        raise ValueError("positives and negatives must be at least 1")
    anchors = materialize(
        _select_valid_vectors(anchors)
        .hint("rebalance")
        .withColumn("anchor", monotonically_increasing_id())
    )
    candidate_blocks = pack_vector_blocks(_select_valid_vectors(candidates), block_rows)

    matches = map_arrow_partitions(
        cross_join_blocks(pack_vector_blocks(anchors, block_rows), candidate_blocks),
        partial(_find_local_positives, positives),
        "anchor long, vec_id long, score long",
    )
    top_positives = _top_n_per_group(matches, positives, "anchor").groupBy("anchor")
    top_positives = top_positives.agg(
        collect_list(struct("rank", "vec_id", checked_score("score"))).alias(
            "positives"
        )
    )

    matches = map_arrow_partitions(
        cross_join_blocks(
            pack_vector_blocks(anchors.join(top_positives, "anchor"), block_rows),
            candidate_blocks,
        ),
        partial(_find_local_negatives, negatives, percent_range),
        f"anchor long, anchor_id long, positive {_POSITIVE_TYPE}, vec_id long, score long",
    )
    return _top_n_per_group(matches, negatives, "anchor", "positive.rank").select(
        "anchor_id",
        col("positive.vec_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("positive.score").alias("positive_score"),
        checked_score("score").alias("negative_score"),
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "vector"
    ).dropna()


def _top_n_per_group(matches: DataFrame, count: int, *keys: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= count)


def _find_local_positives(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for anchors, candidates in iter_block_pairs(batches):
        vectors, columns = align_for_exact_products(anchors.matrix, candidates.matrix)
        scan = VerticalScan(columns)
        ids = candidates["vec_id"].to_numpy()
        labels = candidates["label"].to_numpy()
        matches = []
        for vector, vec_id, label in zip(
            vectors.T, anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        ):
            matches += scan.best_in_windows(
                vector, (labels == label) & (ids != vec_id), [(-inf, inf)], count
            )
        window_indices, row_indices, scores = _flatten_matches(matches)
        yield [anchors["anchor"].take(window_indices), ids[row_indices], scores]


def _find_local_negatives(
    count: int, percents: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    min_pct, max_pct = percents
    for anchors, candidates in iter_block_pairs(batches):
        vectors, columns = align_for_exact_products(anchors.matrix, candidates.matrix)
        scan = VerticalScan(columns)
        labels = candidates["label"].to_numpy()
        positives = anchors["positives"]
        matches = []
        for vector, label, anchor_positives in zip(
            vectors.T, anchors["label"].to_numpy(), positives.to_pylist()
        ):
            windows = [
                (-(-min_pct * p["score"] // 100), max_pct * p["score"] // 100)
                for p in anchor_positives
            ]
            matches += scan.best_in_windows(vector, labels != label, windows, count)
        window_indices, row_indices, scores = _flatten_matches(matches)
        anchor_indices = positives.value_parent_indices().take(window_indices)
        anchor_columns = [
            anchors[column].take(anchor_indices) for column in ("anchor", "vec_id")
        ]
        yield [
            *anchor_columns,
            positives.flatten().take(window_indices),
            candidates["vec_id"].take(row_indices),
            scores,
        ]


def _flatten_matches(
    matches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-window matches into arrays of window indices, row indices and scores."""
    row_indices, scores = zip(*matches)
    window_indices = np.repeat(np.arange(len(matches)), list(map(len, row_indices)))
    return window_indices, np.concatenate(row_indices), as_longs(np.concatenate(scores))
