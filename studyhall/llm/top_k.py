"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into slices. For each query and block of rows, a slice produces one list of partial scores.
A row's score is the sum of its partial scores across slices.

1. Each slice emits its top rows as candidates and reports its highest remaining partial score, which is an upper bound
   on the rest (the ``floors`` column). The k-th best candidate score becomes the query's cutoff. Pruning at the cutoff
   is safe because k rows are known to reach it.
2. The cutoff is sent to blocks whose bounds sum to at least that value; other blocks are pruned. To reach the cutoff,
   a row needs a partial score of at least ``cutoff / slices``, so only slices with a bound that high are rescanned.
3. Rows with such a partial score are scored exactly, unless the bounds of the other slices rule them out.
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
    inline,
    monotonically_increasing_id,
    row_number,
    struct,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.runtime import Columns, map_arrow_partitions, save
from studyhall.llm.vector_blocks import (
    VectorBlock,
    as_longs,
    as_matrix,
    iter_block_pairs,
    checked_score,
    align_for_exact_products,
    pack_vector_blocks,
    cross_join_blocks,
)
from studyhall.sources.folders import scratch_folder

BLOCK_ROWS = 1024

_MATCHES_SCHEMA = "found array<struct<place: long, vec_id: long, score: long>>"


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    slices: int = 2,
    depth: int = 32,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    Both inputs need ``vec_id`` and a ``vector`` produced by ``quantize``. Rows where either is null are dropped, and
    other columns are ignored. Candidates with the query's own id are excluded. If fewer than ``k`` remain, all are
    returned, so an empty input yields no rows. Ties go to the smaller id. Vectors may have any length, and shorter
    ones are zero-padded. Neither queries nor candidates are deduplicated. Components may have any magnitude, but the
    job fails if a returned score overflows 64 bits.

    The last three parameters only affect performance; ``depth`` is the number of candidates per slice in phase 1.
    """
    queries = materialize(
        _select_valid_vectors(queries)
        .hint("rebalance")
        .withColumn("query", monotonically_increasing_id())
    )
    row_blocks = pack_vector_blocks(_select_valid_vectors(candidates), block_rows)
    with scratch_folder(queries.sparkSession) as temp_dir:
        generate_candidates = partial(
            _generate_candidates, k, slices, max(depth, k + 1)
        )
        schema = f"query long, team long, block long, floors array<double>, reach double, {_MATCHES_SCHEMA}"
        block_results = save(
            map_arrow_partitions(
                cross_join_blocks(pack_vector_blocks(queries, block_rows), row_blocks),
                generate_candidates,
                schema,
            ),
            temp_dir,
        )
        initial_top_k = materialize(
            _first(k, block_results.select("query", "block", inline("found")))
        )

        blocks_to_rescan = _open_blocks(block_results, initial_top_k, queries, k).join(
            row_blocks, "block"
        )
        refined = map_arrow_partitions(
            blocks_to_rescan,
            partial(_refine_candidates, k, slices),
            f"query long, block long, {_MATCHES_SCHEMA}",
        )
        matches = (
            initial_top_k.drop("rank")
            .union(refined.select("query", "block", inline("found")))
            .distinct()
        )
        top_k = materialize(_first(k, matches))
    with_query_ids = top_k.join(
        queries.select("query", col("vec_id").alias("query_id")), "query"
    )
    return with_query_ids.select("query_id", "rank", "vec_id", checked_score("score"))


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("long"), "vector").dropna()


def _first(k: int, matches: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _open_blocks(
    heads: DataFrame, nominees: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """For each row block and query block, collect the queries that need a rescan into the ``asking`` column."""
    cutoffs = nominees.filter(col("rank") == k).select(
        "query", col("score").alias("cutoff")
    )
    pending = (
        heads.drop("found")
        .join(cutoffs, "query")
        .filter("reach >= cutoff")
        .join(queries, "query")
    )
    query_list = collect_list(struct("query", "vec_id", "vector", "cutoff", "floors"))
    return pending.groupBy("block", "team").agg(query_list.alias("asking"))


def _generate_candidates(
    k: int, slices: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield candidates and score bounds, skipping blocks that cannot reach a query's running top k in this task."""
    top_scores_by_block = {}
    for query_block, row_block in iter_block_pairs(batches):
        query_block_id, num_queries = query_block.packed["block"], len(
            query_block["query"]
        )
        top_scores = top_scores_by_block.get(
            query_block_id, np.full((num_queries, k), np.iinfo(np.int64).min)
        )
        query_idx, row_idx, scores, bounds = _top_candidates_per_slice(
            query_block, row_block, slices, depth
        )
        mask = as_longs(scores) >= top_scores[query_idx, 0]
        matches = _top_k_per_query(
            k,
            query_block["vec_id"],
            row_block,
            query_idx[mask],
            row_idx[mask],
            scores[mask],
        )

        match_counts = matches.value_lengths().to_numpy()
        new_scores = np.repeat(top_scores[:, :1], k, axis=1)
        new_scores[np.arange(k) < match_counts[:, None]] = matches.values.field(
            "score"
        ).to_numpy()
        top_scores = top_scores_by_block[query_block_id] = np.sort(
            np.hstack([top_scores, new_scores])
        )[:, k:]
        emit_idx = np.flatnonzero(
            (match_counts > 0) | (bounds.sum(axis=1) >= top_scores[:, 0])
        )
        block_ids = (
            pa.repeat(block_id, len(emit_idx))
            for block_id in (query_block_id, row_block.packed["block"])
        )
        yield [
            query_block["query"].take(emit_idx),
            *block_ids,
            bounds[emit_idx].tolist(),
            bounds[emit_idx].sum(axis=1),
            matches.take(emit_idx),
        ]


def _top_candidates_per_slice(
    queries: VectorBlock, row_block: VectorBlock, slices: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each candidate's query index, row index and score, plus the upper bounds per query and slice."""
    left, right = align_for_exact_products(queries.matrix, row_block.matrix)
    partial_scores = np.stack(
        [
            left[slice_idx::slices].T @ right[slice_idx::slices]
            for slice_idx in range(slices)
        ]
    )
    is_candidate = np.ones(partial_scores.shape[1:], bool)
    bounds = np.full(partial_scores.shape[:2], -inf)
    # A double cannot represent the bound exactly for very large scores, so in that case every row is a candidate.
    if (
        num_excluded := partial_scores.shape[2] - depth
    ) > 0 and partial_scores.dtype != object:
        order = partial_scores.argpartition(num_excluded - 1, axis=2)
        bounds = np.take_along_axis(
            partial_scores, order[:, :, num_excluded - 1, None], axis=2
        )[:, :, 0]
        is_candidate[:] = False
        np.put_along_axis(
            is_candidate, np.hstack(order[:, :, num_excluded:]), True, axis=1
        )
    query_idx, row_idx = np.nonzero(is_candidate)
    return (
        query_idx,
        row_idx,
        partial_scores[:, query_idx, row_idx].sum(axis=0),
        bounds.T,
    )


def _refine_candidates(
    k: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row_block in (
        VectorBlock.of(packed)
        for batch in batches
        for packed in batch.to_struct_array()
    ):
        query_keys, query_ids, vectors, cutoffs, bounds = row_block["asking"].flatten()
        cutoffs = cutoffs.to_numpy()
        bounds = bounds.flatten().to_numpy().reshape(-1, slices).T
        left, right = align_for_exact_products(as_matrix(vectors), row_block.matrix)

        max_scores = np.zeros((len(query_keys), right.shape[1]))
        meets_threshold = np.zeros((len(query_keys), right.shape[1]), bool)
        for slice_idx, bound in enumerate(bounds):
            needs_rescan = bound * slices >= cutoffs
            partial_scores = (
                left[slice_idx::slices, needs_rescan].T @ right[slice_idx::slices]
            )
            meets_threshold[needs_rescan] |= (
                partial_scores * slices >= cutoffs[needs_rescan, None]
            )
            max_scores[needs_rescan] += partial_scores
            max_scores[~needs_rescan] += bound[~needs_rescan, None]

        query_idx, row_idx = np.nonzero(
            meets_threshold & (max_scores >= cutoffs[:, None])
        )
        scores = sum(
            (x[query_idx] * y[row_idx] for x, y in zip(left, right)),
            np.zeros(len(row_idx)),
        )
        mask = scores >= cutoffs[query_idx]
        matches = _top_k_per_query(
            k, query_ids, row_block, query_idx[mask], row_idx[mask], scores[mask]
        )
        yield [query_keys, pa.repeat(row_block.packed["block"], len(matches)), matches]


def _top_k_per_query(
    k: int,
    query_ids: pa.Array,
    row_block: VectorBlock,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    scores: np.ndarray,
) -> pa.ListArray:
    """Return the top ``k`` scored rows for each query, excluding rows with the query's own id."""
    ids = row_block["vec_id"].to_numpy()[row_idx]
    scores = as_longs(scores)
    order = np.lexsort((row_idx, ~scores, query_idx))
    order = order[(ids != query_ids.to_numpy()[query_idx])[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    matches = pa.StructArray.from_arrays(
        [row_idx[order], ids[order], scores[order]], ["place", "vec_id", "score"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(query_idx[order], minlength=len(query_ids))),
        matches,
    )
