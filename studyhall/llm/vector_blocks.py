"""Block storage of integer-valued vectors, for searches that compare a set of queries against all rows.

A block is one DataFrame row. It stores on the order of a thousand vectors as a matrix with one row per dimension, and
their other columns as arrays. A task processes one query block and one row block at a time, regardless of table size.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    monotonically_increasing_id,
    raise_error,
    struct,
    transform,
    when,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import lengths_to_offsets, find_item_indices
from studyhall.llm.runtime import Columns, broadcast_if_small, map_arrow_partitions

# Scores that overflow 64 bits are clamped to these limits, which preserves their order relative to in-range scores.
_SCORE_LIMITS = (-(2**63), 2**63 - 1)
# Doubles represent every integer below this value exactly. At or above it, every double is an integer.
_MAX_EXACT_DOUBLE_INT = 2**53
_LARGE_COMPONENT_THRESHOLD = 2**20

_as_python_integers = np.frompyfunc(int, 1, 1)


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, as doubles to avoid overflow, or null if any is not finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    floored = transform(
        scaled,
        lambda x: when(
            F.abs(x) < _MAX_EXACT_DOUBLE_INT, floor(x).cast("double")
        ).otherwise(x),
    )
    return when(forall(scaled, lambda x: F.abs(x) < inf), floored)


def pack_vector_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Pack ``vec_id``, ``vector`` and any other columns into materialized blocks, each with a unique ``block`` id."""
    array_fields = (
        f"{name} array<{data_type}>"
        for name, data_type in vectors.dtypes
        if name != "vector"
    )
    blocks = map_arrow_partitions(
        vectors,
        partial(_pack_batches, block_rows),
        f"{', '.join(array_fields)}, matrix binary, bytes long",
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def cross_join_blocks(query_blocks: DataFrame, row_blocks: DataFrame) -> DataFrame:
    """Cross join query blocks with row blocks, without a shuffle, into the struct columns ``queries`` and ``rows``."""
    query_blocks = broadcast_if_small(query_blocks, col("bytes"))
    return row_blocks.select(struct("*").alias("rows")).crossJoin(
        query_blocks.select(struct("*").alias("queries"))
    )


def checked_score(col_name: str) -> Column:
    """Return the score column with a check that fails the job if any value overflowed 64 bits."""
    overflow_error = raise_error(
        "an inner product among the results does not fit into 64 bits; use a smaller scale"
    )
    return (
        when(col(col_name).isin(*_SCORE_LIMITS), overflow_error)
        .otherwise(col(col_name))
        .alias(col_name)
    )


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors sorted by id: a matrix of shape (dimensions, vectors), plus their other columns."""

    matrix: np.ndarray
    packed: pa.StructScalar

    @classmethod
    def of(cls, packed: pa.StructScalar) -> Self:
        return cls(np.load(io.BytesIO(packed["matrix"].as_py())), packed)

    def __getitem__(self, column: str) -> pa.Array:
        return self.packed[column].values


def iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[VectorBlock, VectorBlock]]:
    """Yield a (query block, row block) pair for each row produced by ``cross_join_blocks``."""
    for batch in batches:
        yield from zip(
            map(VectorBlock.of, batch["queries"]), map(VectorBlock.of, batch["rows"])
        )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix of shape (dimensions, vectors), zero-padding shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix.T


def align_for_exact_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to their shared dimensions, as doubles if inner products stay exact, else Python ints."""
    num_dims = min(len(left), len(right))
    left = left[:num_dims].astype(np.float64)
    right = right[:num_dims].astype(np.float64)
    if (
        num_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < _MAX_EXACT_DOUBLE_INT
    ):
        return left, right
    return _as_python_integers(left), _as_python_integers(right)


def as_longs(scores: np.ndarray) -> np.ndarray:
    return (scores.clip(*_SCORE_LIMITS) if scores.dtype == object else scores).astype(
        np.int64
    )


def _pack_batches(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack vectors into blocks, bucketed by length and magnitude.

    Bucketing prevents one long vector from widening a whole block, or one with large components from slowing it down.
    """
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        large_idx = np.flatnonzero(
            np.abs(batch["vector"].flatten().to_numpy()) >= _LARGE_COMPONENT_THRESHOLD
        )
        bucket_ids = 2 * np.frexp(lengths)[1] + np.isin(
            np.arange(len(batch)),
            find_item_indices(lengths_to_offsets(lengths), large_idx),
        )
        for bucket_id in np.unique(bucket_ids):
            bucket = batch.filter(bucket_ids == bucket_id).sort_by("vec_id")
            for start in range(0, len(bucket), block_rows):
                yield _serialize_block(bucket[start : start + block_rows])


def _serialize_block(block: pa.RecordBatch) -> Columns:
    matrix = as_matrix(block["vector"])
    metadata = block.drop_columns("vector")
    buffer = io.BytesIO()
    fits_int16 = np.abs(matrix).max(initial=0) <= np.iinfo(np.int16).max
    np.save(
        buffer, np.ascontiguousarray(matrix, np.int16 if fits_int16 else np.float64)
    )
    arrays = [
        pa.ListArray.from_arrays([0, len(block)], column) for column in metadata.columns
    ]
    return [*arrays, [buffer.getvalue()], [buffer.tell() + metadata.nbytes]]
