"""Spark helpers for the corpus operators: run Arrow kernels, store intermediate tables and join findings to texts."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyhall.llm.arrays import chunk_by_size
from studyhall.llm.texts import text_or_empty
from studyhall.shipping import ship_library

# Approximate text size per kernel call, chosen so that temporary arrays fit in the CPU cache.
KERNEL_BYTES = 1 << 18
MAX_BROADCAST_BYTES = 32 << 20
ARROW_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Sequence[pa.Array | np.ndarray | list]


def per_text(
    kernel: Callable[..., Columns],
    fields: str,
    text: Column,
    *extra_columns: Column | str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to a binary ``text`` and any extra columns, returning a struct of ``fields``."""
    _configure_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(result_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(*(column[chunk] for column in columns)), schema)
            for chunk in _chunk_texts(columns[0])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(evaluate, result_type)(text, *extra_columns)


def map_arrow_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It must yield columns matching the ``fields`` schema."""
    _configure_arrow_batch_size(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, schema) for columns in kernel(batches))
        _release_unused_memory()

    return rows.mapInArrow(transform, fields)


def map_arrow_groups(
    groups: GroupedData, kernel: Callable[[pa.RecordBatch], Columns], fields: str
) -> DataFrame:
    """Apply ``kernel`` to each group. A group is passed as a single batch, so group sizes must be bounded."""
    _configure_arrow_batch_size(groups.session)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def transform(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(kernel(pa.concat_batches(group.to_batches())), schema)]
        )

    return groups.applyInArrow(transform, fields)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = KERNEL_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_texts(batch["text"], target_bytes)
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the library and use small Arrow batches unless configured, since several copies of each are held off-heap."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so a reused worker doesn't hold its peak while later stages fill the heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _chunk_texts(texts: pa.Array, target_bytes: int = KERNEL_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column. An existing column with the same name is renamed to ``input_<name>``."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    existing_names = {column.lower() for column in rows.columns}
    rows = rows.withColumnsRenamed(
        {
            field: unique_column_name(rows, f"input_{field}")
            for field in fields
            if field in existing_names
        }
    )
    return rows.select("*", f"{name}.*").drop(name)


def sample_by_hash(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Return a deterministic sample of at most ``count`` rows, selected by key hash. Scans the input twice."""
    total_rows = rows.count()
    hash_fraction = xxhash64(*keys).cast("double") / 2.0**64 + 0.5
    # Filter first so that each task doesn't send a full sample of its own.
    return (
        rows.where(hash_fraction * total_rows <= 2 * count + 100)
        .orderBy(hash_fraction, *keys)
        .limit(count)
    )


def save(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write rows to a new Parquet table in a shared folder and return a DataFrame that reads it back.

    Like a checkpoint it survives executor loss, but it is compressed and supports column pruning.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.option("parquet.block.size", 16 << 20).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(table: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Estimate a stored table's size and add a broadcast hint if it is small; otherwise a join shuffles it.

    ``extra_bytes`` is the per-row size of string and array data.
    """
    estimated_bytes = (
        table.agg(F.sum(lit(32 + 8 * len(table.columns)) + extra_bytes)).first()[0] or 0
    )
    return broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def join_findings(
    docs: DataFrame, findings_df: DataFrame, key: Column
) -> tuple[DataFrame, str]:
    """Left-join findings, unique by ``doc_id`` and ``row_key``, to the documents on ``doc_id`` and ``key``.

    Returns the documents with an added struct column, null where there is no finding, and that column's name.
    """
    name = unique_column_name(docs, "finding")
    finding = col(name)
    join_condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        key == finding["row_key"]
    )
    return (
        docs.join(
            findings_df.select(F.struct("*").alias(name)), join_condition, "left"
        ),
        name,
    )
