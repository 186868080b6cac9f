"""Read and write a corpus as a single stream of Simple-8b encoded token ids.

A token directory contains two tables. Parquet is used only as a container, to get Spark's atomic task commits on any
file system. ``records`` has one file per shard and one row per document, sorted by ascending ``doc_id``:

- ``shard``, ``offset``, ``n_tokens``: the shard id, the document's token offset in the shard, and its token count;
- ``words``, ``escapes``: the encoded ids, as little-endian 64-bit and 32-bit integers respectively;
- ``word_offsets``, ``escape_offsets``: the start of each of the document's blocks in ``words`` and ``escapes``.

``shards`` stores each shard's ``start`` offset in the stream. It is written last, so it also acts as a success marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from studyhall.lineage import materialize
from studyhall.llm import simple8b
from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.runtime import (
    Columns,
    broadcast_if_small,
    map_arrow_partitions,
    per_text,
    split_batches,
    text_key,
)
from studyhall.llm.texts import Texts, text_bytes
from studyhall.llm.tokenizing import TextEncoder
from studyhall.operators.ordering import with_running_values

_RECORD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, "
    "words binary, word_offsets array<int>, escapes binary, escape_offsets array<int>"
)
_TEXT_BYTES_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id`` to it, and write the token ids to a new directory at ``path``.

    Null text produces only ``end_id``. Rows with the same ``doc_id`` are each encoded, in an order determined by their
    text, and null ids sort last. Texts are never truncated. Other columns are ignored, and empty input produces empty
    tables. If ``shards`` is not set, Spark chooses the partition count as it does for any shuffle.
    """
    spark = docs.sparkSession
    # Use the input partition id as the last sort key to avoid skew when many rows are identical.
    input_df = docs.select(
        col("doc_id").cast("long"),
        text_key().alias("row_key"),
        spark_partition_id().alias("origin"),
        text_bytes().alias("text"),
    )
    sort_keys = [asc_nulls_last("doc_id"), col("row_key"), col("origin")]
    sorted_df = input_df.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encode = partial(
        _encode_shard, spark.sparkContext.broadcast(TextEncoder(tokenizer_path)), end_id
    )
    records = map_arrow_partitions(
        sorted_df.select("doc_id", "text"), encode, _RECORD_SCHEMA
    )
    records.write.option("parquet.block.size", 16 << 20).parquet(
        f"{path}/records", compression="uncompressed"
    )

    shard_sizes = materialize(
        _read_records(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_ends = with_running_values(
        shard_sizes, [], ["shard"], sums={"end": col("n_tokens")}
    )
    shard_ends.select(
        "shard", (col("end") - col("n_tokens")).alias("start")
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``ids`` (little-endian uint32).

    Filters on ``doc_id`` are pushed down to skip non-matching files and row groups. A corrupt block raises an error.
    """
    shards = broadcast_if_small(
        spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    )
    encoded_cols = ("words", "word_offsets", "escapes", "escape_offsets", "n_tokens")
    return (
        _read_records(spark, path)
        .join(shards, "shard")
        .select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            "n_tokens",
            per_text(_decode_records, "ids binary", *encoded_cols)["ids"].alias("ids"),
        )
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{path}/records")


def _encode_shard(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, lengths = encoder.value.encode(Texts.of(batch["text"]), end_id)
        id_offsets, first_blocks = simple8b.block_layout(lengths)
        packed = simple8b.pack(ids, id_offsets)
        yield [
            batch["doc_id"],
            np.full(len(batch), shard_id),
            token_offset + lengths_to_offsets(lengths)[:-1],
            lengths,
            *_split_by_document(packed.words, packed.word_offsets, first_blocks),
            *_split_by_document(packed.escapes, packed.escape_offsets, first_blocks),
        ]
        token_offset += len(ids)


def _split_by_document(
    values: np.ndarray, block_offsets: np.ndarray, first_blocks: np.ndarray
) -> Columns:
    """Split ``values`` into one buffer per document, with block offsets relative to each buffer."""
    starts = block_offsets[first_blocks]
    relative_offsets = block_offsets[:-1] - np.repeat(
        starts[:-1], np.diff(first_blocks)
    )
    buffers = Texts(values.view(np.uint8), starts * values.itemsize)
    return [
        buffers.to_arrow(),
        pa.ListArray.from_arrays(first_blocks, relative_offsets),
    ]


def _concat_documents(
    buffers: pa.Array, relative_offsets: pa.Array, first_blocks: np.ndarray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-document buffers and restore absolute block offsets. Inverse of ``_split_by_document``."""
    buffers = Texts.of(buffers)
    starts = buffers.offsets // np.dtype(dtype).itemsize
    block_offsets = relative_offsets.flatten().to_numpy() + np.repeat(
        starts[:-1], np.diff(first_blocks)
    )
    return buffers.data.view(dtype), np.append(block_offsets, starts[-1])


def _decode_records(
    words: pa.Array,
    word_offsets: pa.Array,
    escapes: pa.Array,
    escape_offsets: pa.Array,
    lengths: pa.Array,
) -> Columns:
    id_offsets, first_blocks = simple8b.block_layout(lengths.to_numpy())
    words, word_offsets = _concat_documents(words, word_offsets, first_blocks, "<u8")
    escapes, escape_offsets = _concat_documents(
        escapes, escape_offsets, first_blocks, "<u4"
    )
    ids = simple8b.unpack(
        simple8b.Packed(words, escapes, id_offsets, word_offsets, escape_offsets)
    )
    return [
        Texts(ids.view(np.uint8), id_offsets[first_blocks] * ids.itemsize).to_arrow()
    ]
