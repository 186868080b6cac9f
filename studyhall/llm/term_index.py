"""An inverted index split into shards of a few thousand documents, so posting lists stay bounded as the corpus grows.

The index has one row per ``shard`` and ``term``, with the document frequency (``holders``), the total term frequency
(``total``), and packed integer arrays of shard-local document indices (``places``) and per-document term frequencies
(``counts``). The row for the empty term is the shard's document list. It holds every document's length and is the only
row that populates ``doc_ids``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from studyhall.llm.arrays import changes, lengths_to_offsets
from studyhall.llm.bloom import BloomFilter
from studyhall.llm.runtime import Columns, map_arrow_partitions, per_text, split_batches
from studyhall.llm.texts import Texts, text_bytes

DOC_LIST_TERM = b""
PLACE_TYPE = np.dtype("<u2")
COUNT_TYPE = np.dtype("<u4")
# A shard is flushed once it reaches either the document count or the size threshold.
SHARD_DOCS, SHARD_BYTES = 8192, 32 << 20

_BATCH_BYTES = 1 << 20
_POSITION_BITS = 8 * PLACE_TYPE.itemsize
_INDEX_SCHEMA = "shard long, term binary, holders int, total long, places binary, counts binary, doc_ids array<long>"


def extract_terms() -> Column:
    """Tokenize the ``text`` column as the index does, returning each ``term`` and its ``hash`` in order."""
    return per_text(
        _extract_term_lists,
        "terms array<struct<term: binary, hash: long>>",
        text_bytes(),
    )["terms"]


def build_index(
    docs: DataFrame, wanted: BloomFilter, shard_docs: int = SHARD_DOCS
) -> DataFrame:
    """Index the terms that pass the ``wanted`` Bloom filter, without a shuffle. Skips documents with no terms at all."""
    if not 0 < shard_docs <= 1 << _POSITION_BITS - 1:
        raise ValueError(f"shard_docs must be from 1 to {1 << _POSITION_BITS - 1}")
    input_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    return map_arrow_partitions(
        input_df,
        partial(
            _build_shards, docs.sparkSession.sparkContext.broadcast(wanted), shard_docs
        ),
        _INDEX_SCHEMA,
    )


@dataclass(frozen=True)
class _Postings:
    """Filtered postings for a document batch. Each is an index into ``terms``, an index into ``doc_ids`` and a count."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    term_places: np.ndarray
    doc_places: np.ndarray
    counts: np.ndarray


def _extract_term_lists(texts: pa.Array) -> Columns:
    terms = Texts.of(texts).terms()
    entries = pa.StructArray.from_arrays(
        [terms.to_arrow(), terms.symbols().view(np.int64)], ["term", "hash"]
    )
    return [pa.ListArray.from_arrays(terms.offsets, entries)]


def _build_shards(
    wanted: Broadcast, shard_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    parts, num_docs, num_bytes = [], 0, 0
    for batch in split_batches(batches, _BATCH_BYTES):
        for start in range(0, len(batch), shard_docs):
            rows = batch[start : start + shard_docs]
            parts.append(_build_postings(rows, wanted.value))
            num_docs = num_docs + len(rows)
            num_bytes = num_bytes + rows.nbytes
            last_row_id = rows["row"][-1]
            if num_docs >= shard_docs or num_bytes >= SHARD_BYTES:
                yield _merge_postings(last_row_id, parts)
                parts, num_docs, num_bytes = [], 0, 0
    if parts:
        yield _merge_postings(last_row_id, parts)


def _build_postings(batch: pa.RecordBatch, wanted: BloomFilter) -> _Postings:
    terms = Texts.of(batch["text"]).terms()
    lengths = np.diff(terms.offsets)
    encoded = terms.to_arrow().dictionary_encode()
    doc_ids = batch["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]

    filter_hits = wanted.passing(Texts.of(encoded.dictionary).hashes())
    term_indices = np.full(len(encoded.dictionary), -1)
    term_indices[filter_hits] = np.arange(len(filter_hits))
    keys = term_indices[encoded.indices.to_numpy()] << _POSITION_BITS | np.repeat(
        np.arange(len(lengths)), lengths
    )
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    indices = (part.astype(np.int32) for part in np.divmod(keys, 1 << _POSITION_BITS))
    return _Postings(
        doc_ids,
        lengths,
        encoded.dictionary.take(filter_hits),
        *indices,
        counts.astype(COUNT_TYPE),
    )


def _merge_postings(shard_id: pa.Scalar, parts: list[_Postings]) -> Columns:
    """Merge partial postings into one shard. Documents are sorted by id (nulls last) so local indices can break ties."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    doc_order = pc.sort_indices(doc_ids).to_numpy()
    terms = pa.concat_arrays(
        [pa.array([DOC_LIST_TERM]), *(part.terms for part in parts)]
    ).dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    doc_indices = np.argsort(doc_order)

    keys = [doc_indices]
    term_offset = 1
    doc_offset = 0
    for part in parts:
        keys.append(
            term_ids[term_offset + part.term_places] << _POSITION_BITS
            | doc_indices[doc_offset + part.doc_places]
        )
        term_offset = term_offset + len(part.terms)
        doc_offset = doc_offset + len(part.doc_ids)
    keys = np.concatenate(keys)
    counts = np.concatenate(
        [
            *(part.lengths.astype(COUNT_TYPE) for part in parts),
            *(part.counts for part in parts),
        ]
    )

    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    offsets = np.append(np.flatnonzero(changes(keys >> _POSITION_BITS)), len(keys))
    postings = keys.astype(PLACE_TYPE), counts
    posting_lists = (
        Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()
        for values in postings
    )
    num_terms = len(offsets) - 1
    doc_id_lists = pa.ListArray.from_arrays(
        np.minimum(offsets, len(doc_ids)), doc_ids.take(doc_order)
    )
    totals = np.diff(lengths_to_offsets(counts)[offsets])
    return [
        pa.repeat(shard_id, num_terms),
        terms.dictionary[:num_terms],
        np.diff(offsets),
        totals,
        *posting_lists,
        doc_id_lists,
    ]
