"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from studyhall.lineage import materialize
from studyhall.llm.hamming import hamming_components
from studyhall.llm.runtime import (
    Columns,
    join_findings,
    broadcast_if_small,
    per_text,
    text_key,
)
from studyhall.llm.texts import text_bytes
from studyhall.operators.joins import lookup

_SHINGLE_SEED = 42
_HASHES_PER_COUNT = 1 << 15


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column as a signed long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words`` consecutive words is
    joined with spaces and hashed with XXH64 (seed 42); a shorter text forms a single shingle. A bit is set if it is
    set in more than half of the hashes, so ties resolve to 0. Null or blank text has fingerprint 0.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_words), "fingerprint long", text_bytes()
    )["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, including those of texts with no
    words. Rows with a null id are connected like any other, and a component containing only such rows has a null id.
    Texts are never truncated. Duplicate rows are preserved, other columns are ignored, and empty input returns an
    empty result.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, choosing the smallest id (nulls last)."""
    canonical_keys = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        _dedup_sort_key() == col("keeper")
    )
    canonical_keys = materialize(
        canonical_keys.groupBy("doc_id", "row_key").agg(count("*").alias("rows"))
    )

    def filter_by_keys(keys: DataFrame) -> tuple[DataFrame, str]:
        joined, match_col = join_findings(docs, broadcast_if_small(keys), text_key())
        return joined.filter(col(match_col)["rows"] > 0), match_col

    unique_docs, match_col = filter_by_keys(canonical_keys.filter("rows = 1"))
    if canonical_keys.filter("rows > 1").isEmpty():
        return unique_docs.drop(match_col)
    duplicate_docs, match_col = filter_by_keys(canonical_keys.filter("rows > 1"))
    return unique_docs.unionByName(duplicate_docs.dropDuplicates([match_col])).drop(
        match_col
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("is_null"), "doc_id", "row_key")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        "doc_id",
        text_key().alias("row_key"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(_dedup_sort_key()).alias("first"))
    )
    labelled = vertices.join(
        hamming_components(vertices.select("fingerprint"), max_distance),
        "fingerprint",
        "left",
    )
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    canonical = lookup(
        labelled,
        labelled.groupBy("label").agg(F.min("first").alias("keeper")),
        ["label"],
        "inner",
    )
    return lookup(
        fingerprints,
        canonical.select("fingerprint", "keeper"),
        ["fingerprint"],
        "inner",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, shift, None)
                    for shift in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        chunks = (
            hashes[start : start + _HASHES_PER_COUNT]
            for start in range(0, len(hashes), _HASHES_PER_COUNT)
        )
        bit_counts = sum(
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
            for chunk in chunks
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(majority_bits).view(np.int64)]
