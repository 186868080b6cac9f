"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so only the items are sketched. A sketch holds an
item's first shingle hashes, ordered by ascending frequency across items and then by value. Items are partitioned by
size in powers of two, and a partition's sketch length exceeds the number of missing shingles allowed for its largest
item. A document that contains an item therefore matches a known minimum of its sketch, so there are no false
negatives. A document that only quotes a prompt shared by many items matches none of it. Candidates are then verified
against the exact shingles.

Documents are scanned once against a Bloom filter of all sketches, and only those with a hit are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import (
    lengths_to_offsets,
    find_item_indices,
    ranges,
    mix64,
    span_hashes,
)
from studyhall.llm.bloom import BloomFilter
from studyhall.llm.runtime import (
    Columns,
    join_findings,
    broadcast_if_small,
    map_arrow_partitions,
    per_text,
    save,
    split_batches,
    text_key,
    expand_struct,
)
from studyhall.llm.texts import Texts, lowercase_text_bytes, window_starts
from studyhall.operators.joins import join_many_to_many, lookup
from studyhall.sources.folders import scratch_folder

# Sketch hashes beyond the allowed number of misses, so that a single common phrase doesn't produce a candidate.
_GUARANTEED_HITS = 3
# A document's candidate items are verified in batches totalling roughly this many required shingles.
_LIST_SHINGLES = 1 << 17


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Add the number of benchmark items contained in each text (``n_items``) and the best match.

    ``items`` has ``item_id`` and ``text`` columns. A text contains an item if at least ``min_containment`` of the
    item's distinct shingles occur anywhere in it. Words are lowercased alphanumeric runs. An item shorter than one
    shingle matches wherever its words occur consecutively. ``containment`` and ``item_id`` describe the best match
    (highest containment, then smallest id), and are 0 and null if there is no match.

    Texts are never truncated, and null or empty texts match nothing. Duplicate items count once, duplicate documents
    get the same result, and ids may be null. An empty benchmark yields no matches, and empty input yields empty
    output. An input column whose name collides with an output column is renamed to ``input_<name>``.
    """
    docs, match_col = join_findings(
        docs,
        _find_best_matches(docs, items, shingle_words, min_containment),
        text_key(),
    )
    best_match = col(match_col)
    summary = struct(
        coalesce(best_match["n_items"], lit(0)).alias("n_items"),
        coalesce(best_match["containment"], lit(0.0)).alias("containment"),
        best_match["item_id"].alias("item_id"),
    )
    return expand_struct(docs, summary).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop rows that contain a benchmark item, as defined by ``find_contamination``. The schema is unchanged."""
    docs, match_col = join_findings(
        docs,
        _find_best_matches(docs, items, shingle_words, min_containment),
        text_key(),
    )
    return docs.filter(col(match_col).isNull()).drop(match_col)


def _find_best_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    spark, items = docs.sparkSession, materialize(
        _with_shingle_hashes(items, shingle_words, min_containment)
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    sketch_index = materialize(_build_sketches(items, min_containment))
    probe = partial(
        _probe_bloom_filter,
        spark.sparkContext.broadcast(BloomFilter.of(sketch_index)),
        widths,
    )

    with scratch_folder(spark) as scratch_dir:
        texts = docs.select(
            col("doc_id").cast("long"),
            text_key().alias("row_key"),
            lowercase_text_bytes().alias("text"),
        )
        schema = "doc_id long, row_key long, text binary, words long, hits array<long>"
        candidate_docs = map_arrow_partitions(texts, probe, schema)
        candidate_docs = save(
            candidate_docs.withColumn(
                "doc", struct("doc_id", "row_key")
            ).dropDuplicates(["doc"]),
            scratch_dir,
        )

        hits = candidate_docs.select(
            "doc", "words", explode(array_distinct("hits")).alias("hash")
        )
        candidate_pairs = (
            join_many_to_many(hits, broadcast_if_small(sketch_index), ["hash"])
            .filter("words >= needed")
            .groupBy("doc", "item", "needed", "sure_hits")
            .count()
            .filter("count >= sure_hits")
        )
        scored_pairs = _verify_candidates(
            materialize(candidate_pairs.select("doc", "item", "needed")),
            items,
            candidate_docs,
            shingle_words,
        )

        containment = col("shared") / col("size")
        best_matches = (
            scored_pairs.filter("shared >= needed")
            .groupBy("doc.doc_id", "doc.row_key")
            .agg(
                count("*").alias("n_items"),
                F.max(containment).alias("containment"),
                F.min(struct(-containment, "item_id"))["item_id"].alias("item_id"),
            )
        )
        return broadcast_if_small(materialize(best_matches))


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shared``, the exact number of shingles in common, for each candidate pair.

    A document that contains an entire benchmark has thousands of candidates. Its text is replicated and shingled
    once per batch of candidates rather than once per item, and the batches are distributed across tasks.
    """
    batch_counts = (
        candidates.groupBy("doc")
        .agg(ceil(F.sum("needed") / _LIST_SHINGLES).alias("parts"))
        .filter("parts > 1")
    )
    item_texts = broadcast_if_small(
        items.select("item", "item_id", "item_text", "size"), length("item_text")
    )
    batches = (
        lookup(lookup(candidates, batch_counts, ["doc"]), item_texts, ["item"], "inner")
        .groupBy("doc", pmod(xxhash64("item"), coalesce("parts", lit(1))).alias("part"))
        .agg(
            collect_list(struct("item_id", "size", "needed", "item_text")).alias(
                "listed"
            )
        )
    )
    batch_index = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1)).alias("part")
    batches = batches.join(
        texts.join(batch_counts, "doc", "left").select("doc", "text", batch_index),
        ["doc", "part"],
    )
    counts = per_text(
        partial(_count_shared_shingles, shingle_words),
        "shared array<long>",
        col("text"),
        "listed.item_text",
    )
    pairs = batches.select(
        "doc", inline_outer(arrays_zip("listed", counts["shared"].alias("shared")))
    )
    return pairs.select(
        "doc", "listed.item_id", "listed.size", "listed.needed", "shared"
    )


def _min_shared_shingles(size: Column, min_containment: float) -> Column:
    return ceil(size * lit(min_containment).cast("decimal(10, 9)")).cast("int")


def _with_shingle_hashes(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Add each item's shingle ``width``, distinct ``hashes``, hash count (``size``) and match threshold (``needed``)."""
    items = items.select(
        "item_id", lowercase_text_bytes().alias("item_text")
    ).distinct()
    shingles = per_text(
        partial(_hash_shingles, shingle_words),
        "width int, hashes array<long>",
        col("item_text"),
    )
    items = expand_struct(items, shingles).withColumn(
        "hashes", array_distinct("hashes")
    )
    size = F.size("hashes")
    return items.filter("width > 0").withColumns(
        {
            "item": monotonically_increasing_id(),
            "size": size,
            "needed": _min_shared_shingles(size, min_containment),
        }
    )


def _build_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per item and sketch ``hash``. A document containing the item has at least ``sure_hits`` hits."""
    shingles = items.select("item", "size", "needed", explode("hashes").alias("hash"))
    ranked = (
        lookup(
            shingles,
            shingles.groupBy("hash").agg(count("*").alias("sharers")),
            ["hash"],
            "inner",
        )
        .groupBy("item", "size", "needed")
        .agg(sort_array(collect_list(struct("sharers", "hash"))).alias("ranked"))
    )
    max_missing = col("size") - col("needed")
    partition_limit = F.pow(2, ceil(log2("size"))).cast("int")
    sketch = F.slice(
        "ranked",
        1,
        partition_limit
        - _min_shared_shingles(partition_limit, min_containment)
        + _GUARANTEED_HITS,
    )
    # The first max_missing + 1 hashes are sufficient, so drop any later ones that occur in more items.
    sketch = F.filter(
        sketch,
        lambda shingle: shingle["sharers"] <= col("ranked")[max_missing]["sharers"],
    )
    sketches = ranked.withColumn("sketch", sketch).withColumn(
        "sure_hits", F.size("sketch") - max_missing
    )
    return sketches.select(
        "item", "needed", "sure_hits", explode("sketch.hash").alias("hash")
    )


def _hash_shingles(shingle_words: int, texts: pa.Array) -> Columns:
    words = Texts.of(texts).bare_words()
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = lengths - widths + (lengths > 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    hashes = mix64(
        span_hashes(words.symbols(), starts, starts + np.repeat(widths, shingle_counts))
    )
    return [
        widths,
        pa.ListArray.from_arrays(
            lengths_to_offsets(shingle_counts), hashes.view(np.int64)
        ),
    ]


def _probe_bloom_filter(
    sketches: Broadcast, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the texts with a Bloom filter hit at any shingle width, along with their word counts and matching hashes."""
    for batch in split_batches(batches):
        words = Texts.of(batch["text"]).bare_words()
        positions = np.empty(0, np.int64)
        hits = np.empty(0, np.uint64)
        symbols = words.symbols()
        for width in widths:
            starts, _ = window_starts(words.offsets, width)
            hashes = mix64(span_hashes(symbols, starts, starts + width))
            hit_indices = sketches.value.passing(hashes)
            positions = np.append(positions, starts[hit_indices])
            hits = np.append(hits, hashes[hit_indices])
        row_indices, hit_counts = np.unique(
            find_item_indices(words.offsets, positions), return_counts=True
        )
        if len(row_indices):
            hits_by_row = pa.ListArray.from_arrays(
                lengths_to_offsets(hit_counts),
                hits[np.argsort(positions)].view(np.int64),
            )
            yield [
                *batch.take(row_indices).columns,
                np.diff(words.offsets)[row_indices],
                hits_by_row,
            ]


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    words = Texts.of(texts).bare_words()
    flat_words = words.to_arrow().to_numpy(zero_copy_only=False).tolist()
    return (flat_words[start:end] for start, end in pairwise(words.offsets.tolist()))


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(islice(words, offset, None) for offset in range(width)))


def _count_shared_shingles(
    shingle_words: int, texts: pa.Array, items: pa.ListArray
) -> Columns:
    """Count the shingles each text shares with its candidate items. Text shingles are streamed to limit memory use."""
    words_by_item = _split_words(items.flatten())
    shared_counts = []
    for words, num_items in zip(_split_words(texts), items.value_lengths().to_pylist()):
        shingles_by_item = [
            set(_shingles(item, min(shingle_words, len(item))))
            for item in islice(words_by_item, num_items)
        ]
        targets = set().union(*shingles_by_item)
        matched = set().union(
            *(
                targets.intersection(_shingles(words, width))
                for width in set(map(len, targets))
            )
        )
        shared_counts.append(
            [len(matched & item_shingles) for item_shingles in shingles_by_item]
        )
    return [shared_counts]
