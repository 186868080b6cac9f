"""Exact top-k corpus search using integer BM25, without scoring every document.

A single scan builds a sharded inverted index of the query terms, whose counts sum to the corpus-wide statistics.
Queries (items) are hashed into groups of bounded size (the ``team`` column), and an equi-join on the term matches each
shard's posting lists to the groups that need them. Each task then ranks one shard for one query group using
``presence_masks`` and emits only the top results.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline_outer,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.llm.arrays import changes
from studyhall.llm.bloom import BloomFilter
from studyhall.llm.presence_masks import TermBitmaps
from studyhall.llm.runtime import Columns, broadcast_if_small, map_arrow_groups, save
from studyhall.llm.term_index import (
    COUNT_TYPE,
    PLACE_TYPE,
    DOC_LIST_TERM,
    SHARD_DOCS,
    build_index,
    extract_terms,
)
from studyhall.llm.texts import Texts
from studyhall.operators.joins import lookup, union_by_name
from studyhall.sources.folders import scratch_folder

TERMS_PER_QUERY_GROUP = 1 << 15


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as integers: k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution, in millionths of the term's weight."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )

    def length_factors(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return length normalisation factors in percent, given the corpus-wide document and term counts.

        Intermediate products may exceed 64 bits.
        """
        return (
            100
            - self.b_percent
            + lengths.astype(object) * self.b_percent * documents // terms
        ).astype(np.int64)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    shard_docs: int = SHARD_DOCS,
    team_terms: int = TERMS_PER_QUERY_GROUP,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` holds the queries as ``item_id`` and ``text``. A term is a run of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased. Given N documents with at least one term, a term with document frequency df has
    the IDF weight floor(1000 ln((2N + 2) / (2df + 1))). The score is the sum of weight times ``Bm25Params.impacts``
    over the query terms, including repeats. Ties are broken by ascending ``doc_id``, nulls last.

    Texts are never truncated. Null or empty texts have no terms and never match. Duplicate documents are counted and
    listed separately. Duplicate items are deduplicated, but items sharing only an id are ranked separately. Other
    columns are ignored. If either input is empty, so is the result. ``shard_docs`` and ``team_terms`` affect only
    performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = materialize(
        items.select("item_id", "text")
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    query_terms, metrics = materialize_with_metrics(
        items.select("item", inline_outer(extract_terms()))
        .dropna()
        .groupBy("item", "term", "hash")
        .count(),
        terms=count("*"),
    )
    query_terms = query_terms.withColumn(
        "team", pmod(xxhash64("item"), lit(metrics["terms"] // team_terms + 1))
    )

    with scratch_folder(docs.sparkSession) as folder:
        index = save(build_index(docs, BloomFilter.of(query_terms), shard_docs), folder)
        term_stats = materialize(
            index.groupBy("term").agg(
                F.sum("holders").alias("df"), F.sum("total").alias("total")
            )
        )
        num_docs, num_terms = term_stats.filter(
            col("term") == lit(DOC_LIST_TERM)
        ).select("df", "total").first() or (0, 0)

        query_postings = materialize(
            _build_query_postings(query_terms, term_stats, num_docs)
        )
        postings = lookup(
            index,
            broadcast_if_small(query_postings, length("term") + 32 * size("askers")),
            ["term"],
            "inner",
        )
        kernel = partial(_rank_shard, k, scoring, num_docs, num_terms)
        candidates = map_arrow_groups(
            postings.groupBy("shard", "team"),
            kernel,
            "item long, doc_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
        )
        top_k = materialize(
            candidates.withColumn("rank", rank).filter(col("rank") <= k)
        )
    return top_k.join(items, "item").select("item_id", "rank", "doc_id", "score")


def _build_query_postings(
    query_terms: DataFrame, term_stats: DataFrame, documents: int
) -> DataFrame:
    """For each query group and term, collect the items containing the term and their term weights into ``askers``."""
    idf = floor(1000 * ln(lit(2.0 * documents + 2) / (2 * col("df") + 1)))
    weighted = lookup(query_terms, term_stats, ["term"], "inner").withColumn(
        "weight", idf * col("count")
    )
    postings = weighted.filter("weight > 0").select(
        "team", "term", struct("item", "weight").alias("asker")
    )
    doc_list_keys = query_terms.select("team", lit(DOC_LIST_TERM).alias("term"))
    return (
        union_by_name([postings, doc_list_keys])
        .groupBy("team", "term")
        .agg(collect_list("asker").alias("askers"))
    )


def _rank_shard(
    k: int, scoring: Bm25Params, documents: int, terms: int, lists: pa.RecordBatch
) -> Columns:
    lists = lists.sort_by("term")
    doc_ids = lists["doc_ids"][0].values
    packed = Texts.of(lists["places"])
    doc_indices = packed.data.view(PLACE_TYPE)
    counts = Texts.of(lists["counts"]).data.view(COUNT_TYPE)
    impacts = scoring.impacts(
        counts,
        scoring.length_factors(counts[: len(doc_ids)], documents, terms)[doc_indices],
    )
    bitmaps = TermBitmaps(
        len(doc_ids), packed.offsets // PLACE_TYPE.itemsize, doc_indices, impacts
    )

    items, weights = (
        column.to_numpy() for column in lists["askers"].flatten().flatten()
    )
    term_indices = lists["askers"].value_parent_indices().to_numpy()
    item_order = np.argsort(items)
    results = [np.empty((3, 0), np.int64)]
    for item_rows in np.split(item_order, np.flatnonzero(changes(items[item_order])))[
        1:
    ]:
        top_docs, scores = bitmaps.best(term_indices[item_rows], weights[item_rows], k)
        results.append(
            np.stack([np.full(len(top_docs), items[item_rows[0]]), top_docs, scores])
        )
    items, top_docs, scores = np.hstack(results)
    return [items, doc_ids.take(top_docs), scores]
