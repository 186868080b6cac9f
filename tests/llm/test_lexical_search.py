"""Tests for BM25 search against brute-force scoring of every document-item pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from studyhall.llm import bloom, jobs, runtime
from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.lexical_search import Bm25Params, rank_documents
from studyhall.llm.presence_masks import TermBitmaps
from tests import helpers
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    run_reference_sql,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list[tuple]:
    docs = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text in docs
        if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, tf, _ in docs for term in tf)
    total_length = sum(length for _, _, length in docs)
    result = []
    for item_id, text in set(items):
        query_tf, scored = Counter(tokenize(text)), []
        for doc_id, tf, length in docs:
            length_norm = 100 - b + b * length * len(docs) // total_length
            score = 0
            for term in query_tf.keys() & tf.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                score += (
                    query_tf[term]
                    * idf
                    * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                )
            scored += [(doc_id, score)] * (score > 0)
        scored.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        result += [(item_id, rank, *entry) for rank, entry in enumerate(scored[:k], 1)]
    return result


def make_term_bitmaps(impacts: np.ndarray) -> TermBitmaps:
    terms, doc_indices = np.nonzero(impacts)
    return TermBitmaps(
        impacts.shape[1],
        lengths_to_offsets(np.bincount(terms)),
        doc_indices,
        impacts[terms, doc_indices],
    )


def make_edge_case_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    vocabulary = generate_text(300, seed=1).split()
    zipf_weights = [1 / (n + 1) for n in range(len(vocabulary))]

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, zipf_weights, k=num_words))

    docs = [
        (n, make_text(rng.choice([1, 5, 40, 400])))
        for n in rng.sample(range(-100, 500), 300)
    ]
    docs += [(n, "Same old, same OLD_story") for n in (*range(640, 600, -1), None)]
    docs += [
        (700, "ÉCOLE école a1-b2 x y"),
        (701, "?!"),
        (None, "lonely"),
        (702, "lonely"),
        *make_edge_case_texts(),
    ]
    items = [
        (n, make_text(length)) for n, length in enumerate((1, 2, 8, 9, 30, 64, 65, 500))
    ]
    items += [
        (20, "story STORY"),
        (21, "École x y B2"),
        (22, "unheard"),
        (23, None),
        (24, "..."),
        (25, "lonely"),
    ]
    items += [
        items[4],
        (4, "东 東京"),
        (None, make_edge_case_texts()[6][1]),
        (26, make_edge_case_texts()[5][1]),
    ]
    return docs, items


@given(
    impacts=arrays(
        int,
        st.tuples(st.integers(1, 20), st.integers(1, 200)),
        elements=st.sampled_from([0, 0, 1, 2]),
    ),
    k=st.integers(1, 5),
)
@settings(max_examples=200, deadline=None)
def test_early_termination_preserves_top_k(impacts, k):
    impacts[:, -1] = 1
    weights = np.arange(len(impacts)) % 3 + 1
    scores = weights @ impacts
    expected = sorted(
        np.flatnonzero(scores).tolist(), key=lambda doc_index: -scores[doc_index]
    )[:k]
    top_indices, top_scores = make_term_bitmaps(impacts).best(
        np.arange(len(impacts)), weights, k
    )
    assert (top_indices.tolist(), top_scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_most_masks_are_pruned_before_scoring():
    rng = np.random.default_rng(1)
    term_probs = np.geomspace(0.9, 0.005, 20)
    impacts = (rng.random((20, 8_000)) < term_probs[:, None]) * rng.integers(
        500, 900, (20, 8_000)
    )
    weights = (-1000 * np.log(term_probs)).astype(np.int64)
    bitmaps = make_term_bitmaps(impacts)
    assert (
        bitmaps.best(np.arange(20), weights, 10)[1].tolist()
        == sorted(weights @ impacts, reverse=True)[:10]
    )
    assert bitmaps.scored < 8_000 / 10


def test_ranking_matches_brute_force_on_edge_cases(spark):
    docs, items = make_edge_case_corpus()
    assert_same_rows(
        rank_documents(
            make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
        ),
        brute_force_bm25(docs, items, 10),
    )


def test_many_shards_and_query_groups_with_saturated_bloom_filter_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", 64)
    docs, items = make_edge_case_corpus()
    with helpers.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        input_dfs = make_corpus_df(spark, docs), make_corpus_df(
            spark, items[:-1], "benchmark"
        )
        result = rank_documents(
            *input_dfs, k=3, scoring=Bm25Params(12, 100), shard_docs=25, team_terms=100
        )
        assert_same_rows(result, brute_force_bm25(docs, items[:-1], 3, 12, 100))


def test_score_matches_hand_computed_value(spark):
    docs = make_corpus_df(spark, [(1, "a a b"), (2, "b"), (3, " ")])
    items = make_corpus_df(spark, [(7, "A")], "benchmark")
    # The term's IDF is floor(1000 ln(6 / 3)) = 693, and the document's length norm is 25 + 75 * 3 * 2 // 4 = 137.
    assert_same_rows(
        rank_documents(docs, items),
        [(7, 1, 1, 693 * (2_000_000_000 // (2_000 + 8 * 137)))],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([(1, "word")], []), ([(1, None), (2, "!")], [(1, "word")])]
)
def test_returns_no_rows_when_either_input_has_no_terms(spark, docs, items):
    assert (
        rank_documents(
            make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "benchmark_search")
    assert len(expected) > 100
    assert_same_rows(jobs.benchmark_search(spark, medium_dir), expected)
