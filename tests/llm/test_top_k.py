"""Tests for top-k search against brute-force scoring with arbitrary-precision integers."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from studyhall.llm import jobs, top_k
from studyhall.llm.top_k import top_k_search
from studyhall.llm.vector_blocks import quantize
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_corpus_df, run_reference_sql


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]
    result = []
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        scores = sorted(
            (-sum(map(int.__mul__, query, candidate)), n)
            for n, candidate in vectors
            if n != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return result


def search(spark, rows: list[tuple], k: int, **options):
    vectors = make_corpus_df(spark, rows, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    return top_k_search(vectors.filter("vec_id % 10 = 0"), vectors, k, **options)


@pytest.mark.parametrize(
    "options", [{}, {"slices": 3, "block_rows": 4}, {"slices": 3, "depth": 1}]
)
def test_matches_brute_force_for_edge_case_vectors(spark, options):
    rng = random.Random(1)
    rows = [(n, [rng.gauss(0, 1) for _ in range(7)]) for n in range(-20, 100)]
    rows += [(n, [2.0] * 7) for n in range(100, 160)]
    rows += [
        (160, [0.0] * 7),
        (170, []),
        (180, [-0.0001] * 30),
        (190, [1e6 + 0.0625, 1e6]),
        (191, [1e6, 0.001]),
    ]
    rows += [rows[0], rows[1], (240, [0.0] * 40 + [1e30])]
    invalid_rows = [
        (200, None),
        (210, [1.0, None]),
        (220, [math.nan]),
        (230, [-math.inf]),
        (None, [9.0]),
    ]
    assert_same_rows(
        search(spark, rows + invalid_rows, 5, **options), brute_force_top_k(rows, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    result = search(spark, [(0, [1.0, 1.0]), (1, [-1.0, 0.0]), (2, [0.5, 0.0])], 10)
    assert_same_rows(result, [(0, 1, 2, 1024 * 512), (0, 2, 1, -1024 * 1024)])


def test_includes_large_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [0.5, 0.0]), (100, [0.0, 3e6])]
    assert len(brute_force_top_k(rows, 10)) == 6
    assert_same_rows(search(spark, rows, 10), brute_force_top_k(rows, 10))
    rows.append((3, [-1e30, -1e30]))
    assert_same_rows(search(spark, rows, 3), brute_force_top_k(rows, 3))
    with pytest.raises(PySparkException, match="does not fit into 64 bits"):
        search(spark, rows, 4).collect()


@pytest.mark.parametrize(("depth", "share"), [(4, 0.6), (32, 0.02)])
def test_second_phase_scans_fewer_lists_than_first(spark, monkeypatch, depth, share):
    rng = random.Random(2)
    rescan_counts = []
    original_open_blocks = top_k._open_blocks

    def spy_open_blocks(*args):
        blocks = original_open_blocks(*args)
        rescan_counts.append(sum(len(row.asking) for row in blocks.collect()))
        return blocks

    monkeypatch.setattr(top_k, "_open_blocks", spy_open_blocks)
    rows = [
        (n if n < 200 else 10 * n + 1, [rng.gauss(0, 1) for _ in range(16)])
        for n in range(3_000)
    ]
    assert_same_rows(
        search(spark, rows, 3, depth=depth, block_rows=250), brute_force_top_k(rows, 3)
    )
    assert rescan_counts[0] < share * 20 * 3_000 / 250


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.nearest_vectors(spark, small_dir),
        run_reference_sql(small_dir, "nearest_vectors"),
    )
