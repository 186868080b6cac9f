"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from studyhall.llm import jobs
from studyhall.llm.mixing import mix_sources, plan_mix
from studyhall.llm.recipe import source_weight
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_texts


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 800, "a": 10, "b": 150, "é": 0, None: 240}
    rows = [
        (n, "word " * 10, None, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    plan = plan_mix(
        make_corpus_df(spark, [*rows, (0, None, None, "é")]), source_weight()
    ).collect()
    # Split 1200 words by weights 1, 2, 3, 1, 2. "a" and "é" are capped first, then "b"; the rest share 720.
    assert {row.source: row.target for row in plan} == {
        "B": 240,
        "a": 30,
        "b": 450,
        "é": 0,
        None: 480,
    }
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {size}
        assert (
            sum(row.size * row.copies for row in source_rows) == source_rows[0].target
        )


def test_targets_match_reference_and_sampling_uses_one_offset_per_source(spark):
    rng = random.Random(1)
    sources = [*"abcdefg", None]
    rows = [
        (n, "word " * n, None, rng.choices(sources, [40, 1, 2, 9, 3, 20, 1, 5])[0])
        for n in range(1, 400)
    ]
    sizes = {
        source: sum(row[0] for row in rows if row[3] == source) for source in sources
    }
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    capped = set()
    for _ in sources:
        words_per_weight = (
            sum(sizes.values()) - 3 * sum(map(sizes.get, capped))
        ) / sum(map(weights.get, weights.keys() - capped))
        capped |= {
            source
            for source in sources
            if words_per_weight * weights[source] > 3 * sizes[source]
        }

    plan = plan_mix(make_corpus_df(spark, rows), source_weight()).sort("size").collect()
    for source in sources:
        source_rows, target = [row for row in plan if row.source == source], min(
            words_per_weight * weights[source], 3 * sizes[source]
        )
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        # A single offset explains all draws iff cumulative copies minus their expected value varies by less than 1.
        deviations = [
            sum(row.copies for row in source_rows[:n]) - n * target / sizes[source]
            for n in range(len(source_rows) + 1)
        ]
        assert max(deviations) - min(deviations) < 1


def test_respects_custom_weights_volume_and_seed(spark):
    docs = make_corpus_df(
        spark, [(n, "two words", None, "xy"[n % 2]) for n in range(200)]
    )
    x_only_weight = when(col("source") == "x", 1)
    first, second = (
        {
            row.doc_id
            for row in mix_sources(docs, x_only_weight, 0.25, seed=seed).collect()
        }
        for seed in (1, 2)
    )
    assert (
        len(first) == len(second) == 50
        and first != second
        and all(n % 2 == 0 for n in first)
    )


def test_mixed_corpus_matches_planned_copies_for_edge_case_rows(spark):
    docs = make_corpus_df(
        spark,
        [
            (*row, None, [None, "", "s"][len(row[1] or "") % 3])
            for row in make_edge_case_texts()
        ],
    )
    plan = plan_mix(docs, source_weight()).collect()
    mixed_df = mix_sources(docs, source_weight())
    assert Counter(row.doc_id for row in plan) == Counter(
        doc_id for doc_id, _ in make_edge_case_texts()
    )
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "source"),
        [(r.doc_id, r.source) for r in plan for _ in range(r.copies)],
    )


def test_job_meets_targets_within_one_document_and_is_deterministic(spark, medium_dir):
    plan = jobs.source_mix(spark, medium_dir).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert_same_rows(collect_rows(jobs.source_mix(spark, medium_dir)), map(tuple, plan))
