"""Tests for containment search against a brute-force shingle intersection of every document-item pair."""

import random
import re

import pytest

from studyhall.llm import decontamination, jobs, runtime
from studyhall.llm.decontamination import drop_contaminated, find_contamination
from studyhall.operators import joins
from tests.helpers import assert_same_rows, settings
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
)


def shingles(text: str | None, widths: tuple[int, ...] = ()) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    widths = widths or [min(len(words), 5) or 1]
    return {
        tuple(words[n : n + width])
        for width in widths
        for n in range(len(words) - width + 1)
    }


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    shingle_sets, result = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ], []
    for doc_id, text in docs:
        doc_shingles = shingles(text, (1, 2, 3, 4, 5))
        matches = sorted(
            (-len(item_shingles & doc_shingles) / len(item_shingles), n)
            for n, item_shingles in shingle_sets
            if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
        )
        result.append(
            (doc_id, len(matches), -matches[0][0], matches[0][1])
            if matches
            else (doc_id, 0, 0.0, None)
        )
    return result


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents just above or below the 80% containment threshold, and benchmark items of varying length."""
    rng = random.Random(1)
    items = [
        (n, generate_text(length, seed=n))
        for n, length in enumerate((5, 6, 9, 14, 20, 21, 37, 104, 600))
    ]
    texts = []
    for _, item in items:
        words = item.split()
        min_words = 4 + -(-4 * (len(words) - 4) // 5)
        for excerpt in (
            words,
            words[:min_words],
            words[: min_words - 1],
            words[-min_words:],
        ):
            texts.append(
                f"{generate_text(rng.choice([0, 50, 5000]), seed=len(texts) + 50)} {' '.join(excerpt)} end"
            )
    long_item = items[-1][1].split()
    texts.append(
        f" {generate_text(900, seed=99)} ".join(
            " ".join(long_item[n : n + 100]) for n in range(0, 600, 100)
        )
    )
    texts += [
        f"“{items[4][1].replace('a', 'A').replace(' ', ', ')}”",
        f"{items[3][1]} {items[2][1]}",
        "one more",
    ]
    items += [
        items[3],
        (20, None),
        (21, ""),
        (22, "One"),
        (None, generate_text(20, seed=908)),
    ]
    return [*enumerate(texts), (0, texts[0]), *make_edge_case_texts()], items


def test_matches_items_only_at_or_above_threshold(spark):
    docs, items = make_contaminated_corpus()
    result = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
    )
    assert_same_rows(
        result.select("doc_id", "n_items", "containment", "item_id"),
        brute_force_overlaps(docs, items),
    )


def test_matches_short_items_in_long_documents(spark):
    items = [(n, generate_text(n, seed=n, letters="vwxyz")) for n in (1, 2, 3, 4)]
    docs = [
        (n, f"{generate_text(200, n)} {item}, {generate_text(200, -n)}")
        for n, item in items
    ]
    docs += [(5, items[3][1].replace(" ", " and ", 1)), (6, f"{items[0][1]}s")]
    result = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
    )
    expected = [(n, n if n < 5 else None, "mine") for n, _ in docs]
    assert_same_rows(result.select("doc_id", "item_id", "input_item_id"), expected)


def test_shared_prompt_does_not_generate_candidate_pairs(spark, monkeypatch):
    prompt = generate_text(30, seed=1)
    join_row_counts = []

    def join_spy(*args):
        join_row_counts.append(joins.join_many_to_many(*args).count())
        return joins.join_many_to_many(*args)

    monkeypatch.setattr(decontamination, "join_many_to_many", join_spy)
    items = [
        (n, f"{prompt} {generate_text(8 + n % 30, seed=1_000 + n)}") for n in range(600)
    ]
    docs = [
        (
            n,
            f"{generate_text(20, seed=2_000 + n)} {prompt if n % 100 else items[n][1]} end",
        )
        for n in range(600)
    ]
    result = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
    )
    assert_same_rows(
        result.select("doc_id", "n_items", "containment", "item_id"),
        brute_force_overlaps(docs, items),
    )
    assert 6 <= join_row_counts[0] < 600


def test_tiled_join_matches_items_dominated_by_shared_prompt(spark, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_SIDE", 4)
    prompt = generate_text(40, seed=1)
    items = [(n, f"{prompt} {generate_text(n, seed=100 + n)}") for n in range(15)]
    docs = [
        (n, f"{generate_text(20, seed=200 + n)} {prompt.split(' ', n)[-1]}")
        for n in range(12)
    ]
    result = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
    )
    assert_same_rows(
        result.select("doc_id", "n_items", "containment", "item_id"),
        brute_force_overlaps(docs, items),
    )


@pytest.mark.parametrize("list_shingles", [2_000, decontamination._LIST_SHINGLES])
def test_document_containing_entire_benchmark_is_verified_in_batches(
    spark, monkeypatch, list_shingles
):
    monkeypatch.setattr(decontamination, "_LIST_SHINGLES", list_shingles)
    items = [(n, generate_text(20 + n % 7, seed=n)) for n in range(2_000)]
    page = " ".join(text.split(" ", n % 8)[-1] for n, text in items)
    docs = [(1, page), (2, items[5][1]), (3, generate_text(99, seed=7_000))]
    result = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "benchmark")
    )
    expected = brute_force_overlaps(docs, items)
    assert 500 < expected[0][1] < 1_500
    assert_same_rows(
        result.select("doc_id", "n_items", "containment", "item_id"), expected
    )


def test_keeps_clean_rows_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    rows, items = make_contaminated_corpus()
    docs = make_corpus_df(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(docs, make_corpus_df(spark, items, "benchmark"))
        assert clean_df.columns == docs.columns
        assert_same_rows(
            clean_df.select("doc_id"),
            [row[:1] for row in brute_force_overlaps(rows, items) if not row[1]],
        )


def test_job_matches_brute_force_on_sample_documents(spark, medium_dir):
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, count > 0, count, *best)
        for doc_id, count, *best in brute_force_overlaps(docs, items)
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, medium_dir), expected)
