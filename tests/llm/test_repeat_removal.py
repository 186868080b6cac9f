"""Tests for word- and byte-level substring deduplication against a brute-force index of all windows."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from studyhall.llm import jobs, recompression_rounds
from studyhall.llm.arrays import changes, mix64
from studyhall.llm.recompression import (
    NUM_CLASSES,
    ExactIdAssigner,
    ParseState,
    left_classes,
    num_rounds,
    compute_window_ids,
    compute_word_ids,
)
from studyhall.llm.substring_dedup import remove_repeated_words
from studyhall.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
    run_reference_sql,
)


def reference_word_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in texts if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in texts:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        removed = {
            s + n
            for s in starts
            if min_doc_ids[tuple(words[s : s + window])] < doc_id
            for n in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                b" ".join(w for n, w in enumerate(words) if n not in removed),
            )
        )
    return result


def reference_byte_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + window]
        for _, data in texts
        for start in range(len(data) - window + 1)
    )
    result = []
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removed[start : start + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        result.append(
            (
                doc_id,
                len(data),
                int(removed.sum()),
                n_spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return result


def build_parse_levels(texts: list[np.ndarray], window: int) -> list[list[ParseState]]:
    """Return the initial parse states and those after each round, with a serialization round trip between rounds."""
    levels = [[ParseState.of(words, window) for words in texts]]
    for round_index in range(num_rounds(window)):
        is_left = left_classes(
            sum(parse.neighbours(round_index) for parse in levels[-1])
        )
        levels.append(
            [
                ParseState.from_bytes(parse.to_bytes(), window).after_round(
                    round_index, is_left
                )
                for parse in levels[-1]
            ]
        )
    return levels


def make_repetitive_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, a common passage, roughly window-length passages and periodic texts."""
    rng = random.Random(3)
    passage = generate_text(90, seed=1)
    original = generate_text(300, seed=2).split()
    texts = [
        f"{generate_text(rng.randint(0, 30), seed=n, letters='ab')}\n{passage} {generate_text(9, seed=-n)}"
        for n in range(45)
    ]
    texts += [
        " ".join(word if rng.random() > 0.01 else "edit" for word in original)
        for _ in range(40)
    ]
    texts += [
        "\t \n".join(original[100 : 100 + length]) for length in (7, 8, 9, 49, 50, 51)
    ]
    patterns = ("a", "la ", "x y ", "é", "p q r s t u v ")
    texts += [
        pattern * repeats
        for pattern in patterns
        for repeats in (31, 60, 400, 401, 9000)
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "w" * 30,
        "v" * 31,
        f"{generate_text(90, seed=4)} | {generate_text(90, seed=4)}",
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(6)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_texts()]


@pytest.mark.parametrize(
    ("window", "options"), [(50, {}), (8, {"hot_count": 3, "shard_bytes": 4096})]
)
def test_removes_word_windows_seen_in_earlier_documents(spark, window, options):
    rows = make_repetitive_rows()
    result = remove_repeated_words(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.kept.encode().split()))
        for row in result
    ]
    assert_same_rows(actual, reference_word_dedup(rows, window))
    for row in result:
        remaining = bytearray((row.text or "").encode())
        for span in reversed(row.removed):
            del remaining[span.start : span.end]
        assert remaining.decode() == row.kept and row.finding == row.ranges == "mine"


@pytest.mark.parametrize(
    ("window", "options"),
    [(400, {}), (30, {"hot_count": 3, "shard_bytes": 4096, "memory_bytes": 1 << 19})],
)
def test_removes_all_occurrences_of_duplicate_byte_windows(spark, window, options):
    rows = make_repetitive_rows()
    result = remove_repeated_bytes(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, reference_byte_dedup(rows, window))


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 1000])
@pytest.mark.parametrize("window", [1, 5, 50])
def test_equal_windows_get_equal_anchors_regardless_of_context(vocabulary, window):
    rng = np.random.default_rng(vocabulary)
    passage = np.repeat(
        rng.integers(vocabulary, size=200), rng.choice([1, 1, 1, 2, 9], size=200)
    )
    texts = []
    for start in range(0, 120, 5):
        prefix, suffix = rng.integers(vocabulary, size=(2, start % 3 * 20))
        text = np.concatenate([prefix, passage[start : len(passage) - start], suffix])
        texts.append(mix64(text.astype(np.uint64) + 1))
    symbols = [parse.anchors for parse in build_parse_levels(texts, window)[-1]]
    minimizers = [
        SuffixMatcher(window, memory_bytes=0).anchors(text)[0] for text in texts
    ]
    for anchors_per_text in (symbols, minimizers):
        anchors_by_window = defaultdict(set)
        for text, anchor_ids in zip(texts, anchors_per_text):
            for position, anchor_id in enumerate(anchor_ids):
                anchors_by_window[text[position : position + window].tobytes()].add(
                    anchor_id
                )
        assert {len(anchor_ids) for anchor_ids in anchors_by_window.values()} == {1}


def test_each_symbol_maps_to_one_word_sequence_and_anchors_are_sparse():
    words = mix64(np.random.default_rng(5).zipf(1.3, 20_000).astype(np.uint64))
    expansions, padded = {}, np.pad(words, 1)
    for (parse,) in build_parse_levels([words], 50):
        for symbol_id, start, end in zip(
            parse.symbols.names, parse.symbols.starts + 1, parse.symbols.ends + 1
        ):
            assert (
                expansions.setdefault(symbol_id, padded[start:end].tobytes())
                == padded[start:end].tobytes()
            )
    assert changes(parse.anchors).mean() < 0.15


def test_every_anchor_is_a_recompression_symbol():
    words = mix64(
        np.repeat(np.random.default_rng(6).zipf(1.3, 5000), [1] * 4999 + [200]).astype(
            np.uint64
        )
    )
    parses = [parse for (parse,) in build_parse_levels([words], 50)]
    symbols = np.setdiff1d(
        np.concatenate([parse.symbols.names for parse in parses]),
        compute_word_ids(words),
    )
    assert np.isin(parses[-1].anchors[:4950], symbols).mean() > 0.99
    assert np.isin(
        parses[-1].anchors, np.concatenate([compute_word_ids(words), symbols])
    ).all()


@pytest.mark.parametrize("seed", range(6))
def test_left_right_split_covers_a_quarter_of_adjacent_pairs_under_skew(seed):
    pair_counts = (
        np.random.default_rng(seed)
        .zipf(1.2, (NUM_CLASSES, NUM_CLASSES))
        .clip(max=10**12)
        - 1
    )
    pair_counts = (np.triu, np.tril, np.array)[seed % 3](pair_counts)
    is_left = left_classes(pair_counts)
    assert (
        4 * pair_counts[is_left][:, ~is_left].sum()
        >= pair_counts.sum() - pair_counts.trace()
    )


def test_each_round_counts_pairs_globally_and_keeps_only_latest_level_on_disk(
    spark, monkeypatch
):
    pair_totals = []
    level_dirs = []
    original_save = recompression_rounds.save

    def spy_save(df, folder: str, **options):
        level_dirs.append(Path(folder))
        return original_save(df, folder, **options)

    def spy_left_classes(pair_counts: np.ndarray) -> np.ndarray:
        pair_totals.append(int(pair_counts.sum()))
        assert [folder for folder in level_dirs if folder.exists()] == level_dirs[-1:]
        return left_classes(pair_counts)

    monkeypatch.setattr(recompression_rounds, "save", spy_save)
    monkeypatch.setattr(recompression_rounds, "left_classes", spy_left_classes)
    rows = [
        (n, " ".join(f"w{position}" for position in range(940 * n, 940 * n + 1000)))
        for n in range(30)
    ]
    result = remove_repeated_words(make_corpus_df(spark, rows).repartition(5))
    assert_same_rows(
        result.select("doc_id", "n_removed"), [(n, 60 * (n > 0)) for n in range(30)]
    )
    assert (
        len(pair_totals) == num_rounds(50)
        and pair_totals[0] >= 30_000
        and not any(map(Path.exists, level_dirs))
    )
    assert all(current < 0.77 * previous for previous, current in pairwise(pair_totals))


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [1, 2, 3, 8, 50])
def test_window_ids_match_iff_windows_are_equal(vocabulary, window):
    rng = np.random.default_rng(vocabulary)
    passage = np.repeat(
        rng.integers(vocabulary, size=300), rng.choice([1, 1, 1, 2, 9], size=300)
    )
    parts = [
        passage[start : start + rng.integers(40, 120)]
        for start in rng.integers(len(passage), size=80)
    ]
    parts += [
        np.tile(rng.integers(vocabulary, size=period), 70) for period in (1, 2, 3, 7)
    ]
    words = np.concatenate(parts).astype(np.uint64)
    windows = [
        words[start : start + window].tobytes()
        for start in range(len(words) - window + 1)
    ]
    # Hash-based IDs are also consistent across texts that are processed independently.
    chunk_window_ids = [
        compute_window_ids(mix64(part + 1), window)
        for part in (words[: 2000 + window - 1], words[2000:])
    ]
    for ids in (
        compute_window_ids(words, window, ExactIdAssigner(vocabulary)),
        np.concatenate(chunk_window_ids),
    ):
        assert (
            len(set(zip(ids.tolist(), windows, strict=True)))
            == len(set(ids.tolist()))
            == len(set(windows))
        )
    assert not len(compute_window_ids(words[: window - 1], window))


def test_word_dedup_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(small_dir, "repeated_word_removal")
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(jobs.repeated_word_removal(spark, small_dir), expected)


def test_byte_dedup_job_matches_reference(spark, small_dir):
    reference_rows = reference_byte_dedup(
        read_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (*counts, sha256(remaining).hexdigest())
        for *counts, remaining in reference_rows
    ]
    assert_same_rows(jobs.repeated_byte_removal(spark, small_dir), expected)
