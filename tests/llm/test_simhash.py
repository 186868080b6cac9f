"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from studyhall.llm import jobs
from studyhall.llm.hamming import hamming_components
from studyhall.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
)


def simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_fingerprints(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    groups = []
    for value in fingerprints:
        matches = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            {value}.union(*matches)
        ]
    return groups


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints, min_doc_ids = [(doc_id, simhash(text)) for doc_id, text in rows], {}
    for group in group_fingerprints({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    text = generate_text(400, seed=1)
    variants = [
        (5, text),
        (4, text.upper()),
        (3, f"{text} extra"),
        (2, text.replace(" ", "\n")),
    ]
    return [*variants, (1, "a b c d e"), *make_edge_case_texts()]


@pytest.mark.parametrize(("distance", "list_length"), [(4, 1024), (3, 4)])
def test_hamming_components_match_brute_force(spark, distance, list_length):
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for walk in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64 if walk % 2 else 12), rng.randint(1, 6))
            )
            values.add(value)
    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in values],
        "fingerprint bigint",
    )
    components = {}
    for fingerprint, label in hamming_components(
        signed_df, distance, list_length
    ).collect():
        components.setdefault(label, set()).add(fingerprint % 2**64)
    assert sorted(map(sorted, components.values())) == sorted(
        sorted(g) for g in group_fingerprints(values, distance) if len(g) > 1
    )


def test_groups_match_reference_for_edge_case_rows(spark, rows):
    actual = near_duplicate_groups(make_corpus_df(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, group) for doc_id, value, group in actual],
        expected_groups(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    min_doc_ids = {value: group for _, value, group in expected_groups(rows)}
    actual = [(row.doc_id, simhash(row.text)) for row in deduplicated_df.collect()]
    for group in group_fingerprints(set(min_doc_ids), 4):
        assert [doc_id for doc_id, value in actual if value in group] == [
            min_doc_ids[min(group)]
        ]


def test_job_matches_reference_on_sample_documents(spark, small_dir):
    expected = expected_groups(read_rows(small_dir, "documents", "doc_id", "text"))
    assert any(doc_id != group for doc_id, _, group in expected)
    assert_same_rows(
        jobs.simhash_groups(spark, small_dir),
        [(d, f"{value:016x}", g) for d, value, g in expected],
    )
