"""Tests for Simple-8b round trips and for token files against the reference tokenizer."""

import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studyhall.llm import jobs, simple8b, word_cache
from studyhall.llm.texts import Texts
from studyhall.llm.token_files import read_token_files, write_token_files
from studyhall.llm.tokenizing import TextEncoder
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], tokenizer_path: str
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def packed(*sequences: list[int]) -> simple8b.Packed:
    ids = np.array([value for sequence in sequences for value in sequence], np.uint32)
    return simple8b.pack(
        ids, simple8b.block_layout(np.array([len(s) for s in sequences], np.int64))[0]
    )


def test_packs_as_many_ids_as_fit_per_word():
    assert packed([0] * 240).words.tolist() == [0]
    assert packed([1] * 60).words.tolist() == [2 << 60 | 2**60 - 1]
    four_id_word = 12 << 60 | 20_000 << 45 | 3 << 30 | 2 << 15 | 1
    assert packed([1, 2, 3, 20_000, 9]).words.tolist() == [four_id_word, 15 << 60 | 9]
    with_outlier = packed([5, 2**32 - 1, 6, 7])
    assert len(with_outlier.words) == 1 and with_outlier.escapes.tolist() == [2**32 - 1]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 32), st.integers(0, 1), st.integers(1, 300)),
            max_size=5,
        ),
        max_size=4,
    )
)
def test_blocks_round_trip_together_and_individually(sequence_specs):
    sequences = [
        [
            max(2**bits - 1 - delta, 0)
            for bits, delta, repeats in spec
            for _ in range(repeats)
        ]
        for spec in sequence_specs
    ]
    encoded = packed(*sequences)
    ids = [value for sequence in sequences for value in sequence]
    assert simple8b.unpack(encoded).tolist() == ids
    for block, (start, end) in enumerate(
        zip(encoded.id_offsets, encoded.id_offsets[1:])
    ):
        assert (
            simple8b.unpack(encoded.blocks(block, block + 1)).tolist() == ids[start:end]
        )


def test_unpack_rejects_corrupt_selector():
    encoded = packed(list(range(1000)))
    with pytest.raises(ValueError, match="offsets"):
        simple8b.unpack(replace(encoded, words=encoded.words ^ np.uint64(1 << 61)))


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, is_wordwise, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 60_000)
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x100)),
        *"     ....aeJİΣ̌́ 東😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    texts += [
        generate_text(40_000, seed=1, letters="abcAB.,é"),
        " ".join("x" * 23 + word for word in generate_text(40_000, 2).split()),
    ]
    encoder = TextEncoder(get_tokenizer_path(name))
    ids, lengths = encoder.encode(Texts.of(pa.array(texts)), end_id=2)
    assert encoder.is_wordwise == is_wordwise
    assert [
        token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])
    ] == reference_token_ids(texts, get_tokenizer_path(name))


def test_edge_case_rows_round_trip_in_id_order_across_shards(spark, tmp_path):
    rows = make_edge_case_texts()
    path = str(tmp_path / "tokens")
    write_token_files(
        make_corpus_df(spark, rows), path, get_tokenizer_path(), end_id=2, shards=4
    )
    token_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )

    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(
            tuple, reference_token_ids([text for _, text in rows], get_tokenizer_path())
        ),
    )
    assert_same_rows(
        [
            (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in token_rows
        ],
        expected,
    )
    assert [row.start for row in token_rows] == np.cumsum(
        [0, *(row.n_tokens for row in token_rows)]
    )[:-1].tolist()
    files = sorted((tmp_path / "tokens" / "records").glob("*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        stored_doc_ids
        == [row.doc_id for row in token_rows]
        == sorted(stored_doc_ids, key=lambda n: (n is None, n))
    )


def test_job_matches_reference_on_sample_documents(spark, small_dir):
    doc_ids, texts = zip(*sorted(read_rows(small_dir, "documents", "doc_id", "text")))
    ids = reference_token_ids(texts, get_tokenizer_path())
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = zip(
        doc_ids,
        starts,
        map(len, ids),
        (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids),
    )
    assert_same_rows(jobs.token_export(spark, small_dir), expected)
