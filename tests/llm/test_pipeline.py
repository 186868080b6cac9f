"""End-to-end pipeline tests on a synthetic corpus, plus empty-input tests for every job."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from studyhall.definitions import discover_jobs
from studyhall.llm import jobs, runtime
from studyhall.llm.token_files import read_token_files
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    write_folder,
)

BENCHMARK_ITEM = generate_text(30, seed=777)


def make_test_documents() -> list[tuple]:
    # Every fourth text has synthetic insults; 200 duplicates 1, 201 is a near-duplicate of 2, and 202 quotes the benchmark.
    texts = [
        generate_text(300, n) + (" turnip gnat turnip oaf" if n % 4 == 0 else "")
        for n in range(200)
    ]
    texts += [
        texts[1],
        f"{texts[2]} postscript",
        f"{generate_text(500, 202)} {BENCHMARK_ITEM} {generate_text(500, 203)}",
    ]
    return [
        (n, text, "xx", "large" if n % 10 else "small") for n, text in enumerate(texts)
    ] + make_edge_case_texts()[:4]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = make_test_documents()
    labels = [(n, int(n % 4 == 0)) for n in range(160)]
    input_dir = write_folder(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs, id_counts = make_corpus_df(spark, rows), [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, input_dir)
        assert result.columns == docs.columns or name == "token_output"
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, non_toxic, deduplicated, decontaminated, mixed, tokenized = id_counts
    assert set(raw - non_toxic) == set(range(0, 200, 4))
    assert set(non_toxic - deduplicated) == {200, 201, 901, 902}
    assert set(deduplicated - decontaminated) == {202}
    assert set(mixed) < set(decontaminated) and all(
        mixed[n] == 3 for n in range(10, 200, 20)
    )
    assert tokenized == mixed
    token_rows = sorted(docs.collect(), key=lambda row: row.start)
    assert [row.start for row in token_rows[1:]] == list(
        accumulate(row.n_tokens for row in token_rows[:-1])
    )

    output_dir = str(tmp_path / "tokens")
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, output_dir), collect_rows(docs)
    )
    assert read_token_files(spark, output_dir).count() == len(token_rows)


def test_pipeline_handles_edge_cases_and_large_text_without_labels_or_benchmark(
    spark, tmp_path
):
    large_text = " ".join([generate_text(50_000, seed=1)] * 70)
    assert len(large_text.encode()) > 20_000_000
    output_rows = corpus_pipeline.run(
        spark,
        write_folder(tmp_path, documents=[*make_edge_case_texts(), (7, large_text)]),
    ).collect()
    # Blank texts deduplicate to 900, ID 906 has two distinct texts, and one text with a null ID is unique.
    id_counts = Counter(row.doc_id for row in output_rows if row.doc_id != 2**63 - 1)
    assert id_counts == Counter([-(2**63), 7, 900, 903, 904, 905, 906, 906, None])
    assert max(output_rows, key=lambda row: row.n_tokens).n_tokens > 3_500_000


@pytest.mark.parametrize(
    "job",
    [
        jobs.simhash_groups,
        jobs.repeated_word_removal,
        jobs.repeated_byte_removal,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, small_dir, monkeypatch, job
):
    expected = collect_rows(job(spark, small_dir))
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, small_dir), expected)


@pytest.mark.parametrize(
    "job",
    [*discover_jobs(jobs).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_an_empty_result(spark, tmp_path, job):
    assert job(spark, write_folder(tmp_path)).collect() == []
