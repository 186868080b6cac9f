"""Tests for quality filtering: the CRF against brute force, counts against plain Python, and held-out accuracy."""

import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyhall.llm import jobs
from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.crf import Crf, Examples, fit_crf, penalised_loss
from studyhall.llm.line_examples import examples_from_pages, examples_from_ratings
from studyhall.llm.quality import fit_line_labeller, assess_quality, filter_by_quality
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
    run_reference_sql,
    write_folder,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def score_all_labellings(crf: Crf, features: np.ndarray) -> dict[tuple, float]:
    emission_scores = crf.weights[features].sum(axis=1)
    return {
        labels: emission_scores @ labels
        + sum(crf.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def make_random_examples(rng: np.random.Generator, lengths: list[int]) -> Examples:
    features = rng.integers(0, 6, (sum(lengths), 2))
    labels = rng.integers(0, 2, sum(lengths))
    return Examples(
        features,
        labels,
        lengths_to_offsets(np.array(lengths)),
        rng.uniform(0.5, 2, len(lengths)),
    )


def make_page_sections(seed: int) -> tuple[list[str], list[str], list[str]]:
    """Return the menu, body and footer lines of a synthetic page whose headings look like menu entries."""
    rng = random.Random(seed)

    def make_title() -> str:
        return generate_text(rng.randint(1, 2), rng.random(), "abcdefgh").capitalize()

    def make_paragraph() -> str:
        return (
            generate_text(rng.randint(20, 60), rng.random(), "abcdefgh").capitalize()
            + "."
        )

    body = [
        make_paragraph(),
        *(
            line
            for _ in range(rng.randint(1, 3))
            for line in (make_title(), make_paragraph(), make_paragraph())
        ),
    ]
    return (
        [make_title() for _ in range(rng.randint(3, 7))] + ["» Skip"],
        body,
        [f"© {seed} | {make_title()} | {make_title()}"],
    )


@pytest.fixture(scope="module")
def page_model(spark) -> Crf:
    def make_html(seed: int) -> str:
        menu, body, footer = make_page_sections(seed)
        return f"<ul><li>{'<li>'.join(menu)}</ul><main><p>{'</p><p>'.join(body)}</main><footer>{footer[0]}"

    return fit_line_labeller(
        examples_from_pages(
            make_corpus_df(spark, [(n, make_html(n)) for n in range(200)], "pages")
        )
    )


@given(
    seed=st.integers(0, 10**6),
    lengths=st.lists(st.integers(0, 7), min_size=1, max_size=4),
)
@settings(max_examples=100, deadline=None)
def test_decode_returns_highest_scoring_labelling(seed, lengths):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal(size=6), rng.normal(size=(2, 2)))
    examples = make_random_examples(rng, lengths)
    decoded = crf.decode(examples.features, examples.offsets)
    for start, end in pairwise(examples.offsets):
        scores = score_all_labellings(crf, examples.features[start:end])
        assert scores[tuple(decoded[start:end].tolist())] == pytest.approx(
            max(scores.values())
        )


def test_loss_and_gradient_match_brute_force_and_fit_converges():
    rng = np.random.default_rng(1)
    examples = make_random_examples(rng, [1, 2, 6, 4])
    point = rng.normal(size=10)

    def brute_force_loss(parameters: np.ndarray) -> float:
        crf = Crf(parameters[:6], parameters[6:].reshape(2, 2))
        loss = 0.3 / 2 * parameters @ parameters
        for (start, end), sample_weight in zip(
            pairwise(examples.offsets), examples.importance
        ):
            scores = score_all_labellings(crf, examples.features[start:end])
            loss += sample_weight * (
                np.logaddexp.reduce([*scores.values()])
                - scores[tuple(examples.labels[start:end])]
            )
        return loss

    loss, gradient = penalised_loss(examples, 0.3, point)
    assert loss == pytest.approx(brute_force_loss(point))
    numerical_gradient = [
        (brute_force_loss(point + step) - brute_force_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert gradient.tolist() == pytest.approx(numerical_gradient, abs=1e-5)
    fitted = fit_crf(examples, 6, l2=0.3)
    assert (
        np.abs(
            penalised_loss(
                examples, 0.3, np.append(fitted.weights, fitted.transitions)
            )[1]
        ).max()
        < 0.01
    )


def test_derives_labels_from_markup_and_ratings(spark):
    page = (
        '<head><title>t</title></head><script>let a = "<main>";</script><nav><a>Home</a></nav><!-- <article> -->'
        '<ARTICLE id="1"><h1>Title</h1>one <b>two</b><br>&amp;lt; &lt;</article><div>&copy; us'
    )
    (example,) = examples_from_pages(
        make_corpus_df(spark, [(1, page), (2, "<p>no main"), (3, None)], "pages")
    ).collect()
    labelled_lines = [
        entry
        for entry in zip(example.text.split("\n"), example.line_labels, strict=True)
        if entry[0]
    ]
    assert labelled_lines == [
        ("Home", False),
        ("Title", True),
        ("one two", True),
        ("&lt; <", True),
        ("© us", False),
    ]

    docs = make_corpus_df(spark, [(n, "a\nb") for n in range(60)])
    ratings = [
        *((n, 0, int(n > 1)) for n in range(50)),
        (0, 0, 1),
        (50, 0, None),
        (None, 0, 0),
    ]
    examples = examples_from_ratings(
        docs, make_corpus_df(spark, ratings, "labels"), per_rating=5
    ).collect()
    assert Counter(tuple(row.line_labels) for row in examples) == {
        (True, True): 5,
        (False, False): 2,
    }


def test_labels_short_lines_as_content_or_boilerplate_by_context(spark, page_model):
    pages = {n: make_page_sections(n) for n in range(1_000, 1_030)}
    mostly_menu = [line for menu, _, _ in pages.values() for line in menu[:-1]] + [
        "» Skip",
        pages[1_000][1][0],
    ]
    rows = [
        (n, "\n".join([*menu, *body, "", *footer]))
        for n, (menu, body, footer) in pages.items()
    ]
    docs = make_corpus_df(spark, [*rows, (1, "\n".join(mostly_menu))])
    for row in assess_quality(docs, page_model).collect():
        if row.doc_id == 1:
            assert not row.base_failed and not row.kept and row.content_share < 0.5
        else:
            menu, body, _ = pages[row.doc_id]
            assert row.kept and row.line_labels == [False] * len(menu) + [True] * len(
                body
            ) + [None, False]

    cleaned_df = filter_by_quality(docs, page_model)
    assert cleaned_df.columns == docs.columns
    expected = [(n, "\n".join([*body, ""])) for n, (_, body, _) in pages.items()]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_counts_match_reference_for_edge_case_texts(spark, page_model):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x85",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(600)
    ]
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    rows += [
        *make_edge_case_texts(),
        (1, "a a a"),
        (2, "a a a a"),
        (3, generate_text(49, 3)),
        (4, generate_text(50, 3)),
        (5, half_repeated),
    ]
    rows += [
        (6, half_repeated.replace(generate_text(30, 2), generate_text(29, 2))),
        (7, "line\n" * 200_000),
        (8, "\n" * 1_000),
    ]
    assessed_df = assess_quality(make_corpus_df(spark, rows), page_model)
    assert_same_rows(
        assessed_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert assessed_df.filter(
        "kept AND base_failed OR NOT content_share BETWEEN 0 AND 1"
    ).isEmpty()
    assert collect_rows(
        assessed_df.select("input_n_words", "input_kept", "input_kept_").distinct()
    ) == [("mine",) * 3]


def test_uses_only_count_rules_without_training_examples(spark, tmp_path):
    input_dir = write_folder(tmp_path, documents=make_edge_case_texts())
    expected = [
        (doc_id, not reference_counts(text)[-1])
        for doc_id, text in make_edge_case_texts()
    ]
    assert_same_rows(
        jobs.quality_verdicts(spark, input_dir).select("doc_id", "kept"), expected
    )


def test_job_matches_reference_sql_and_held_out_ratings(spark, large_dir):
    result = jobs.quality_verdicts(spark, large_dir).collect()
    assert_same_rows(
        [tuple(row[:7]) for row in result],
        run_reference_sql(large_dir, "quality_counts"),
    )
    ratings = dict(read_rows(large_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in result
        if not row.base_failed and zlib.crc32(str(row.doc_id).encode()) % 5 == 1
    ]
    assert mean(row.kept for row in eval_rows if ratings.get(row.doc_id) == 1) >= 0.99
    assert mean(row.kept for row in eval_rows if ratings.get(row.doc_id) == 0) <= 0.05
