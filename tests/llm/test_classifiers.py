"""Tests for the language and toxicity models: accuracy on held-out documents and edge-case handling."""

import math
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from studyhall.llm import jobs, language
from studyhall.llm.ftrl import FtrlLearner, FtrlSettings
from studyhall.llm.language import fit_language_model, identify_languages
from studyhall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
    write_folder,
)

# Three synthetic languages, each with its own alphabet.
ALPHABETS = {"north": "aeiklnst", "south": "aouéñlrb", "east": "аеиклнст"}


@pytest.fixture(scope="module")
def language_model(spark):
    examples = [
        (n, generate_text(200, n, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(10)
    ]
    return fit_language_model(
        make_corpus_df(
            spark,
            [
                *examples,
                *make_edge_case_texts(),
                (1, "12345", "digits"),
                (2, None, "nothing"),
            ],
        )
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    result = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in result if row.held_out)
        >= 0.98
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    spark, language_model
):
    north, south, east = (
        generate_text(length, 99, letters)
        for length, letters in zip((700, 300, 1), ALPHABETS.values())
    )
    docs = make_corpus_df(
        spark, [(1, f"{south} {north}"), (2, f"{north} {east} {north}")]
    )
    mixed, noisy = (
        dict(row.languages)
        for row in identify_languages(docs, language_model).sort("doc_id").collect()
    )
    assert mixed == pytest.approx({"north": 0.66, "south": 0.34}, abs=0.03) and list(
        mixed
    ) == ["north", "south"]
    assert noisy == {"north": 1.0}


def test_similar_languages_converge_to_maximum_likelihood_mixture():
    # Each span has a likelihood ratio of only 1.5. If 58% favour the first language, the MLE of its proportion is 0.9.
    ambiguous = np.repeat([[1.5, 1.0], [1.0, 1.5]], [58_000, 42_000], axis=1)
    unambiguous = np.repeat([[1.0], [1e-6]], 5, axis=1)
    single = language._select_mixtures(ambiguous, np.array([100_000]), penalty=0)
    batched = language._select_mixtures(
        np.hstack([unambiguous, ambiguous]), np.array([5, 100_000]), penalty=0
    )
    assert single[:, 0].tolist() == pytest.approx([0.9, 0.1], abs=0.01)
    assert batched.T.tolist() == [[1, 0], single[:, 0].tolist()]


def test_hash_buckets_are_independent_of_language_count(spark):
    def make_text(lang_index: int, seed: int) -> str:
        return generate_text(
            100, seed, "".join(chr(0x4E00 + 4 * lang_index + n) for n in range(6))
        )

    examples = [(n, make_text(n, n), f"{n:02}") for n in range(40)]
    small_model, large_model = (
        fit_language_model(make_corpus_df(spark, examples[:count]).coalesce(1))
        for count in (4, 40)
    )
    assert small_model.bucket_bits == large_model.bucket_bits and [
        *map(sorted, small_model.buckets)
    ] == [*map(sorted, large_model.buckets[:4])]
    predictions = identify_languages(
        make_corpus_df(spark, [(n, make_text(n, 100 + n)) for n in range(40)]),
        large_model,
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"),
        [(n, lang) for n, _, lang in examples],
    )
    with pytest.raises(ValueError, match="the model would take"):
        fit_language_model(make_corpus_df(spark, examples), max_model_bytes=1_000)


def test_short_text_predictions_match_reference_ngram_model(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f"   {text}   "
        return [
            ngram
            for n in range(1, 5)
            for i in range(len(text) + 3)
            if (ngram := padded[i : i + n]).strip()
        ]

    alphabets = {"one": "abcdde", "three": "abbcde", "two": "abcdee"}
    examples = [
        (n, generate_text(300, lang, letters), lang)
        for n, (lang, letters) in enumerate(alphabets.items())
    ]
    counts = {lang: Counter(extract_ngrams(text)) for _, text, lang in examples}
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def log_likelihood(text: str, lang: str) -> float:
        ngram_probs = (
            {name: counts[name][ngram] / totals[name] for name in counts}
            for ngram in extract_ngrams(text)
        )
        return sum(
            math.log(0.98 * probs[lang] + 0.02 * mean(probs.values()) or 1)
            for probs in ngram_probs
        )

    docs = [(n, generate_text(3, n, "abcde")) for n in range(200)]
    expected = [
        (n, max(counts, key=lambda lang: log_likelihood(text, lang)))
        for n, text in docs
    ]
    model = fit_language_model(make_corpus_df(spark, examples), bucket_bits=22)
    assert_same_rows(
        identify_languages(make_corpus_df(spark, docs), model).select(
            "doc_id", "lang_pred"
        ),
        expected,
    )


def test_chained_classifiers_preserve_existing_score_columns(spark, language_model):
    docs = make_corpus_df(spark, [(1, generate_text(50, 1, ALPHABETS["north"]))])
    scored = score_toxicity(
        identify_languages(docs, language_model),
        fit_toxicity(docs, make_corpus_df(spark, [], "labels")),
    )
    assert collect_rows(
        scored.selectExpr("input_score", "input_score_", "score < 0.5")
    ) == [("mine", 1.0, True)]


def test_language_is_undetermined_for_text_without_letters(spark, language_model):
    assert language_model.languages == ("east", "north", "south")
    result = identify_languages(
        make_corpus_df(spark, [*make_edge_case_texts(), (1, "12 + 3 = 15 😀")]),
        language_model,
    ).collect()
    assert len(result) == len(make_edge_case_texts()) + 1
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0.0, [])


def test_single_ftrl_step_matches_hand_computed_weights():
    learner = FtrlLearner(3, FtrlSettings(alpha=2, beta=0.5, l1=0.1, l2=0.3))
    learner.learn(np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    # The gradients are -0.5 and -0.05; the magnitude of the second is below the L1 threshold.
    assert learner.weights().tolist() == pytest.approx(
        [(0.5 - 0.1) / ((0.5 + 0.5) / 2 + 0.3), 0, 0]
    )


def test_ftrl_matches_per_coordinate_reference():
    rng, (alpha, beta, l1, l2) = np.random.default_rng(1), (0.7, 0.5, 0.8, 0.2)
    learner = FtrlLearner(12, FtrlSettings(alpha, beta, l1, l2))
    z = [0.0] * 12
    grad_sq_sums = [0.0] * 12

    def weight(n: int) -> float:
        return -math.copysign(max(abs(z[n]) - l1, 0), z[n]) / (
            (beta + math.sqrt(grad_sq_sums[n])) / alpha + l2
        )

    for _ in range(300):
        features, values = rng.choice(12, 4, replace=False), rng.random(4)
        label = int(features.min() < 2)
        learner.learn(features, values, label)
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weight(n) * value for n, value in zip(features, values))
                )
            )
            - label
        )
        for n, gradient in zip(features, error * values):
            z[n] += gradient - (
                math.sqrt(grad_sq_sums[n] + gradient**2) - math.sqrt(grad_sq_sums[n])
            ) / alpha * weight(n)
            grad_sq_sums[n] += gradient**2
    assert learner.weights().tolist() == pytest.approx(
        [weight(n) for n in range(12)], abs=1e-4
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    result = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.5) for row in result)
    assert (
        mean(
            row.predicted
            for row in result
            if row.held_out and labels.get(row.doc_id) == 1
        )
        >= 0.9
    )
    assert (
        mean(
            row.predicted
            for row in result
            if row.held_out and labels.get(row.doc_id) == 0
        )
        <= 0.01
    )


def test_skip_grams_capture_word_order(spark):
    # A synthetic insult: the two words are toxic only in this order, with one word between them.
    def make_text(n: int) -> str:
        first, second = ("you", "turnip") if n % 2 else ("turnip", "you")
        return f"{generate_text(10, n)} {first} {generate_text(1, -n)} {second} {generate_text(10, n + 5000)}"

    docs = make_corpus_df(
        spark, [*((n, make_text(n)) for n in range(400)), *make_edge_case_texts()]
    )
    labels = [
        *((n, n % 2) for n in range(300)),
        (0, 0),
        (900, 0),
        (906, 0),
        (905, None),
        (None, 1),
        (777, 1),
    ]
    model = fit_toxicity(
        docs, make_corpus_df(spark, labels, "labels"), examples_per_label=100
    )
    assert len(model.features) < 200

    scored = score_toxicity(docs, model).collect()
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(300, 400)
    )
    assert [row.score for row in scored if not row.text] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert_same_rows(
        non_toxic_df.select("doc_id"),
        [(row.doc_id,) for row in scored if row.score < 0.5],
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    def get_fold(doc_id: int, num_folds: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % num_folds

    documents = read_rows(small_dir, "documents", "doc_id", "text", "lang")
    corrupted_dir = write_folder(
        tmp_path,
        documents=[
            (n, text, "wrong" if get_fold(n, 4) == 2 else lang)
            for n, text, lang in reversed(documents)
        ],
        labels=[
            (n, toxic ^ (get_fold(n, 5) == 0))
            for n, toxic in read_rows(small_dir, "labels", "doc_id", "toxic")
        ],
    )
    for job in (jobs.document_languages, jobs.toxicity_scores):
        assert_same_rows(job(spark, corrupted_dir), collect_rows(job(spark, small_dir)))
