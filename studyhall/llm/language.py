"""Language identification with support for multilingual texts.

Each language is a distribution over hashed byte n-grams. A text is split into short spans, each assumed to come from
one language and scored by the likelihood of its n-grams. Expectation-maximisation (EM) estimates the mixture
proportions. Languages are selected greedily, by descending proportion, while the penalised likelihood improves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from studyhall.lineage import materialize_with_metrics
from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.runtime import (
    Columns,
    map_arrow_partitions,
    per_text,
    split_batches,
    expand_struct,
)
from studyhall.llm.texts import lowercase_text_bytes, text_or_empty

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
SPAN_BYTES = 32

# Per-task limits: languages counted or scored at once in dense tables, and scoring tables held in the cache.
_LANGUAGES_PER_TABLE, _KEPT_TABLES = 32, 8
# EM has converged for a text when an iteration improves its log-likelihood by no more than this.
_TOLERANCE = 1e-3
# Floor on span likelihoods, so that an outlier such as a name or URL can't dominate the prediction.
_MIN_LIKELIHOOD = 1e-6
_LETTERS_ONLY_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalpha() else 0x20 for code in range(256)
)
_GOLDEN_RATIO_32 = 0x9E3779B1
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sparse model holding each language's observed n-gram buckets and their gains.

    ``gains`` are log-likelihood ratios relative to an unseen n-gram. That baseline is the same for all languages, so
    it is not stored.
    """

    bucket_bits: int
    languages: tuple[str, ...]
    buckets: tuple[np.ndarray, ...]
    gains: tuple[np.ndarray, ...]


def fit_language_model(
    examples: DataFrame,
    smoothing: float = 0.02,
    bucket_bits: int = 18,
    max_model_bytes: int = 1 << 30,
) -> LanguageModel:
    """Fit an n-gram model on rows that have a ``lang`` and a ``text`` with a letter. Rows are not deduplicated.

    ``smoothing`` is the weight used to interpolate each language with the mean of all languages, so unseen n-grams
    favour no language even when the training data is imbalanced. Each language has ``2 ** bucket_bits`` buckets,
    regardless of the number of languages, and uses eight bytes per non-empty bucket. Because the model is broadcast,
    exceeding ``max_model_bytes`` raises ``ValueError``; the model is never pruned.
    """
    examples = examples.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    texts = examples.select("lang", lowercase_text_bytes().alias("text"))
    padding_buckets = np.unique(
        [*_ngram_buckets(_split_into_spans([b""])[0], bucket_bits)]
    ).tolist()
    ngram_counts, metrics = materialize_with_metrics(
        map_arrow_partitions(
            texts,
            partial(_count_ngrams, bucket_bits),
            "lang string, bucket int, count long",
        )
        .filter(~col("bucket").isin(padding_buckets))
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "count")).alias("cells")),
        size=F.sum(8 * F.size("cells").cast("long")),
    )
    if (metrics["size"] or 0) > max_model_bytes:
        raise ValueError(
            f"the model would take {metrics['size']} bytes; does lang really name languages?"
        )
    ngram_counts = ngram_counts.toArrow().sort_by("lang")
    buckets, counts = (
        [row.values.field(name).to_numpy() for row in ngram_counts["cells"]]
        for name in ("bucket", "count")
    )
    freqs = [count / count.sum() for count in counts]
    mean_freq = np.zeros(1 << bucket_bits)
    for indices, freq in zip(buckets, freqs):
        mean_freq[indices] += freq / len(freqs)
    odds = (
        (1 - smoothing) * freq / (smoothing * mean_freq[indices])
        for indices, freq in zip(buckets, freqs)
    )
    gains = tuple(np.log1p(lang_odds).astype(np.float32) for lang_odds in odds)
    return LanguageModel(
        bucket_bits, tuple(ngram_counts["lang"].to_pylist()), tuple(buckets), gains
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``languages`` (``lang`` and ``share``, largest first), and its top entry as ``lang_pred`` and ``score``.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the text length. Ties are
    broken by ascending language name. Null texts and texts without letters get ``und``, a score of 0 and an empty
    list, as do all texts if the model has no languages. Predictions depend only on the text, which is never
    truncated, so duplicate rows get identical results. Empty input gives empty output. An input column that collides
    with an output column is renamed to ``input_<name>``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return expand_struct(
        docs,
        per_text(
            partial(_predict_languages, broadcast_model, penalty),
            _PREDICTION_SCHEMA,
            lowercase_text_bytes(),
            _has_letter(),
        ),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _split_into_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, with ASCII non-letters replaced by spaces, and the span count per text.

    Texts are padded with spaces so that no n-gram or span covers two texts.
    """
    margin = max(NGRAM_LENGTHS) - 1
    span_counts = [-(-(len(text) + 2 * margin) // SPAN_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * SPAN_BYTES) for text, count in zip(texts, span_counts)
    )
    return np.frombuffer(
        (b" " * margin + padded).translate(_LETTERS_ONLY_TABLE), np.uint8
    ), np.array(span_counts)


def _ngram_buckets(data: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram starting at every byte of every span."""
    size = len(data) // SPAN_BYTES * SPAN_BYTES
    ngrams = np.zeros(size, np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        ngrams = ngrams << 8 | data[length - 1 : length - 1 + size]
        if length in NGRAM_LENGTHS:
            yield (ngrams * np.uint32(_GOLDEN_RATIO_32) >> 32 - bits).reshape(
                -1, SPAN_BYTES
            )


def _count_ngrams(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count n-grams, pre-aggregating a partition's first languages in dense tables and emitting the rest per batch."""
    tables = {}
    for batch in split_batches(batches):
        for lang in batch["lang"].unique():
            data, _ = _split_into_spans(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            )
            buckets = np.concatenate([*_ngram_buckets(data, bits)], axis=None)
            if lang not in tables and len(tables) < _LANGUAGES_PER_TABLE:
                tables[lang] = np.zeros(1 << bits, np.int64)
            if lang in tables:
                np.add.at(tables[lang], buckets, 1)
            else:
                seen_buckets, counts = np.unique(buckets, return_counts=True)
                yield [pa.repeat(lang, len(seen_buckets)), seen_buckets, counts]
    for lang, counts in tables.items():
        seen_buckets = np.flatnonzero(counts)
        yield [pa.repeat(lang, len(seen_buckets)), seen_buckets, counts[seen_buckets]]


def _predict_languages(
    shared: Broadcast, penalty: float, texts: pa.Array, has_letter: pa.Array
) -> Columns:
    model: LanguageModel = shared.value
    shares = np.zeros((len(texts), len(model.languages) + 1))
    if model.languages:
        data, span_counts = _split_into_spans(texts.to_pylist())
        shares[:, 1:] = _select_mixtures(
            _span_likelihoods(data, model), span_counts, penalty
        ).T
        shares[~has_letter.to_numpy(zero_copy_only=False)] = 0

    names = pa.array([UNDETERMINED, *model.languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.minimum(np.take_along_axis(shares, order, axis=1), 1)
    entries = pa.StructArray.from_arrays(
        [names.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    language_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(shares, axis=1)), entries
    )
    return [names.take(order[:, 0].copy()), shares[:, 0].copy(), language_lists]


def _span_likelihoods(data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return likelihoods by language and span, relative to each span's most likely language.

    Log-likelihoods are averaged over the n-gram lengths, since they all cover the same bytes.
    """
    buckets = [*_ngram_buckets(data, model.bucket_bits)]
    score_blocks = []
    for first in range(0, len(model.languages), _LANGUAGES_PER_TABLE):
        table = _gain_table(model, first)
        score_blocks.append(
            np.zeros((len(data) // SPAN_BYTES, table.shape[1]), np.float32)
        )
        for column in (
            column for bucket_matrix in buckets for column in bucket_matrix.T
        ):
            score_blocks[-1] += table.take(column, axis=0)
    log_likelihoods = np.ascontiguousarray(np.hstack(score_blocks).T, np.float64) / len(
        NGRAM_LENGTHS
    )
    return np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + _MIN_LIKELIHOOD


@lru_cache(_KEPT_TABLES)
def _gain_table(model: LanguageModel, first: int) -> np.ndarray:
    """Build a dense bucket-by-language gain table for the block of languages starting at index ``first``."""
    lang_indices = range(first, min(first + _LANGUAGES_PER_TABLE, len(model.languages)))
    table = np.zeros((1 << model.bucket_bits, len(lang_indices)), np.float32)
    for lang_index in lang_indices:
        table[model.buckets[lang_index], lang_index - first] = model.gains[lang_index]
    return table


def _select_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages greedily and return proportions by language and text, with 0 for unselected languages."""
    unrestricted, _ = _fit_mixtures(
        likelihoods, span_counts, np.ones((len(likelihoods), len(span_counts)), bool)
    )
    ranks = np.argsort(-unrestricted, axis=0, kind="stable").argsort(axis=0)
    proportions, loglik = _fit_mixtures(likelihoods, span_counts, ranks < 1)
    active = np.arange(len(span_counts))
    for num_languages in range(2, len(likelihoods) + 1):
        candidate, candidate_loglik = _fit_mixtures(
            likelihoods, span_counts, ranks[:, active] < num_languages
        )
        improved = candidate_loglik - loglik > penalty * np.log(
            span_counts * SPAN_BYTES
        )
        if not improved.any():
            break
        likelihoods, span_counts = _filter_likelihoods(
            likelihoods, span_counts, improved
        )
        active = active[improved]
        loglik = candidate_loglik[improved]
        proportions[:, active] = candidate[:, improved]
    return proportions


def _fit_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return its mixture proportions and log-likelihood.

    Convergence is checked per text, so results don't depend on the other texts in the batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    loglik = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    while len(active):
        joint = likelihoods * np.repeat(proportions[:, active], span_counts, axis=1)
        marginals = joint.sum(axis=0)
        starts = lengths_to_offsets(span_counts)[:-1]
        new_loglik = np.add.reduceat(np.log(marginals), starts)
        improved = new_loglik - loglik[active] > _TOLERANCE
        loglik[active], proportions[:, active] = (
            new_loglik,
            np.add.reduceat(joint / marginals, starts, axis=1) / span_counts,
        )
        likelihoods, span_counts = _filter_likelihoods(
            likelihoods, span_counts, improved
        )
        active = active[improved]
    return proportions, loglik


def _filter_likelihoods(
    likelihoods: np.ndarray, span_counts: np.ndarray, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        likelihoods.compress(np.repeat(text_mask, span_counts), axis=1),
        span_counts[text_mask],
    )
