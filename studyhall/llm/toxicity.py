"""Toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams, trained with FTRL.

Features are lowercased words, their byte prefixes (so that inflected forms share evidence), and word pairs that are
adjacent or separated by one or two words. Counts are length-normalized, so an occurrence weighs less in a long text.
During training, each feature is scaled by its label skew, which lets L1 regularization drop the many noise features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import pair_hashes, mix64
from studyhall.llm.ftrl import FtrlLearner, FtrlSettings, sigmoid
from studyhall.llm.runtime import (
    Columns,
    map_arrow_partitions,
    per_text,
    split_batches,
    expand_struct,
)
from studyhall.llm.texts import Texts, Words, lowercase_text_bytes
from studyhall.operators.joins import semi_join, union_by_name

FEATURE_BITS = 22
STEM_BYTES = (3, 4, 5, 6, 7)
PAIR_DISTANCES = (1, 2, 3)

_SHORT_TEXT_WORDS = 100
# Smoothing pseudocount: label skew is estimated as if the feature also occurred in this many average texts.
_PRIOR_TEXTS = 12
_BIAS, _BIAS_VALUE = 1 << FEATURE_BITS, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of the features with nonzero weights: at most ``2**FEATURE_BITS``, typically a few thousand."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def is_used(self) -> np.ndarray:
        mask = np.zeros(1 << FEATURE_BITS, bool)
        mask[self.features] = True
        return mask


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 5000,
    epochs: int = 3,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    FTRL is sequential, so a single task trains on a stratified sample: for each label, the ``examples_per_label``
    documents with the lowest id hashes. The bias is corrected for the two sampling rates. An id with conflicting
    labels is treated as toxic, an id with multiple texts uses the lexicographically greatest, and null ids and labels
    are ignored. If either class has no examples, the model predicts a constant score; if both have none, it is near 0.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    valid_labels = materialize(semi_join(valid_labels, docs.select("doc_id")))
    num_clean, num_toxic = valid_labels.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    if not num_clean or not num_toxic:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            log((num_toxic + 0.01) / (num_clean + 1)),
        )

    hash_ordered = valid_labels.orderBy(xxhash64("doc_id"), "doc_id")
    sample = union_by_name(
        hash_ordered.filter(col("label") == label).limit(examples_per_label)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(
        F.max(lowercase_text_bytes()).alias("text")
    )
    # Epoch 0 only computes document frequencies.
    train_df = examples.withColumn("epoch", explode(sequence(lit(0), lit(epochs))))
    train_df = train_df.repartition(1).sortWithinPartitions(
        "epoch", xxhash64("epoch", "doc_id"), "doc_id"
    )
    weight_table = map_arrow_partitions(
        train_df, partial(_train_weights, settings), "feature long, weight double"
    ).toArrow()

    features = weight_table["feature"].to_numpy()
    weights = weight_table["weight"].to_numpy()
    bias_correction = log(
        max(num_toxic, examples_per_label) / max(num_clean, examples_per_label)
    )
    is_bias = features == _BIAS
    return ToxicityModel(
        features[~is_bias],
        weights[~is_bias],
        float(weights[is_bias].sum()) + bias_correction,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic.

    Texts are never truncated, and null or empty texts are scored by the bias alone. Ids are ignored, so duplicate rows
    get the same score. An empty input yields no rows. An existing ``score`` column is renamed to ``input_score``.
    """
    return expand_struct(docs, struct(_score_column(docs, model).alias("score")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(
        partial(_score_texts, broadcast_model), "score double", lowercase_text_bytes()
    )["score"]


def _feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text row index and the hash of every occurrence."""
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    hashes = words.symbols()
    yield rows, hashes
    lengths = words.ends - words.starts
    stems = np.zeros(len(hashes), np.uint64)
    for length in range(1, max(STEM_BYTES) + 1):
        stems = stems << 8 | words.texts.data.take(
            words.starts + (length - 1), mode="clip"
        )
        if length in STEM_BYTES:
            eligible_idx = np.flatnonzero(lengths >= length)
            yield rows.take(eligible_idx), mix64(stems.take(eligible_idx))
    for distance in PAIR_DISTANCES:
        same_text = rows[:-distance] == rows[distance:]
        yield rows[distance:][same_text], pair_hashes(
            hashes[:-distance], hashes[distance:], distance
        )[same_text]


def _build_feature_matrix(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-feature matrix in COO format (rows, features, values), sorted by row."""
    words = Texts.of(texts).bare_words()
    packed_coords = []
    for rows, hashes in _feature_occurrences(words):
        features = (hashes >> 64 - FEATURE_BITS).view(np.int64)
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask.take(features))
        )
        packed_coords.append(rows[selected] << FEATURE_BITS | features[selected])
    packed_coords, counts = np.unique(np.concatenate(packed_coords), return_counts=True)
    rows = packed_coords >> FEATURE_BITS
    length_norm = np.sqrt(
        _SHORT_TEXT_WORDS / (np.diff(words.offsets) + _SHORT_TEXT_WORDS)
    )
    return (
        rows,
        packed_coords & (1 << FEATURE_BITS) - 1,
        np.minimum(counts * length_norm[rows], 1),
    )


def _train_weights(
    settings: FtrlSettings, lessons: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    learner = FtrlLearner(_BIAS + 1, settings)
    doc_freqs = np.zeros((2, _BIAS), np.int32)
    scales = None
    for batch in split_batches(lessons):
        rows, features, values = _build_feature_matrix(
            batch["text"], None if scales is None else scales > 0
        )
        row_spans = pairwise(rows.searchsorted(np.arange(len(batch) + 1)))
        for (start, end), label, epoch in zip(
            row_spans, batch["label"].to_pylist(), batch["epoch"].to_pylist()
        ):
            if epoch == 0:
                doc_freqs[label, features[start:end]] += 1
                continue
            scales = _feature_label_skew(doc_freqs) if scales is None else scales
            active_features = np.append(features[start:end], _BIAS)
            learner.learn(
                active_features,
                np.append(values[start:end], 1) * scales.take(active_features),
                label,
            )
    weights = learner.weights() * scales
    yield [np.flatnonzero(weights), weights[weights != 0]]


def _feature_label_skew(doc_freqs: np.ndarray) -> np.ndarray:
    """Return each feature's absolute deviation from the base toxic rate, normalized by the maximum possible."""
    toxic_counts = doc_freqs[1].astype(np.float32)
    total_counts = doc_freqs.sum(axis=0, dtype=np.float32)
    base_rate = float(doc_freqs[1].sum() / max(doc_freqs.sum(), 1))
    skew = (
        np.abs(toxic_counts - base_rate * total_counts)
        / (total_counts + _PRIOR_TEXTS)
        / max(base_rate, 1 - base_rate)
    )
    return np.append(skew * (total_counts > 1), np.float32(_BIAS_VALUE))


def _score_texts(shared: Broadcast, texts: pa.Array) -> Columns:
    model: ToxicityModel = shared.value
    rows, features, values = _build_feature_matrix(texts, model.is_used)
    margins = np.bincount(
        rows, model.weights[model.features.searchsorted(features)] * values, len(texts)
    )
    return [sigmoid(margins + model.bias)]
