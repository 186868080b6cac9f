"""Document quality filtering by content share, using a conditional random field (CRF) to label lines.

Lines are classified in context: a short line within prose is content, while the same line within a menu is
boilerplate. The model has about a hundred weights, so labelling a corpus takes one scan and no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    split,
    struct,
    when,
)

from studyhall.lineage import materialize
from studyhall.llm.arrays import find_item_indices, ranges
from studyhall.llm.crf import Crf, Examples, fit_crf
from studyhall.llm.line_features import FEATURE_COUNT, GROUPS, Lines
from studyhall.llm.runtime import (
    Columns,
    sample_by_hash,
    map_arrow_partitions,
    per_text,
    split_batches,
    text_key,
    expand_struct,
)
from studyhall.llm.texts import Texts, text_bytes, text_or_empty

# Keep chunks short: training on long runs of one label would make the model favour neighbours over line features.
LINES_PER_CHUNK = 4
# A text fails if it has too few words or too high a percentage of repeated words, regardless of its line labels.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_labels array<boolean>"
)


def fit_line_labeller(
    examples: DataFrame, max_chunks: int = 20_000, l2: float = 1.0
) -> Crf:
    """Fit a CRF on rows with ``text``, ``line_labels`` (one per line, true for content) and ``kind``.

    Texts are split into chunks of ``LINES_PER_CHUNK`` lines, and at most ``max_chunks`` are sampled by hash. Only
    their features and labels (13 bytes per line) are collected to the driver, and each kind gets equal total weight.
    Blank lines and lines with a null or missing label are skipped. A model fitted on no examples labels every line as
    content.
    """
    rows = examples.select(
        coalesce(col("kind").cast("string"), lit("")).alias("kind"),
        text_key().alias("key"),
        text_bytes().alias("text"),
        coalesce("line_labels", array()).alias("line_labels"),
    )
    chunks = materialize(
        map_arrow_partitions(
            rows, _stretches, "kind string, key long, first_line long, lines binary"
        )
    )
    sample = (
        sample_by_hash(chunks, chunks.columns, max_chunks)
        .select("kind", "lines")
        .toArrow()
    )

    packed = Texts.of(sample["lines"].combine_chunks())
    lines = packed.data.reshape(-1, GROUPS + 1)
    _, kind_ids, kind_counts = np.unique(
        sample["kind"].to_numpy(), return_inverse=True, return_counts=True
    )
    sample_weights = len(kind_ids) / (len(kind_counts) * kind_counts[kind_ids])
    return fit_crf(
        Examples(
            lines[:, :-1], lines[:, -1], packed.offsets // (GROUPS + 1), sample_weights
        ),
        FEATURE_COUNT,
        l2,
    )


def assess_quality(
    docs: DataFrame, model: Crf, min_content_share: float = 0.5
) -> DataFrame:
    """Add a ``kept`` flag marking texts suitable for training, along with quality metrics.

    Words are split on ASCII whitespace and lines on line feeds. ``line_labels`` is true for content, false for
    boilerplate and null for blank lines; ties resolve to content. ``content_share`` is the fraction of ``word_chars``
    (code points in words) in content lines. Also adds ``n_words``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once in the text). A text is kept if
    it meets ``min_content_share`` and is not flagged ``base_failed`` for being too short or too repetitive.

    Each text is labelled as one sequence, regardless of length. Null or empty texts have a content share of 0 and are
    not kept. Ids are ignored, so duplicate rows get identical results. Empty input gives empty output. An input column
    that collides with an output column is renamed to ``input_<name>``.
    """
    return expand_struct(
        docs,
        per_text(
            partial(_judge, model, min_content_share), _QUALITY_SCHEMA, text_bytes()
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: Crf, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the same columns and with boilerplate lines removed."""
    assessed = assess_quality(
        docs.select(struct("*").alias("row"), "text"), model, min_content_share
    )
    lines = F.filter(
        split(text_or_empty(), "\n"),
        lambda _, i: ~col("line_labels")[i].eqNullSafe(False),
    )
    cleaned = col("row").withField("text", array_join(lines, "\n"))
    # Filtering on ``kept`` would run the labeller twice for every text.
    return assessed.select(inline(when(col("kept"), array(cleaned))))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches):
        lines = Lines(Texts.of(batch["text"]))
        label_lists = batch["line_labels"]
        counts = np.minimum(
            label_lists.value_lengths().to_numpy(), np.diff(lines.offsets_with_blanks)
        )
        flat_labels = (
            label_lists.values.take(ranges(label_lists.offsets.to_numpy()[:-1], counts))
            .cast(pa.int8())
            .fill_null(-1)
        )
        labels = np.full(len(lines.has_word), -1)
        labels[ranges(lines.offsets_with_blanks[:-1], counts)] = flat_labels.to_numpy()

        labels = labels[lines.has_word]
        labelled = np.flatnonzero(labels >= 0)
        rows = find_item_indices(lines.offsets, labelled)
        line_numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
        starts = np.flatnonzero(line_numbers % LINES_PER_CHUNK == 0)
        line_bytes = np.column_stack([lines.features(), labels.astype(np.uint8)])[
            labelled
        ].ravel()
        packed = Texts(
            line_bytes, np.append(starts, len(rows)) * (GROUPS + 1)
        ).to_arrow()
        yield [
            batch["kind"].take(rows[starts]),
            batch["key"].take(rows[starts]),
            line_numbers[starts],
            packed,
        ]


def _judge(model: Crf, min_content_share: float, texts: pa.Array) -> Columns:
    lines = Lines(Texts.of(texts))
    is_content = model.decode(lines.features(), lines.offsets)
    line_stats = (
        lines.words,
        lines.characters,
        lines.symbols,
        lines.is_copy,
        lines.repeated_words,
    )
    words, characters, symbols, dup_lines, repeated_words = map(
        lines.per_text, line_stats
    )
    failed = (words < MIN_WORDS) | (100 * repeated_words > MAX_REPEAT_PERCENT * words)
    share = lines.per_text(lines.characters * is_content) / characters.clip(1)

    labels = np.zeros(len(lines.has_word), bool)
    labels[lines.has_word] = is_content
    label_lists = pa.ListArray.from_arrays(
        lines.offsets_with_blanks, pa.array(labels, mask=~lines.has_word)
    )
    return [
        words,
        characters,
        symbols,
        dup_lines,
        repeated_words,
        failed,
        ~failed & (share >= min_content_share),
        share,
        label_lists,
    ]
