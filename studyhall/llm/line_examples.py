"""Line-level training examples derived from existing corpus signals: document ratings and page markup.

Each example has a ``text``, its ``line_labels`` (true for content) and the ``kind`` of source it came from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from studyhall.lineage import materialize
from studyhall.llm.runtime import sample_by_hash
from studyhall.operators.joins import with_columns_evaluated_once, union_by_name

# Patterns for non-rendered HTML, main content elements, and tags that start a new line.
_HIDDEN_HTML = r"(?is)<!--.*?(?:-->|\z)|<(head|script|style)\b.*?(?:</\1\s*>|\z)"
_MAIN_ELEMENT = r"(?is)\A(.*?)<(article|main)\b[^<>]*+>(.*?)(?:</\2\s*>|\z)(.*)"
_LINE_BREAK_TAGS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|nav|header|footer|aside|section|article|main)\b[^<>]*+>"
# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "nbsp": " ",
    "quot": '"',
    "lt": "<",
    "gt": ">",
    "copy": "©",
    "middot": "·",
    "amp": "&",
}


def examples_from_ratings(
    docs: DataFrame, labels: DataFrame, per_rating: int = 2000
) -> DataFrame:
    """Label all lines of a document as content if its ``quality`` is 1, or as boilerplate if it is 0.

    Samples at most ``per_rating`` ids per rating by hash. An id with conflicting ratings gets the lower one.
    """
    ratings = labels.filter(col("quality").cast("int").isin(0, 1))
    ratings = materialize(
        ratings.groupBy("doc_id").agg(
            bool_and(col("quality").cast("int") == 1).alias("is_good")
        )
    )
    sample = union_by_name(
        sample_by_hash(ratings.filter(condition), ["doc_id"], per_rating)
        for condition in ("is_good", "NOT is_good")
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    kind = when(col("is_good"), "good document").otherwise("poor document")
    return texts.select(
        "text",
        _label_all_lines(col("text"), col("is_good")).alias("line_labels"),
        kind.alias("kind"),
    )


def examples_from_pages(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Label visible lines in a page's first ``article`` or ``main`` element as content, and the rest as boilerplate.

    Samples at most ``max_pages`` rows by ``page_id`` hash. Pages without either element are skipped.
    """
    sampled_ids = materialize(
        sample_by_hash(pages.select("page_id"), ["page_id"], max_pages)
    )
    sampled_pages = pages.join(broadcast(sampled_ids), "page_id", "left_semi").select(
        "html"
    )
    cleaned_pages = with_columns_evaluated_once(
        sampled_pages, shown=regexp_replace("html", _HIDDEN_HTML, "")
    )
    before, inside, after = (
        _extract_visible_text(regexp_extract("shown", _MAIN_ELEMENT, group))
        for group in (1, 3, 4)
    )
    sections = with_columns_evaluated_once(
        cleaned_pages, before=before, inside=inside, after=after
    ).filter("inside != ''")
    section_cols = ("before", "inside", "after")
    labels = concat(
        *(_label_all_lines(col(name), lit(name == "inside")) for name in section_cols)
    ).alias("line_labels")
    return sections.select(
        concat_ws("\n", *section_cols).alias("text"), labels, lit("page").alias("kind")
    )


def _label_all_lines(text: Column, label: Column) -> Column:
    return array_repeat(label, regexp_count(text, lit("\n")) + 1)


def _extract_visible_text(html: Column) -> Column:
    text = regexp_replace(regexp_replace(html, _LINE_BREAK_TAGS, "\n"), "<[^<>]*+>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(f"&{entity};"), lit(character))
    return text
