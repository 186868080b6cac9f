"""Jobs that run each corpus operator with its standard settings on a directory of Parquet tables.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, html). The jobs report counts and
digests; call the operators directly for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from studyhall.llm import recipe
from studyhall.llm.decontamination import find_contamination
from studyhall.llm.language import fit_language_model, identify_languages
from studyhall.llm.lexical_search import rank_documents
from studyhall.llm.mixing import plan_mix
from studyhall.llm.quality import assess_quality
from studyhall.llm.recipe import read_table
from studyhall.llm.secret_scan import PATTERN_KINDS, scan_secrets
from studyhall.llm.simhash import near_duplicate_groups
from studyhall.llm.substring_dedup import remove_repeated_words
from studyhall.llm.suffix_dedup import remove_repeated_bytes
from studyhall.llm.top_k import top_k_search
from studyhall.llm.toxicity import score_toxicity
from studyhall.llm.vector_blocks import quantize

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), recipe.source_weight())
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Simple-8b token files and read back each document's location, length and checksum."""
    return recipe.export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 100 == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, using a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = recipe.is_language_holdout()
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_holdout))
    )
    num_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", num_languages
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using a model trained on 80% of the labels."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        recipe.train_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the remaining words."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(regexp_replace("kept", _IRREGULAR_WHITESPACE, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes; return counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    summary_columns = (
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-only findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least 80% of a benchmark item's five-word shingles, and report the best match."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, each with five hard negatives, for every embedding whose id is divisible by 100."""
    return recipe.build_training_triples(read_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it has enough content to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs, recipe.train_line_labeller(spark, data_dir)).drop(
        "text", "line_labels"
    )
