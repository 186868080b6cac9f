"""Defaults shared by the corpus jobs and the pipeline: tables, holdout folds, source weights and tokenizer."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from studyhall.lineage import materialize, new_work_dir
from studyhall.llm.crf import Crf
from studyhall.llm.hard_negatives import mine_hard_negatives
from studyhall.llm.line_examples import examples_from_pages, examples_from_ratings
from studyhall.llm.quality import fit_line_labeller, assess_quality
from studyhall.llm.token_files import read_token_files, write_token_files
from studyhall.llm.toxicity import ToxicityModel, fit_toxicity
from studyhall.llm.vector_blocks import quantize
from studyhall.sources import folders

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_weight() -> Column:
    """Return weights that cycle through 1, 2, 3 in source name order."""
    return col("source_rank") % 3 + 1


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out from language model training. Null for a null id."""
    return _assign_fold(4) == 2


def is_toxicity_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from toxicity model training. Null for a null id."""
    return _assign_fold(5) == 0


def is_quality_holdout() -> Column:
    """Flag the 20% of documents whose ratings are held out from line labeller training. Null for a null id."""
    return _assign_fold(5) == 1


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_line_labeller(spark: SparkSession, data_dir: str) -> Crf:
    """Train on rated documents to detect low-quality text, and on ``pages``, if present, to detect boilerplate."""
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    rated_examples = materialize(
        examples_from_ratings(read_table(spark, data_dir, "documents"), labels)
    )
    model = fit_line_labeller(rated_examples)
    if not folders.exists(spark, f"{data_dir}/pages.parquet"):
        return model
    # Markup locates a page's main text but says nothing about its quality, so filter with the initial model.
    page_examples = assess_quality(
        examples_from_pages(read_table(spark, data_dir, "pages")), model
    ).filter("kept")
    return fit_line_labeller(
        rated_examples.union(page_examples.select("text", "input_line_labels", "kind"))
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Quantize embeddings in steps of 1/256, then mine positives and hard negatives for ids divisible by 100."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(vectors.filter(col("vec_id") % 100 == 0), vectors)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids.

    ``output_dir`` defaults to a new directory under the shared work directory. ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = output_dir or new_work_dir(spark, "tokens")
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
