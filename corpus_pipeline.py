"""Corpus preparation pipeline: toxicity filtering, near-deduplication, decontamination, mixing and tokenization.

Usage: ``python corpus_pipeline.py DATA OUT``. ``DATA`` contains the ``documents``, ``labels`` and ``benchmark``
Parquet tables. Each stage's output is written to the shared checkpoint directory and read back by the next stage.

All stages treat null text as empty and a null source as its own source, allow null or duplicate ids, and return
empty output for empty input. Texts are never truncated and are kept or dropped whole. Toxicity filtering is a no-op
without labels, as is decontamination without a benchmark. Every stage except the last preserves its input columns,
regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studyhall.llm import recipe
from studyhall.llm.decontamination import drop_contaminated
from studyhall.llm.mixing import mix_sources
from studyhall.llm.runtime import save
from studyhall.llm.simhash import drop_near_duplicates
from studyhall.llm.toxicity import drop_toxic
from studyhall.session import build_session
from studyhall.sources.folders import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to three times, always with its original id."""
    return mix_sources(docs, recipe.source_weight())


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return a manifest of each row's location, length and checksum, including duplicates."""
    return recipe.export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token file manifest."""
    *transform_stages, (_, output_stage) = STAGES
    docs = recipe.read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for _, stage in transform_stages:
            docs = save(stage(spark, docs, sf_dir), scratch_dir)
        return output_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training and write it as token files."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the token files")
    args = parser.parse_args()
    manifest_df = run(build_session(), args.data_dir, args.output_dir)
    manifest_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
