"""Build a training mix from raw documents: filter, deduplicate, decontaminate and order them.

Usage: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. The data directory must contain the
tables `documents`, `labels` and `benchmark`.

Every stage evaluates each row of its input, including rows with null or duplicate ids, and treats
null text as empty. Filter stages leave all columns unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.curriculum import Curriculum
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.exact_dedup import drop_exact_duplicates
from loanloom.llm.near_dedup import drop_near_duplicates
from loanloom.llm.queries import toxicity_model
from loanloom.llm.staging import StagingArea
from loanloom.llm.toxicity import drop_toxic
from loanloom.sources.tables import read_table
from loanloom.workspace import temporary_workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources into one row per document and `epoch` it appears in, sorted by `position`."""
    return Curriculum.plan(docs).documents()


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging:
        for _, stage in STAGES:
            previous_docs, docs = docs, staging.write(stage(spark, docs, sf_dir))
            staging.release(previous_docs)
        return staging.kept(docs)


def main() -> None:
    """Build the training mix from a data directory and write it to a new output directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with temporary_workspace(spark):
        run(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
