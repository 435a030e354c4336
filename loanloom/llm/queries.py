"""Predefined corpus jobs over a directory with `documents`, `pages`, `benchmark` and `labels` tables.

Each job applies one operator to a full table and returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import toxicity
from loanloom.llm.curriculum import Curriculum
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.exact_dedup import find_exact_duplicates
from loanloom.llm.extraction import extract_main_text
from loanloom.llm.language import detect_language, fit_language_prototypes
from loanloom.llm.license_scan import find_licenses
from loanloom.llm.near_dedup import find_near_duplicates
from loanloom.llm.suffix_dedup import remove_repeated_substrings
from loanloom.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, and hash the remainder."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in benchmark 13-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document the default curriculum uses, and when it is first used."""
    return Curriculum.plan(read_table(spark, data_dir, "documents")).usage()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster (threshold 0.8, five-word shingles)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the two thirds that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    prediction = detect_language(
        "text", fit_language_prototypes(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and count its offending sentences."""
    prediction = toxicity.score_toxicity("text", toxicity_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    return scored.select(
        "doc_id",
        _in_fold(0, folds=5).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _count("verdict.offending").alias("n_offending"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all licenses it matches."""
    docs = read_table(spark, data_dir, "documents")
    best_match = F.get("matches", 0)
    return docs.select("doc_id", find_licenses("text").alias("matches")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "family", "dice")),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SentenceModel:
    """Fit the sentence-level toxicity model on the four fifths of the labels that aren't held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs, labels.filter(~_in_fold(0, folds=5)))


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold`. False for null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
