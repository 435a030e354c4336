"""Feature engineering and sampling jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.features.categories import ENCODED_FEATURES, UNSEEN_CODE, build_code_table
from loanloom.features.model_inputs import ModelInputs
from loanloom.features.preprocessing import (
    Preprocessor,
    compute_imputation_stats,
    write_features,
)
from loanloom.features.scaling import Scaler
from loanloom.operators import sampling
from loanloom.schema import LABEL, LOAN_KEY
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import deduplicate_applications, read_table
from loanloom.workspace import stage_to_parquet


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with the 16 imputed features and the label of every loan."""
    loans = read_table(spark, data_dir, "loans")
    return write_features(loans, OutputFolder.scratch(spark, "features"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category codes for home ownership and purpose."""
    codes = build_code_table(read_table(spark, data_dir, "loans"))
    return OutputFolder.scratch(spark, "codes").table("category_codes", codes)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputation statistics per feature, including the count of values still missing."""
    loans = read_table(spark, data_dir, "loans")
    return compute_imputation_stats(loans, Preprocessor.fit(loans))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all loans to zero mean and unit variance."""
    loans = read_table(spark, data_dir, "loans")
    features = Preprocessor.fit(loans).transform(loans)
    return Scaler.fit(features).transform(features)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the loans, save and reload it, and apply it to new applications."""
    folder = OutputFolder.scratch(spark, "preprocessor")
    Preprocessor.fit(read_table(spark, data_dir, "loans")).save(folder)
    applications = deduplicate_applications(read_table(spark, data_dir, "applications"))
    features = Preprocessor.load(spark, folder).transform(
        applications, ["application_id"], keep=()
    )
    unseen_count = sum(
        (F.col(name) == UNSEEN_CODE).cast("int") for name in ENCODED_FEATURES.values()
    )
    return features.withColumn("unseen_count", unseen_count)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the loans, with the same default rate in both splits."""
    loans = read_table(spark, data_dir, "loans").select(*LOAN_KEY, LABEL)
    return sampling.stratified_split(loans, LOAN_KEY)


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the loans, with assignments that stay stable as loans are added."""
    loans = read_table(spark, data_dir, "loans").select(*LOAN_KEY, LABEL)
    return sampling.stable_split(loans, LOAN_KEY)


def bootstrap_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each loan is in a set with equally many paid and defaulted loans.

    The set itself is written too, with one full loan row per copy.
    """
    resampled = sampling.bootstrap_copies(
        read_table(spark, data_dir, "loans"), LOAN_KEY
    )
    # Paid loans pass through without resampling, so only defaulted loans are worth staging.
    loans = stage_to_parquet(resampled.filter(F.col(LABEL) == 1)).union(
        resampled.filter(F.col(LABEL) == 0)
    )
    balanced = sampling.explode_copies(loans, LOAN_KEY)
    OutputFolder.scratch(spark, "bootstrap").table("balanced_loans", balanced)
    return loans.select(*LOAN_KEY, LABEL, "copies")


def split_and_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input datasets and return each loan's split, copy count and scaled features."""
    inputs = ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    inputs.save(OutputFolder.scratch(spark, "model-inputs"))
    scaled = inputs.scaler.scaled_array().alias("scaled")
    return inputs.loans.select(*LOAN_KEY, LABEL, "split", "copies", scaled)
