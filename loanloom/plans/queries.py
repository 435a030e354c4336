"""Entry points that run each pipeline on a data directory and write to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.decision_run import decide, score_exports
from loanloom.plans.open_book_run import run_on_open_book
from loanloom.plans.profile_run import profile_exports
from loanloom.plans.risk_run import RunSettings, run_on_book, run_on_export_files
from loanloom.plans.validation_run import run_cross_validation
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import get_export_files, read_table


def csv_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on CSV exports and find the approval threshold; return one row per tier."""
    files = get_export_files(spark, data_dir)
    output = OutputFolder.scratch(spark, "csv-run")
    return run_on_export_files(files, output, RunSettings("export_records")).tiers()


def book_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the typed loan book, then score, tier and price every held-out loan."""
    loans_df = read_table(spark, data_dir, "loans")
    return run_on_book(
        loans_df, OutputFolder.scratch(spark, "book-run"), RunSettings("loans")
    ).loans()


def open_book_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, tier and price every open loan, using the exports and servicing updates."""
    exports_df, updates_df = (
        read_table(spark, data_dir, t) for t in ("loan_exports", "status_updates")
    )
    return run_on_open_book(
        exports_df, updates_df, OutputFolder.scratch(spark, "open-book-run")
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of both models and price every loan out of fold."""
    loans_df = read_table(spark, data_dir, "loans")
    return run_cross_validation(
        loans_df, OutputFolder.scratch(spark, "folds"), RunSettings("loans")
    )


def decision_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier metrics and the optimal threshold from each external model's scores."""
    scores_df, loans_df = (
        read_table(spark, data_dir, table) for table in ("loan_scores", "loans")
    )
    return decide(scores_df, loans_df, OutputFolder.scratch(spark, "decision-run"))


def scorecard_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw exports with the fixed scorecard and return the economics of each tier."""
    exports_df = read_table(spark, data_dir, "loan_exports")
    return score_exports(exports_df, OutputFolder.scratch(spark, "scorecard-run"))


def export_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw exports and return the data for the exploratory charts."""
    exports_df = read_table(spark, data_dir, "loan_exports")
    return profile_exports(exports_df, OutputFolder.scratch(spark, "profile-run"))
