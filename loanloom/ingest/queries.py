"""Ingest jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.ingest import audits
from loanloom.ingest.cleaning import clean_exports
from loanloom.ingest.current_loans import CurrentLoans
from loanloom.ingest.export_files import audit_files, load_files
from loanloom.ingest.history import StatusHistory
from loanloom.ingest.servicing import LoanStatuses, compute_roll_rates
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import get_export_files, read_table


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw exports and write them as a table of typed loans with a 0/1 outcome."""
    exports = read_table(spark, data_dir, "loan_exports")
    return clean_exports(exports, OutputFolder.scratch(spark, "clean"))


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV export files with differing layouts into one typed table of finished loans."""
    files = get_export_files(spark, data_dir)
    return load_files(files, OutputFolder.scratch(spark, "load"))


def capped_export_load(
    spark: SparkSession, data_dir: str, row_cap: int = 100
) -> DataFrame:
    """Run a trial load of the finished loans among the first `row_cap` records of each file."""
    files = get_export_files(spark, data_dir)
    return load_files(files, OutputFolder.scratch(spark, "trial-load"), row_cap)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's validation result, missing columns and loadable record count."""
    return audit_files(get_export_files(spark, data_dir))


def export_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped export records by portfolio and export date."""
    return audits.build_load_report(read_table(spark, data_dir, "loan_exports"))


def export_status_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each status value with its outcome, so misspelled ones are not dropped unnoticed."""
    return audits.count_statuses(read_table(spark, data_dir, "loan_exports"))


def export_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quarantine table of the numeric cells that cleaning would silently set to null."""
    invalid_cells = audits.find_invalid_numbers(
        read_table(spark, data_dir, "loan_exports")
    )
    return OutputFolder.scratch(spark, "audit").table("quarantine", invalid_cells)


def fico_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the fallback credit score estimates against true scores, by grade."""
    return audits.compute_fico_estimate_errors(
        read_table(spark, data_dir, "loan_exports")
    )


def merge_latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exports incrementally into a table with the latest cleaned row for each loan."""
    current_loans = CurrentLoans(spark, OutputFolder.scratch(spark, "merge"))
    return current_loans.merge(read_table(spark, data_dir, "loan_exports"))


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the servicing feed and return the outcome of every exported loan."""
    return LoanStatuses(spark, OutputFolder.scratch(spark, "servicing")).refresh(
        read_table(spark, data_dir, "loan_exports"),
        read_table(spark, data_dir, "status_updates"),
    )


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each exported loan's status periods from exports and servicing updates."""
    return StatusHistory(spark, OutputFolder.scratch(spark, "history")).merge(
        read_table(spark, data_dir, "loan_exports"),
        read_table(spark, data_dir, "status_updates"),
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between repayment stages, including delinquent loans that cure."""
    return compute_roll_rates(
        read_table(spark, data_dir, "loan_exports"),
        read_table(spark, data_dir, "status_updates"),
    )
