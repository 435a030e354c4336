"""Run each streaming job to completion on a replay of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import read_table
from loanloom.streaming.applications import (
    ApplicationDecisions,
    MissingMonitor,
    TierExposure,
    load_or_fit_scorecard,
)
from loanloom.streaming.exports import ExportCleaning
from loanloom.streaming.feeds import replay_table
from loanloom.streaming.grades import GradeDefaultRates
from loanloom.streaming.scores import LiveSweep
from loanloom.streaming.statuses import LatestStatus


def stream_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of export records and return the finished loans."""
    job = ExportCleaning(spark, OutputFolder.scratch(spark, "export-cleaning"))
    return job.catch_up(replay_table(spark, data_dir, "loan_exports"))


def stream_application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per application, made as it arrives."""
    output = OutputFolder.scratch(spark, "decisions")
    scorecard = load_or_fit_scorecard(read_table(spark, data_dir, "loans"), output)
    job = ApplicationDecisions(spark, output, scorecard)
    return job.catch_up(replay_table(spark, data_dir, "applications"))


def stream_weekly_tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested amounts and expected loss by tier over sliding seven-day event-time windows."""
    output = OutputFolder.scratch(spark, "exposure")
    scorecard = load_or_fit_scorecard(read_table(spark, data_dir, "loans"), output)
    return TierExposure(spark, output, scorecard).catch_up(
        replay_table(spark, data_dir, "applications")
    )


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily missing-value rates per application field, to catch broken fields early."""
    job = MissingMonitor(spark, OutputFolder.scratch(spark, "missing-monitor"))
    return job.catch_up(replay_table(spark, data_dir, "applications"))


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's current status and label, handling late and duplicate updates."""
    job = LatestStatus(spark, OutputFolder.scratch(spark, "latest-status"))
    return job.catch_up(replay_table(spark, data_dir, "status_updates"))


def stream_default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate by grade after applying status updates to exported loans."""
    exports = read_table(spark, data_dir, "loan_exports")
    job = GradeDefaultRates(spark, OutputFolder.scratch(spark, "grade-rates"), exports)
    return job.catch_up(replay_table(spark, data_dir, "status_updates"))


def stream_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's threshold sweep and optimal threshold, updated as scores arrive."""
    loans = read_table(spark, data_dir, "loans")
    job = LiveSweep(spark, OutputFolder.scratch(spark, "sweep"), loans)
    return job.catch_up(replay_table(spark, data_dir, "loan_scores"))
