"""Streaming jobs for loan application decisions and monitoring."""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanloom.decisions.pricing import Policy, price
from loanloom.functions.numeric import total, replace_nans
from loanloom.models.scorecard import (
    APPROVAL_THRESHOLD,
    CONSUMER_BOOK_INTERCEPT,
    Scorecard,
)
from loanloom.schema import LOAN_FIELDS
from loanloom.sinks import folders
from loanloom.sinks.outputs import OutputFolder
from loanloom.streaming.feeds import deduplicate_stream
from loanloom.streaming.jobs import ReportJob, StreamJob

WINDOW_DAYS = 7


def load_or_fit_scorecard(
    loans: DataFrame, output: OutputFolder, intercept: float = CONSUMER_BOOK_INTERCEPT
) -> Scorecard:
    """Load the scorecard from `output`, fitting it to `loans` and saving it on the first run.

    Restarts reuse the saved scorecard, so later changes to `loans` cannot affect decisions.
    """
    spark = loans.sparkSession
    path = output.location("scorecard.json")
    if not folders.exists(spark, path):
        folders.create_text(
            spark, path, json.dumps(asdict(Scorecard.fit(loans, intercept)))
        )
    return Scorecard(**json.loads(folders.read_text(spark, path)))


class ApplicationDecisions(StreamJob):
    """Scores, prices and approves or declines applications, deduplicated by `application_id`."""

    def __init__(
        self,
        spark: SparkSession,
        output: OutputFolder,
        scorecard: Scorecard,
        threshold: float = APPROVAL_THRESHOLD,
        policy: Policy = Policy(),
    ):
        super().__init__(spark, output)
        self._scorecard = scorecard
        self._threshold = threshold
        self._policy = policy

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        decisions = price(self._scorecard.score(stream_df), self._policy).select(
            "application_id",
            "submitted_at",
            "default_prob",
            "risk_tier",
            (F.col("default_prob") < self._threshold).alias("approved"),
            "el",
            "revenue_est",
        )
        return self._append(
            deduplicate_stream(decisions, "application_id"), "decisions"
        )

    def result(self) -> DataFrame:
        return self._stored("decisions")


class TierExposure(ReportJob):
    """Aggregates requested amounts and expected loss by tier over seven-day sliding windows.

    A window starts every midnight. The aggregation state has one row per day and tier. Days are
    exploded into windows only in the report, which avoids processing each application seven times.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: OutputFolder,
        scorecard: Scorecard,
        policy: Policy = Policy(),
    ):
        super().__init__(spark, output)
        self._scorecard = scorecard
        self._policy = policy

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        sum_cols = ("default_prob", "loan_amnt", "el")
        priced = price(
            self._scorecard.score(stream_df.filter("submitted_at IS NOT NULL")),
            self._policy,
        )
        applications = priced.select(
            "application_id", _submit_day(), "risk_tier", *sum_cols
        )
        return (
            deduplicate_stream(applications, "application_id")
            .groupBy("submit_day", "risk_tier")
            .agg(
                F.count("*").alias("applications"),
                *(total(name).alias(name) for name in sum_cols)
            )
        )

    def _report(self, totals: DataFrame) -> DataFrame:
        window_starts = F.sequence(
            F.date_sub("submit_day", WINDOW_DAYS - 1), "submit_day"
        )
        windows = totals.withColumn("window_start", F.explode(window_starts))
        return windows.groupBy("window_start", "risk_tier").agg(
            F.sum("applications").alias("application_count"),
            (F.sum("default_prob") / F.sum("applications")).alias("avg_pd"),
            F.sum("loan_amnt").alias("total_amount"),
            F.sum("el").alias("total_el"),
        )


class MissingMonitor(ReportJob):
    """Reports missing-value counts and rates for each loan field by submission day."""

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        is_missing = [F.isnull(name).alias(name) for name in LOAN_FIELDS]
        missing_flags = replace_nans(stream_df).select(
            "application_id", _submit_day(), *is_missing
        )
        missing_counts = [F.count_if(name).alias(name) for name in LOAN_FIELDS]
        by_day = deduplicate_stream(missing_flags, "application_id").groupBy(
            "submit_day"
        )
        return by_day.agg(F.count("*").alias("application_count"), *missing_counts)

    def _report(self, totals: DataFrame) -> DataFrame:
        id_cols = ["submit_day", "application_count"]
        return (
            totals.unpivot(id_cols, list(LOAN_FIELDS), "column_name", "missing_count")
            .filter("missing_count > 0")
            .select("submit_day", "column_name", "application_count", "missing_count")
            .withColumn(
                "missing_share", F.col("missing_count") / F.col("application_count")
            )
        )


def _submit_day() -> Column:
    return F.to_date("submitted_at").alias("submit_day")
