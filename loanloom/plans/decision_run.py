"""Pipelines without model training, using precomputed scores or the fixed scorecard."""

from pyspark.sql import DataFrame

from loanloom.decisions import pricing
from loanloom.decisions.pricing import Policy
from loanloom.decisions.reports import PRICED_COLUMNS, BusinessReport
from loanloom.decisions.thresholds import ThresholdGrid
from loanloom.ingest.cleaning import EXPORT_KEYS, clean_exports
from loanloom.models.scorecard import CONSUMER_BOOK_INTERCEPT, INPUTS, Scorecard
from loanloom.schema import LABEL, MODEL_KEY, RAW_VALUE_COLUMNS
from loanloom.sinks.outputs import OutputFolder

_SCORED_COLUMNS = (*RAW_VALUE_COLUMNS, "term_num", *PRICED_COLUMNS)


def decide(
    scores_df: DataFrame,
    loans_df: DataFrame,
    output: OutputFolder,
    policy: Policy = Policy(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Price each model's scored loans, sweep the approval thresholds, and write the results.

    Returns the summary metrics for each model and tier.
    """
    priced_df = pricing.price(pricing.join_loans(scores_df, loans_df), policy)
    output.begin_run(priced_df.sparkSession)
    saved_df = output.table(
        "scored_loans", priced_df.select("loan_id", *MODEL_KEY, *_SCORED_COLUMNS)
    )
    report = BusinessReport.of(saved_df, grid)
    report.save(output)
    output.finish_run(report.metrics())
    return report.headlines()


def score_exports(
    exports_df: DataFrame,
    output: OutputFolder,
    intercept: float = CONSUMER_BOOK_INTERCEPT,
    policy: Policy = Policy(),
) -> DataFrame:
    """Clean raw exports, price them with the scorecard, and write and return the tier economics."""
    loans_df = clean_exports(
        exports_df, output.child("inputs"), names=("loan_amnt", "term", *INPUTS)
    )
    scored_df = (
        Scorecard.fit(loans_df, intercept)
        .score(loans_df)
        .withColumnRenamed(LABEL, "actual_default")
    )
    priced_df = pricing.price(scored_df, policy).select(*EXPORT_KEYS, *_SCORED_COLUMNS)
    saved_df = output.table("scored_loans", priced_df)
    return output.table("tier_economics", pricing.tier_economics(saved_df, by=()))
