"""Pipeline for the live loan book: train on closed loans and price the open ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.decisions import pricing
from loanloom.decisions.pricing import Policy
from loanloom.decisions.reports import write_extract
from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.columns import alias_columns
from loanloom.ingest.cleaning import parse_records
from loanloom.ingest.current_loans import get_latest_records
from loanloom.ingest.servicing import OPEN_STATUSES, compute_current_states, outcomes
from loanloom.models.logistic import FINE_TOLERANCE, LogisticModel
from loanloom.schema import LABEL, LOAN_FIELDS, LOAN_KEY, DataError
from loanloom.sinks.outputs import OutputFolder
from loanloom.tuning import CODEGEN_SETTINGS, default_settings
from loanloom.workspace import observe_metrics, stage_to_parquet, run_concurrently

log = logging.getLogger(__name__)

_LOAN_DETAIL_COLUMNS = ("portfolio_id", "status_text", "loan_amnt")
_PRICING_COLUMNS = ("default_prob", "risk_tier", "el", "revenue_est")


def run_on_open_book(
    exports_df: DataFrame,
    updates_df: DataFrame,
    output: OutputFolder,
    policy: Policy = Policy(),
) -> DataFrame:
    """Price the open loans with the logistic model, and write and return them as `scored_loans`.

    The model is trained on closed loans only, saved under `model`, and reloaded for scoring. Loans
    that are neither closed nor open are excluded. Also writes `portfolio_tiers`,
    `scored_loans.csv` and `model_metrics.json`.
    """
    spark = exports_df.sparkSession
    is_open = F.col("status_text").isin(*OPEN_STATUSES)
    book_df, observation = observe_metrics(
        _build_current_book(exports_df, updates_df),
        finished_loans=F.count(LABEL),
        open_loans=F.count_if(is_open),
        set_aside_loans=F.count("*") - F.count(LABEL) - F.count_if(is_open),
        default_rate=F.avg(LABEL),
    )
    with default_settings(spark, CODEGEN_SETTINGS):
        book_df = stage_to_parquet(book_df)
    log.info(
        "%d loans are finished, %d are open and %d are set aside",
        *list(observation.get.values())[:3]
    )
    if observation.get["default_rate"] in (None, 0, 1):
        raise DataError("the finished loans must include paid and defaulted ones")

    closed_df = book_df.filter(F.isnotnull(LABEL))
    model_folder = output.child("model")
    preprocessor = Preprocessor.fit(closed_df)
    model = LogisticModel.fit(
        preprocessor.transform(closed_df), tolerance=FINE_TOLERANCE
    )
    output.begin_run(spark)
    preprocessor.save(model_folder)
    model.save(spark, model_folder)

    saved_df = output.table(
        "scored_loans", _score_and_price(book_df.filter(is_open), model_folder, policy)
    )
    portfolio_tiers_df = pricing.tier_economics(
        saved_df.withColumn("actual_default", F.lit(0)), _LOAN_DETAIL_COLUMNS[:1]
    )
    jobs = {
        "tiers": lambda: output.table(
            "portfolio_tiers", portfolio_tiers_df.drop("actual_default_rate")
        ),
        "extract": lambda: write_extract(saved_df, output, LOAN_KEY),
    }
    book_metrics = {name: F.lit(value) for name, value in observation.get.items()}
    financial_totals = {
        name: F.sum(name) for name in ("total_el", "est_revenue", "net_profit")
    }
    metrics = (
        book_metrics | {"recovery_rate": F.lit(policy.recovery_rate)} | financial_totals
    )
    output.finish_run(
        run_concurrently(spark, jobs)["tiers"].agg(*alias_columns(metrics))
    )
    return saved_df


def _build_current_book(exports_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each exported loan's latest cleaned record, with its status after servicing updates."""
    statuses_df = outcomes(compute_current_states(exports_df, updates_df)).select(
        "loan_id", "status_text", LABEL
    )
    latest_df = get_latest_records(exports_df, ["portfolio_id", *LOAN_FIELDS, LABEL])
    return (
        parse_records(latest_df, ["loan_id", "portfolio_id"])
        .drop(LABEL)
        .join(statuses_df, "loan_id")
    )


def _score_and_price(
    loans_df: DataFrame, model_folder: OutputFolder, policy: Policy
) -> DataFrame:
    spark = loans_df.sparkSession
    with_details_df = loans_df.withColumn(
        "own", F.struct(*_LOAN_DETAIL_COLUMNS, "int_rate", "term")
    )
    features_df = Preprocessor.load(spark, model_folder).transform(
        with_details_df, keep=["own"]
    )
    scored_df = LogisticModel.load(spark, model_folder).score(features_df)
    priced_df = pricing.price(
        scored_df.select(*LOAN_KEY, "own.*", "default_prob"), policy
    )
    return priced_df.select(*LOAN_KEY, *_LOAN_DETAIL_COLUMNS, *_PRICING_COLUMNS)
