"""End-to-end cross-validation pipeline that prices every loan from its out-of-fold score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.decisions.pricing import price
from loanloom.decisions.reports import BusinessReport, write_extract
from loanloom.evaluation.ranking import compute_ranking_metrics
from loanloom.functions.columns import alias_columns
from loanloom.models.training import FOREST, LOGISTIC
from loanloom.models.validation import FOLDS, out_of_fold_scores
from loanloom.plans.risk_run import RunSettings
from loanloom.schema import LABEL, LOAN_KEY, MODEL_KEY
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import run_concurrently

_METRICS = ("auc", "avg_precision")
_SCORED_COLUMNS = (
    "fold",
    "actual_default",
    "lr_prob",
    "default_prob",
    "risk_tier",
    "el",
    "revenue_est",
)


def run_cross_validation(
    loans: DataFrame,
    output: OutputFolder,
    settings: RunSettings,
    keys: Sequence[str] = LOAN_KEY,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Write and return `scored_loans`, priced with the random forest, and write its reports.

    `fold_metrics` holds each model's per-fold metrics, and `fold_summary` their mean and sample
    standard deviation. Fails if either class has fewer loans than there are folds.
    """
    spark = loans.sparkSession
    scored_df = out_of_fold_scores(
        loans, keys, num_folds, settings.forest, settings.seed
    )
    column_renames = {
        LABEL: "actual_default",
        LOGISTIC: "lr_prob",
        FOREST: "default_prob",
    }
    priced_df = price(scored_df.withColumnsRenamed(column_renames), settings.policy)
    output.begin_run(spark)
    stored_df = output.table("scored_loans", priced_df.select(*keys, *_SCORED_COLUMNS))
    report = BusinessReport.of(
        priced_df.withColumn("model_name", F.lit(FOREST)), settings.grid
    )
    jobs = {
        "summary": lambda: _save_fold_metrics(scored_df, output),
        "extract": lambda: write_extract(stored_df, output, keys),
        "report": lambda: report.save(output),
    }
    summary_df = run_concurrently(spark, jobs)["summary"]

    run_params = {
        "data_source": settings.data_source,
        "seed": settings.seed,
        "folds": num_folds,
    }
    run_columns = {name: F.lit(value) for name, value in run_params.items()}
    for model, *metrics in sorted(summary_df.collect()):
        run_columns[model] = F.struct(
            alias_columns(dict(zip(summary_df.columns[1:], map(F.lit, metrics))))
        )
    output.finish_run(
        report.metrics().drop(*MODEL_KEY).select(*alias_columns(run_columns), "*")
    )
    return stored_df


def _save_fold_metrics(scored_df: DataFrame, output: OutputFolder) -> DataFrame:
    scores_df = scored_df.withColumnRenamed(LABEL, "actual_default").unpivot(
        ["fold", "actual_default"], [LOGISTIC, FOREST], *MODEL_KEY, "default_prob"
    )
    metrics_df = compute_ranking_metrics(scores_df, [*MODEL_KEY, "fold"]).select(
        *MODEL_KEY, "fold", *_METRICS
    )
    agg_exprs = {f"{name}_mean": F.avg(name) for name in _METRICS}
    agg_exprs |= {f"{name}_deviation": F.stddev(name) for name in _METRICS}
    summary_df = (
        output.table("fold_metrics", metrics_df)
        .groupBy(*MODEL_KEY)
        .agg(*alias_columns(agg_exprs))
    )
    return output.table("fold_summary", summary_df)
