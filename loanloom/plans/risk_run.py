"""End-to-end risk pipeline: train models, price the test loans and select an approval threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.decisions.pricing import Policy, price
from loanloom.decisions.reports import BusinessReport, publish_scored_loans
from loanloom.decisions.thresholds import ThresholdGrid
from loanloom.evaluation.predictions import score_histogram
from loanloom.features.model_inputs import (
    IS_TRAINING,
    ModelInputs,
    restore_unimputed_values,
)
from loanloom.functions.columns import alias_columns
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.functions.numeric import round_half_even
from loanloom.functions.risk import TIERS
from loanloom.ingest.export_files import RECORD_KEYS, load_files
from loanloom.models.forest import ForestSettings
from loanloom.models.training import FOREST, LOGISTIC, TrainedModels
from loanloom.plans.profile_run import get_profile_builders
from loanloom.profiling.book import feature_correlation
from loanloom.schema import LABEL, LOAN_KEY, MODEL_KEY, RAW_VALUE_COLUMNS
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.csv_files import CsvFiles
from loanloom.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a run. `data_source` identifies the input in the run metrics.

    `row_cap` and `strict` apply to CSV input. With `undo_balancing`, test loans are priced at the
    loan book's actual default rate instead of the balanced 50% rate used for training.
    """

    data_source: str
    seed: int = DEFAULT_SEED
    row_cap: int = 0
    strict: bool = False
    fit_on_training_only: bool = False
    undo_balancing: bool = False
    forest: ForestSettings = ForestSettings()
    policy: Policy = Policy()
    grid: ThresholdGrid = ThresholdGrid()


@dataclass(frozen=True)
class RiskRun:
    """Result of a run: its inputs, the saved priced test loans, and a single row of run metrics."""

    settings: RunSettings
    inputs: ModelInputs
    scored_loans: DataFrame
    metrics: DataFrame

    def loans(self) -> DataFrame:
        """Return all loans with their train/test split. Only test loans are scored and priced."""
        shared_cols = [
            *self.inputs.keys,
            "split",
            "actual_default",
            *RAW_VALUE_COLUMNS,
            "term_num",
            "lgd",
        ]
        train_df = (
            restore_unimputed_values(self.inputs.loans.filter(IS_TRAINING))
            .withColumnRenamed(LABEL, "actual_default")
            .withColumn("lgd", F.lit(1.0 - self.settings.policy.recovery_rate))
        )
        test_df = self.scored_loans.withColumn("split", F.lit("test"))
        return train_df.select(*shared_cols).unionByName(
            test_df.select(
                *shared_cols, "default_prob", "risk_tier", "el", "revenue_est"
            ),
            allowMissingColumns=True,
        )

    def tiers(self) -> DataFrame:
        """Return the run metrics with one row for each of the three tiers, including empty ones."""
        tier = F.col("risk_tier")
        return self.metrics.withColumn(
            "risk_tier", F.explode(F.lit(list(TIERS)))
        ).select(
            tier,
            F.zeroifnull(F.col("risk_tier_counts")[tier]).alias("tier_count"),
            F.col("tier_avg_pd")[tier].alias("tier_avg_pd"),
            F.zeroifnull(F.col("tier_total_el")[tier]).alias("tier_total_el"),
            "dataset_size",
            "default_rate",
            "test_size",
            F.col(LOGISTIC)["auc"].alias("lr_auc"),
            F.col(FOREST)["auc"].alias("rf_auc"),
            "optimal_threshold",
            "optimal_approval_rate",
            "estimated_net_profit",
        )


def run_on_book(
    loans_df: DataFrame,
    output: OutputFolder,
    settings: RunSettings,
    keys: Sequence[str] = LOAN_KEY,
) -> RiskRun:
    """Profile typed loans, train and evaluate both models, and price test loans with the forest.

    Overwrites the outputs of any previous run. `model_metrics.json` is the completion marker.
    """
    spark = loans_df.sparkSession
    inputs = ModelInputs.prepare(
        loans_df,
        keys,
        settings.seed,
        fit_on_training_only=settings.fit_on_training_only,
    )
    output.begin_run(spark)
    profile_builders = get_profile_builders(loans_df) | {
        "feature_correlation": lambda: feature_correlation(
            inputs.loans, inputs.preprocessor
        )
    }
    train_and_profile_jobs = {
        "models": lambda: TrainedModels.train(inputs, settings.forest, settings.seed),
        "profile": lambda: output.tables(spark, profile_builders),
    }
    models = run_concurrently(spark, train_and_profile_jobs)["models"]
    reporting_jobs = {
        "evaluation": lambda: _build_run_metrics(
            inputs, models.save_evaluation(output)
        ),
        "decisions": lambda: _price_and_report(models, output, settings),
    }
    metric_cols, (scored_loans_df, report) = run_concurrently(
        spark, reporting_jobs
    ).values()

    settings_cols = {
        "data_source": F.lit(settings.data_source),
        "nrows_used": F.lit(settings.row_cap or None).cast("long"),
        "seed": F.lit(settings.seed),
    }
    decision_metrics_df = (
        report.metrics().drop(*MODEL_KEY).withColumnRenamed("scored_count", "test_size")
    )
    metrics_df = materialize(
        decision_metrics_df.select(*alias_columns(settings_cols | metric_cols), "*")
    )
    output.finish_run(metrics_df)
    return RiskRun(settings, inputs, scored_loans_df, metrics_df)


def run_on_export_files(
    files: CsvFiles, output: OutputFolder, settings: RunSettings
) -> RiskRun:
    """Load CSV export files, applying the row cap per file, and pass them to `run_on_book`."""
    output.begin_run(files.records.sparkSession)
    loans_df = load_files(files, output, settings.row_cap, settings.strict)
    return run_on_book(loans_df, output, settings, RECORD_KEYS)


def _price_and_report(
    models: TrainedModels, output: OutputFolder, settings: RunSettings
) -> tuple[DataFrame, BusinessReport]:
    scored_df = restore_unimputed_values(models.scored_test).withColumnRenamed(
        FOREST, "default_prob"
    )
    if settings.undo_balancing:
        scored_df = models.inputs.unbalanced(scored_df)
    priced_df = price(scored_df, settings.policy).withColumn(
        "model_name", F.lit(FOREST)
    )
    report = BusinessReport.of(priced_df, settings.grid)
    jobs = {
        "loans": lambda: publish_scored_loans(priced_df, output, models.inputs.keys)[0],
        "report": lambda: report.save(output),
        "histogram": lambda: output.table(
            "score_histogram", score_histogram(priced_df, MODEL_KEY)
        ),
    }
    return run_concurrently(priced_df.sparkSession, jobs)["loans"], report


def _build_run_metrics(
    inputs: ModelInputs, evaluation_df: DataFrame
) -> dict[str, Column]:
    """Return the dataset size, default rate and each model's evaluation metrics as literal columns."""

    def round_metric(value: float) -> Column:
        return round_half_even(F.lit(value), 4)

    dataset_size = inputs.census.loans
    default_rate = inputs.census.default_rate
    metrics = {
        "dataset_size": F.lit(dataset_size).cast("long"),
        "default_rate": round_metric(default_rate),
    }
    for row in sorted(evaluation_df.collect()):
        model_metrics = {
            name: round_metric(row[name]) for name in ("auc", "avg_precision")
        }
        metrics[row.model_name] = F.struct(alias_columns(model_metrics))
    return metrics
