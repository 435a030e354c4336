"""Train the logistic and forest models on the balanced set and evaluate them on held-out loans."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.evaluation.predictions import (
    classification_report,
    compute_confusion_counts,
)
from loanloom.evaluation.ranking import compute_ranking_metrics, roc_points
from loanloom.features.model_inputs import IS_TEST, IS_TRAINING, ModelInputs
from loanloom.functions.columns import constant_at_position, position, stack_columns
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.functions.risk import predicted_default
from loanloom.models.forest import ForestModel, ForestSettings
from loanloom.models.logistic import DEFAULT_C, LogisticModel
from loanloom.schema import LABEL, MODEL_KEY, DataError
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import stage_to_parquet, run_concurrently

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
TOP_FEATURES = 12


def fit_logistic(inputs: ModelInputs, c: float = DEFAULT_C) -> LogisticModel:
    """Fit the logistic model on the balanced training set."""
    train_rows = inputs.census.balanced_rows
    return LogisticModel.fit_scaled(
        inputs.weighted, inputs.scaler, train_rows, c, weight="copies"
    )


def fit_forest(
    inputs: ModelInputs,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> ForestModel:
    """Fit the random forest on the balanced training set."""
    return ForestModel.fit(
        inputs.balanced, inputs.keys, inputs.census.balanced_rows, settings, seed
    )


@dataclass(frozen=True)
class TrainedModels:
    """Both fitted models. `scored_test` holds the test loans with a probability column per model."""

    inputs: ModelInputs
    train_rows: int
    logistic: LogisticModel
    forest: ForestModel
    scored_test: DataFrame

    @classmethod
    def train(
        cls,
        inputs: ModelInputs,
        settings: ForestSettings = ForestSettings(),
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit both models and score the test loans. Raises if either split is missing a class."""
        train_rows = _validate_and_count_train_rows(inputs)
        fit_tasks = {
            LOGISTIC: partial(fit_logistic, inputs),
            FOREST: partial(fit_forest, inputs, settings, seed),
        }
        models = run_concurrently(inputs.loans.sparkSession, fit_tasks)
        scored_df = inputs.test.withColumnRenamed(LABEL, "actual_default")
        for name, model in models.items():
            scored_df = model.score(scored_df, into=name)
        return cls(
            inputs,
            train_rows,
            models[LOGISTIC],
            models[FOREST],
            stage_to_parquet(scored_df),
        )

    def predictions(self) -> DataFrame:
        """Return one row per test loan and model, with its probability and predicted class."""
        scores_df = self.scored_test.unpivot(
            [*self.inputs.keys, "actual_default"],
            [LOGISTIC, FOREST],
            "model_name",
            "default_prob",
        )
        return scores_df.withColumn(
            "predicted_default", predicted_default("default_prob")
        )

    def metrics(self) -> DataFrame:
        """Return per-model split sizes, AUC, average precision, and true and false positives."""
        predictions_df = self.predictions()
        return (
            compute_ranking_metrics(predictions_df, MODEL_KEY)
            .join(compute_confusion_counts(predictions_df, MODEL_KEY), list(MODEL_KEY))
            .select(
                *MODEL_KEY,
                F.lit(self.train_rows).cast("long").alias("train_rows"),
                F.col("scored_count").alias("test_size"),
                F.col("default_count").alias("test_defaults"),
                "auc",
                "avg_precision",
                "true_defaults",
                "false_defaults",
            )
        )

    def save_evaluation(self, output: OutputFolder) -> DataFrame:
        """Write the predictions and evaluation tables of both models; return the saved `metrics`."""
        spark = self.scored_test.sparkSession
        builders = {
            "model_metrics": self.metrics,
            "test_predictions": self.predictions,
            "classification_report": lambda: classification_report(
                self.predictions(), MODEL_KEY
            ),
            "roc_points": lambda: roc_points(self.predictions(), MODEL_KEY),
            "feature_importance": lambda: self.forest.importances(spark, TOP_FEATURES),
            "logistic_coefficients": lambda: self.logistic.figures(spark),
        }
        return output.tables(spark, builders)["model_metrics"]


def compare_hyperparameters(
    inputs: ModelInputs,
    c_values: Sequence[float] = (0.005, 0.05, 0.5),
    depths: Sequence[int] = (5, 10),
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training and test AUC of a logistic model for each C and a forest for each depth.

    `is_best` marks the highest test AUC; ties go to the logistic model, then the smaller setting.
    The forests share their upper levels, so the deepest is trained once and then truncated.
    """
    train_rows = _validate_and_count_train_rows(inputs)
    fit_with_c = partial(
        LogisticModel.fit_scaled,
        inputs.weighted,
        inputs.scaler,
        train_rows,
        weight="copies",
    )
    fit_tasks = {(LOGISTIC, c): partial(fit_with_c, c) for c in c_values}
    if depths:
        fit_tasks[FOREST] = partial(
            fit_forest, inputs, replace(settings, max_depth=max(depths)), seed
        )
    models = run_concurrently(inputs.loans.sparkSession, fit_tasks)
    deepest_forest = models.pop(FOREST, None)
    models |= {(FOREST, depth): deepest_forest.up_to(depth) for depth in depths}

    sample_weight = F.when(F.expr(IS_TEST), 1).otherwise(F.col("copies"))
    scored_df = inputs.loans.withColumn("times", sample_weight).filter("times > 0")
    score_cols = [f"candidate_{index}" for index in range(len(models))]
    for name, model in zip(score_cols, models.values()):
        scored_df = model.score(scored_df, into=name)
    unpivoted_df = (
        stage_to_parquet(scored_df.select("split", "times", LABEL, *score_cols))
        .select("split", "times", LABEL, stack_columns(score_cols))
        .withColumnsRenamed({LABEL: "actual_default", "value": "default_prob"})
    )

    def get_split_metric(split_condition: str, metric_col: str) -> Column:
        return F.max(F.when(F.expr(split_condition), F.col(metric_col)))

    rank_order = (F.desc("test_auc"), F.col("model_name") != LOGISTIC, "setting")
    return (
        compute_ranking_metrics(unpivoted_df, ["place", "split"], weight="times")
        .groupBy(
            constant_at_position(name for name, _ in models).alias("model_name"),
            constant_at_position(float(setting) for _, setting in models).alias(
                "setting"
            ),
        )
        .agg(
            get_split_metric(IS_TRAINING, "scored_count").alias("train_rows"),
            get_split_metric(IS_TEST, "scored_count").alias("test_size"),
            get_split_metric(IS_TRAINING, "auc").alias("train_auc"),
            get_split_metric(IS_TEST, "auc").alias("test_auc"),
        )
        .withColumn("is_best", position(["test_size"], *rank_order) == 1)
    )


def _validate_and_count_train_rows(inputs: ModelInputs) -> int:
    """Check that both splits contain both classes and return the balanced training set size."""
    if not inputs.census.has_all_outcomes:
        raise DataError(
            "training and test loans must each include paid and defaulted ones"
        )
    return inputs.census.balanced_rows
