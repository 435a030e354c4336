"""Evaluation queries for external models, run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.decisions.queries import load_priced_loans, load_scored_loans
from loanloom.evaluation import predictions, ranking
from loanloom.schema import MODEL_KEY


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact area under each model's ROC curve."""
    metrics_df = ranking.compute_ranking_metrics(
        load_scored_loans(spark, data_dir), MODEL_KEY
    )
    return metrics_df.select(*MODEL_KEY, "default_count", "paid_count", "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact average precision, with the default rate as a random baseline."""
    metrics_df = ranking.compute_ranking_metrics(
        load_scored_loans(spark, data_dir), MODEL_KEY
    )
    return metrics_df.select(*MODEL_KEY, "scored_count", "base_rate", "avg_precision")


def auc_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC and predicted vs. actual default rate per model and portfolio.

    Useful for finding portfolios where a model ranks poorly or is biased.
    """
    group_cols = [*MODEL_KEY, "portfolio_id"]
    metric_cols = ("scored_count", "default_count", "mean_prob", "base_rate", "auc")
    metrics_df = ranking.compute_ranking_metrics(
        load_scored_loans(spark, data_dir), group_cols
    )
    return metrics_df.select(*group_cols, *metric_cols).withColumnRenamed(
        "base_rate", "actual_default_rate"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.001 with guaranteed bounds, usually without a sort."""
    return ranking.compute_auc_bounds(load_scored_loans(spark, data_dir), MODEL_KEY)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUC with a 95% confidence interval, to tell real changes from noise."""
    return ranking.compute_auc_interval(load_scored_loans(spark, data_dir), MODEL_KEY)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each model's exact ROC curve."""
    return ranking.roc_points(load_scored_loans(spark, data_dir), MODEL_KEY)


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Gini coefficient, KS statistic and best separating threshold."""
    return ranking.compute_separation(load_scored_loans(spark, data_dir), MODEL_KEY)


def score_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted vs. actual default rate by score decile."""
    return ranking.compute_calibration_deciles(
        load_scored_loans(spark, data_dir), MODEL_KEY, tie_break="loan_id"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision, recall, F1 and accuracy of each model's class predictions."""
    return predictions.classification_report(
        load_scored_loans(spark, data_dir), MODEL_KEY
    )


def probability_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's log loss and Brier score, to assess its suitability for pricing."""
    return predictions.compute_probability_errors(
        load_scored_loans(spark, data_dir), MODEL_KEY
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of each model's probabilities, by actual outcome."""
    return predictions.score_histogram(load_scored_loans(spark, data_dir), MODEL_KEY)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how loans would migrate between risk tiers if one model replaced another."""
    return predictions.compute_tier_migration(load_priced_loans(spark, data_dir))
