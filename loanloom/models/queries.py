"""Modelling jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.decisions.pricing import price
from loanloom.features.model_inputs import (
    IS_TEST,
    ModelInputs,
    restore_unimputed_values,
)
from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.risk import predicted_default
from loanloom.models import training
from loanloom.models.calibration import calibrate_intercepts
from loanloom.models.deployment import ApplicationScorer
from loanloom.models.isotonic import recalibrate
from loanloom.models.logistic import LogisticModel
from loanloom.models.scorecard import (
    CONSUMER_BOOK_INTERCEPT,
    STANDARD_INTERCEPT,
    Scorecard,
)
from loanloom.models.validation import validate_walk_forward
from loanloom.schema import LABEL
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import deduplicate_applications, read_table


def scorecard_pd(
    spark: SparkSession, data_dir: str, intercept: float = STANDARD_INTERCEPT
) -> DataFrame:
    """Return each loan's default probability and risk tier from the fixed scorecard."""
    loans_df = read_table(spark, data_dir, "loans")
    scored_df = price(Scorecard.fit(loans_df, intercept).score(loans_df))
    return scored_df.select("loan_id", "log_odds", "default_prob", "risk_tier")


def scorecard_intercept_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the scorecard intercept to each portfolio's observed default rate."""
    loans_df = read_table(spark, data_dir, "loans")
    return calibrate_intercepts(Scorecard.fit(loans_df), loans_df, ["portfolio_id"])


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three decline reasons for each application that the scorecard declines."""
    scorecard = Scorecard.fit(
        read_table(spark, data_dir, "loans"), CONSUMER_BOOK_INTERCEPT
    )
    applications_df = deduplicate_applications(
        read_table(spark, data_dir, "applications")
    )
    return scorecard.decline_reasons(applications_df)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised logistic model on all loans and return coefficients and odds ratios."""
    loans_df = read_table(spark, data_dir, "loans")
    features_df = Preprocessor.fit(loans_df).transform(loans_df)
    return LogisticModel.fit(features_df).figures(spark)


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's train/test split, with logistic model predictions for the test loans."""
    inputs = ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    scored_df = training.fit_logistic(inputs).score(inputs.loans)
    holdout_prob = F.when(F.expr(IS_TEST), F.col("default_prob"))
    return scored_df.select(
        "loan_id",
        F.col(LABEL).alias("actual_default"),
        "split",
        holdout_prob.alias("default_prob"),
        predicted_default(holdout_prob).alias("predicted_default"),
    )


def prior_corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and price the test loans using logistic scores corrected for class balancing."""
    inputs = ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    scored_df = training.fit_logistic(inputs).score(inputs.test)
    corrected_df = inputs.unbalanced(
        scored_df.withColumn("balanced_prob", F.col("default_prob"))
    )
    output_cols = ("balanced_prob", "default_prob", "risk_tier", "el", "revenue_est")
    priced_df = price(restore_unimputed_values(corrected_df))
    return priced_df.select(
        "loan_id", F.col(LABEL).alias("actual_default"), *output_cols
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's twelve most important features."""
    inputs = ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    return training.fit_forest(inputs).importances(spark, training.TOP_FEATURES)


def train_and_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models, write their predictions, reports and curves, and return test metrics."""
    models = training.TrainedModels.train(
        ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    )
    return models.save_evaluation(OutputFolder.scratch(spark, "evaluation"))


def model_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularisation strengths and two forest depths on the same holdout set."""
    return training.compare_hyperparameters(
        ModelInputs.prepare(read_table(spark, data_dir, "loans"))
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model on each year after training it on the preceding years."""
    return validate_walk_forward(read_table(spark, data_dir, "loans"))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate external model scores to their historical default rates and price the loans."""
    scores_df, loans_df = (
        read_table(spark, data_dir, table) for table in ("loan_scores", "loans")
    )
    return recalibrate(
        scores_df, loans_df, OutputFolder.scratch(spark, "recalibration")
    )


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a forest on the loan book, then score, tier and price applications."""
    output = OutputFolder.scratch(spark, "applications")
    ApplicationScorer.fit(read_table(spark, data_dir, "loans")).save(
        spark, output.child("model")
    )
    scorer = ApplicationScorer.load(spark, output.child("model"))
    scored_df = scorer.score(read_table(spark, data_dir, "applications"))
    return output.table("scored_applications", scored_df)
