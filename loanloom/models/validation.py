"""Out-of-sample model validation: walk-forward validation and k-fold cross-validation."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.evaluation.ranking import compute_ranking_metrics
from loanloom.features.model_inputs import ModelInputs
from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.models.forest import ForestSettings
from loanloom.models.logistic import DEFAULT_C, LogisticModel
from loanloom.models.training import FOREST, LOGISTIC, fit_forest, fit_logistic
from loanloom.operators.sampling import assign_stratified_folds
from loanloom.schema import (
    LABEL,
    LOAN_COLUMNS,
    LOAN_FIELDS,
    LOAN_KEY,
    DataError,
    require_columns,
)
from loanloom.workspace import (
    max_concurrent_jobs,
    observe_metrics,
    create_small_dataframe,
    stage_to_parquet,
    run_concurrently,
    estimate_training_tasks,
)

log = logging.getLogger(__name__)

FOLDS = 5

_SCORES_SCHEMA = (
    "test_year int, train_count bigint, actual_default int, default_prob double"
)


def validate_walk_forward(loans: DataFrame, c: float = DEFAULT_C) -> DataFrame:
    """Evaluate each issue year with a logistic model trained on all earlier loans.

    Imputation, encoding and scaling are also fitted on the earlier loans to avoid leakage. A year
    is skipped if its training data lacks a class or has no values for a feature. `loans` is read
    once and staged by year, and all years share the passes that compute medians and encodings.
    """
    spark = loans.sparkSession
    dated_df = loans.select(*LOAN_COLUMNS, F.year("issue_date").alias("year")).dropna(
        subset="year"
    )
    dated_df = stage_to_parquet(dated_df, partition_by="year", for_training=True)
    year_counts = dict(dated_df.groupBy("year").count().collect())
    test_years = sorted(year_counts, reverse=True)[:-1]
    preprocessors = Preprocessor.fit_before(dated_df, "year", test_years)
    for year in set(test_years) - set(preprocessors):
        log.warning("%d can't be validated: a feature has no earlier value", year)

    def score_year(year: int) -> DataFrame | None:
        train_df, test_df = (
            preprocessors[year].transform(dated_df.filter(condition), keys=[])
            for condition in (F.col("year") < year, F.col("year") == year)
        )
        try:
            model = LogisticModel.fit(train_df, c)
        except DataError as exc:
            log.warning("%d can't be validated: %s", year, exc)
            return None
        train_count = sum(
            count for issue_year, count in year_counts.items() if issue_year < year
        )
        return model.score(test_df).select(
            F.lit(year), F.lit(train_count), LABEL, "default_prob"
        )

    jobs = {year: partial(score_year, year) for year in preprocessors}
    concurrency = max_concurrent_jobs(
        spark, estimate_training_tasks(sum(year_counts.values()))
    )
    fold_dfs = [
        df
        for df in run_concurrently(spark, jobs, concurrency).values()
        if df is not None
    ]
    scored_df = stage_to_parquet(
        reduce(
            DataFrame.union, fold_dfs, create_small_dataframe(spark, [], _SCORES_SCHEMA)
        )
    )
    return compute_ranking_metrics(scored_df, ["test_year", "train_count"]).select(
        "test_year",
        "train_count",
        F.col("scored_count").alias("test_count"),
        F.col("base_rate").alias("actual_default_rate"),
        "mean_prob",
        "auc",
    )


def out_of_fold_scores(
    loans: DataFrame,
    keys: Sequence[str] = LOAN_KEY,
    folds: int = FOLDS,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each loan's original fields, its `fold` and an out-of-fold probability per model.

    The imputation, encoding, scaling and models that score a fold are fitted on the other folds.
    """
    require_columns(loans, [*keys, *LOAN_COLUMNS])
    spark = loans.sparkSession
    folds_df = assign_stratified_folds(
        loans.select(*keys, *LOAN_COLUMNS), keys, folds, seed
    )
    folds_df, observation = observe_metrics(folds_df, size=F.count("*"))
    folds_df = stage_to_parquet(folds_df)

    def score_fold(fold: int) -> DataFrame:
        inputs = ModelInputs.prepare(
            folds_df.filter(F.col("fold") != fold), keys, seed, test_share=0
        )
        holdout_df = folds_df.filter(F.col("fold") == fold).withColumn(
            "own", F.struct(*LOAN_FIELDS)
        )
        scored_df = inputs.preprocessor.transform(
            holdout_df, keys, [LABEL, "fold", "own"]
        )
        fit_jobs = {
            LOGISTIC: partial(fit_logistic, inputs),
            FOREST: partial(fit_forest, inputs, settings, seed),
        }
        for name, model in run_concurrently(spark, fit_jobs).items():
            scored_df = model.score(scored_df, into=name)
        return stage_to_parquet(
            scored_df.select(*keys, "fold", LABEL, "own.*", LOGISTIC, FOREST)
        )

    jobs = {fold: partial(score_fold, fold) for fold in range(1, folds + 1)}
    # Run at least two folds at once, however large, so one uses the cores idle in the other's
    # short stages.
    concurrency = max(
        max_concurrent_jobs(spark, estimate_training_tasks(observation.get["size"])), 2
    )
    return reduce(DataFrame.union, run_concurrently(spark, jobs, concurrency).values())
