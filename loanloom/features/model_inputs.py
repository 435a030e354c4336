"""Training and test sets shared by all models in a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.features.preprocessing import Preprocessor
from loanloom.features.scaling import Scaler
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.functions.numeric import present, scale_odds
from loanloom.operators.sampling import (
    TEST_SHARE,
    bootstrap_copies,
    explode_copies,
    stratified_split,
)
from loanloom.schema import (
    LABEL,
    LOAN_COLUMNS,
    LOAN_KEY,
    RAW_VALUE_COLUMNS,
    require_columns,
)
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import observe_metrics, stage_to_parquet, run_concurrently

IS_TRAINING = "split = 'train'"
IS_TEST = "split = 'test'"


@dataclass(frozen=True)
class DatasetStats:
    """Row counts, default rate, and whether the train and test splits each contain both classes."""

    loans: int
    default_rate: float
    balanced_rows: int
    has_all_outcomes: bool


@dataclass(frozen=True)
class ModelInputs:
    """A loan dataset prepared for training.

    `loans` has one row per loan, with its keys, unscaled features, label, `split`, number of
    `copies` in the balanced training set, and an `own` struct holding the amount, rate and income
    before imputation.
    """

    loans: DataFrame
    keys: Sequence[str]
    preprocessor: Preprocessor
    census: DatasetStats

    @classmethod
    def prepare(
        cls,
        loans_df: DataFrame,
        keys: Sequence[str] = LOAN_KEY,
        seed: int = DEFAULT_SEED,
        test_share: float = TEST_SHARE,
        fit_on_training_only: bool = False,
    ) -> Self:
        """Hold out a stratified test set and balance the classes in the training set.

        Resampling happens after the split, so test loans cannot leak into training. Imputation
        medians and category codes don't use the label, and are fitted on all loans unless
        `fit_on_training_only` is set.
        """
        require_columns(loans_df, [*keys, *LOAN_COLUMNS])
        raw_values = F.struct([present(name).alias(name) for name in RAW_VALUE_COLUMNS])
        loans_df = loans_df.select(*keys, *LOAN_COLUMNS, raw_values.alias("own"))

        def split_and_resample() -> tuple[DataFrame, DataFrame]:
            split_df = stratified_split(loans_df, keys, test_share, seed)
            train_df = split_df.filter(IS_TRAINING)
            test_df = split_df.filter(IS_TEST)
            resampled_df = bootstrap_copies(train_df, keys, seed)
            return train_df, resampled_df.unionByName(
                test_df.withColumn("copies", F.lit(0))
            )

        if fit_on_training_only:
            train_df, combined_df = split_and_resample()
            preprocessor = Preprocessor.fit(train_df)
        else:
            jobs = {
                "draw": split_and_resample,
                "fit": lambda: Preprocessor.fit(loans_df),
            }
            (_, combined_df), preprocessor = run_concurrently(
                loans_df.sparkSession, jobs
            ).values()
        features_df = preprocessor.transform(
            combined_df, keys, [LABEL, "split", "copies", "own"]
        )
        features_df, observation = observe_metrics(
            features_df,
            loans=F.count("*"),
            default_rate=F.avg(LABEL),
            balanced_rows=F.sum("copies"),
            has_all_outcomes=F.size(F.collect_set(F.concat("split", LABEL))) == 4,
        )
        return cls(
            stage_to_parquet(features_df, for_training=True),
            keys,
            preprocessor,
            DatasetStats(**observation.get),
        )

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler holding the means and standard deviations of the balanced training set."""
        return Scaler.fit(self.balanced)

    @property
    def weighted(self) -> DataFrame:
        """The balanced training set with one row per loan and `copies` as the sample weight."""
        return self.loans.filter("copies > 0")

    @property
    def balanced(self) -> DataFrame:
        """The balanced training set, exploded to one row per copy."""
        return explode_copies(self.loans.drop("own"), self.keys)

    @property
    def test(self) -> DataFrame:
        """The held-out test set, with its original class distribution."""
        return self.loans.filter(IS_TEST).drop("copies")

    def unbalanced(self, scored_df: DataFrame) -> DataFrame:
        """Apply a prior correction to `default_prob` to undo the effect of class balancing.

        A model trained on the balanced set assumes equal class priors. Scaling its odds by the
        training set's actual default odds preserves the ranking and restores the default rate.
        """
        base_rate = self.loans.filter(IS_TRAINING).select(F.avg(LABEL)).first()[0]
        corrected_prob = scale_odds(F.col("default_prob"), base_rate / (1 - base_rate))
        return scored_df.withColumn("default_prob", corrected_prob)

    def save(self, output: OutputFolder) -> None:
        """Write the scaled training set, the scaled and unscaled test sets, and the scaler."""
        spark = self.loans.sparkSession
        scaler = self.scaler
        test_df = self.test.drop("own")
        table_builders = {
            "train_scaled": lambda: scaler.transform(self.balanced),
            "test_scaled": lambda: scaler.transform(test_df),
            "test_unscaled": lambda: test_df,
            "scaler": lambda: scaler.figures(spark),
        }
        output.tables(spark, table_builders)


def restore_unimputed_values(loans_df: DataFrame) -> DataFrame:
    """Restore the pre-imputation amount, rate and income in rows from `ModelInputs.loans`."""
    return loans_df.withColumns(
        {name: F.col("own")[name] for name in RAW_VALUE_COLUMNS}
    )
