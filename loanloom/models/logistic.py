"""L2-regularised logistic regression model of loan default, fitted with MLlib."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.features.scaling import Scaler
from loanloom.functions.numeric import logistic
from loanloom.schema import FEATURES, LABEL, DataError
from loanloom.sinks.outputs import OutputFolder
from loanloom.tuning import default_settings, training_scan_settings
from loanloom.workspace import (
    observe_metrics,
    create_small_dataframe,
    estimate_training_tasks,
)

DEFAULT_C = 0.5
MAX_ITERATIONS = 500
# Convergence tolerances on the relative decrease in loss. The tighter one is for pricing individual
# loans, where outlier feature values amplify any error in a coefficient.
TOLERANCE, FINE_TOLERANCE = 1e-6, 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on scaled features, scored with a native column expression."""

    scaler: Scaler
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, features_df: DataFrame, c: float = DEFAULT_C, tolerance: float = TOLERANCE
    ) -> Self:
        """Fit a scaler and count the loans in a single pass, then call `fit_scaled`."""
        observed_df, observation = observe_metrics(
            features_df, size=F.count("*"), defaults=F.sum(LABEL)
        )
        scaler = Scaler.fit(observed_df)
        if observation.get["defaults"] in (0, observation.get["size"]):
            raise DataError("training needs both paid and defaulted loans")
        return cls.fit_scaled(
            features_df, scaler, observation.get["size"], c, tolerance=tolerance
        )

    @classmethod
    def fit_scaled(
        cls,
        features_df: DataFrame,
        scaler: Scaler,
        num_rows: int,
        c: float = DEFAULT_C,
        weight: str | None = None,
        tolerance: float = TOLERANCE,
    ) -> Self:
        """Minimise half the sum of squared coefficients plus `c` times the total log loss.

        MLlib minimises the mean loss instead, so `regParam` is 1 / (c * num_rows). `weight` names
        a sample weight column, which is equivalent to repeating rows but scans less data.
        """
        sample_weight = F.col(weight) if weight else F.lit(1)
        feature_vector = array_to_vector(scaler.scaled_array()).alias("features")
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol="times",
            family="binomial",
            regParam=1 / (c * num_rows),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
        )
        spark = features_df.sparkSession
        with default_settings(
            spark, training_scan_settings(spark, estimate_training_tasks(num_rows))
        ):
            model = estimator.fit(
                features_df.select(feature_vector, LABEL, sample_weight.alias("times"))
            )
        coefficients = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        return cls(scaler, model.intercept, coefficients)

    def score(self, features_df: DataFrame, into: str = "default_prob") -> DataFrame:
        """Add the default probability to `features_df`, which must be unscaled."""
        terms = (
            self.coefficients[name] * value
            for name, value in self.scaler.scaled().items()
        )
        return features_df.withColumn(into, logistic(sum(terms, self.intercept)))

    def figures(self, spark: SparkSession) -> DataFrame:
        """Return each coefficient and its odds ratio per standard deviation increase."""
        terms = {"intercept": self.intercept, **self.coefficients}
        rows = [(name, value, math.exp(value)) for name, value in terms.items()]
        return create_small_dataframe(
            spark, rows, "feature string, coefficient double, odds_ratio double"
        )

    def save(self, spark: SparkSession, output: OutputFolder) -> None:
        """Write the `scaler` and `logistic_coefficients` tables."""
        builders = {
            "scaler": self.scaler.figures,
            "logistic_coefficients": self.figures,
        }
        output.tables(
            spark, {name: partial(builder, spark) for name, builder in builders.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: OutputFolder) -> Self:
        """Load a model written by `save`."""

        def read_by_feature(table: str, value_col: str) -> dict[str, float]:
            return dict(
                spark.read.parquet(folder.location(table))[
                    "feature", value_col
                ].collect()
            )

        scaler = Scaler(
            read_by_feature("scaler", "mean"), read_by_feature("scaler", "deviation")
        )
        coefficients = read_by_feature("logistic_coefficients", "coefficient")
        return cls(scaler, coefficients.pop("intercept"), coefficients)
