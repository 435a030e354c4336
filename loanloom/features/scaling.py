"""Standardize features to zero mean and unit population variance."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.schema import FEATURES, DataError
from loanloom.workspace import create_small_dataframe

# A standard deviation within this fraction of a feature's magnitude is only floating-point error,
# so the feature is treated as constant.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations.

    MLlib's StandardScaler is unsuitable because it uses the sample standard deviation (n - 1).
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on imputed features. A constant feature gets standard deviation 1 and scales to 0."""
        agg_exprs = [
            F.array(F.avg(name), F.stddev_pop(name), F.max(name)) for name in FEATURES
        ]
        means, stddevs = {}, {}
        for name, (mean, stddev, max_value) in zip(
            FEATURES, features.select(agg_exprs).first()
        ):
            if mean is None:
                raise DataError("there are no loans to scale by")
            is_constant = stddev <= _VARIANCE_TOLERANCE * abs(max_value)
            means[name], stddevs[name] = (
                (max_value, 1.0) if is_constant else (mean, stddev)
            )
        return cls(means, stddevs)

    def scaled(self) -> dict[str, Column]:
        """Return the scaling expression for each feature, in feature order."""
        return {
            name: (F.col(name) - self.means[name]) / self.deviations[name]
            for name in FEATURES
        }

    def scaled_array(self) -> Column:
        """Return the scaled features as one array column."""
        return F.array(*self.scaled().values())

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        return features.withColumns(self.scaled())

    def figures(self, spark: SparkSession) -> DataFrame:
        """Return the means and standard deviations as a DataFrame."""
        rows = [(name, self.means[name], self.deviations[name]) for name in FEATURES]
        return create_small_dataframe(
            spark, rows, "feature string, mean double, deviation double"
        )
