"""Probability-of-default scorecard with fixed coefficients, which requires no training."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import logistic, present, round_half_even
from loanloom.operators.quantiles import column_medians

# Scorecard coefficients. Each linear input maps to its log-odds weight and the baseline at which it
# contributes zero. The weights for log(1 + income / 10,000) and for the 60-month term follow.
STANDARD_INTERCEPT = -3.5
LINEAR_INPUTS = {
    "int_rate": (0.05, 12),
    "dti": (0.02, 0),
    "fico_range_low": (-0.003, 650),
    "revol_util": (0.01, 50),
    "pub_rec": (0.3, 0),
    "delinq_2yrs": (0.2, 0),
}
INCOME_WEIGHT = -0.5
INCOME_UNIT = 10_000
LONG_TERM_WEIGHT = 0.3
LONG_TERM = "60 months"

# Intercept for loan books with a default rate of about 20%.
CONSUMER_BOOK_INTERCEPT = -1.5

# Applications are approved if their default probability is below this threshold.
APPROVAL_THRESHOLD = 0.23
NUM_DECLINE_REASONS = 3

INPUTS = (*LINEAR_INPUTS, "annual_inc")


def log_odds_contributions(
    inputs: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return each feature's contribution to the log-odds. Negative income is treated as 0.

    Expressions in `inputs` override the columns of the same name.
    """
    values = {name: F.col(name) for name in (*INPUTS, "term")} | dict(inputs or {})
    scaled_income = F.greatest(values["annual_inc"], F.lit(0)) / INCOME_UNIT
    return {
        name: weight * (values[name] - baseline)
        for name, (weight, baseline) in LINEAR_INPUTS.items()
    } | {
        "annual_inc": INCOME_WEIGHT * F.log1p(scaled_income),
        "term": F.when(values["term"] == LONG_TERM, LONG_TERM_WEIGHT).otherwise(0.0),
    }


def log_odds(intercept: float, inputs: Mapping[str, Column] | None = None) -> Column:
    """Return the log-odds of default: the intercept plus all `log_odds_contributions`."""
    return sum(log_odds_contributions(inputs).values(), intercept)


@dataclass(frozen=True)
class Scorecard:
    """Scorecard model holding an intercept and the medians used to impute missing inputs."""

    medians: dict[str, float]
    intercept: float = STANDARD_INTERCEPT

    @classmethod
    def fit(cls, loans_df: DataFrame, intercept: float = STANDARD_INTERCEPT) -> Self:
        """Compute the exact medians of `loans_df`. Raises if an input column has no values."""
        return cls(column_medians(loans_df, INPUTS), intercept)

    def score(self, loans_df: DataFrame) -> DataFrame:
        """Add `log_odds` and `default_prob`, leaving input columns unimputed. Supports streaming."""
        scored_df = loans_df.withColumn(
            "log_odds", log_odds(self.intercept, self._filled_inputs())
        )
        return scored_df.withColumn("default_prob", logistic(F.col("log_odds")))

    def decline_reasons(
        self,
        applications_df: DataFrame,
        threshold: float = APPROVAL_THRESHOLD,
        max_reasons: int = NUM_DECLINE_REASONS,
    ) -> DataFrame:
        """Return the features that add most to each declined application's log-odds, largest first.

        A feature is reported only if it contributes more than it does for a median short-term
        loan. Missing values are imputed with the median, so they are never reported.
        """
        median_loan = {
            name: F.lit(value) for name, value in (self.medians | {"term": ""}).items()
        }
        actual = log_odds_contributions(self._filled_inputs())
        baseline = log_odds_contributions(median_loan)

        def build_reason(name: str) -> Column:
            # Round off float error so that equal contributions tie and are ordered by name.
            reduction = round_half_even(baseline[name] - actual[name], 9)
            return F.struct(reduction.alias("saved"), F.lit(name).alias("column_name"))

        top_reasons = F.slice(
            F.sort_array(F.array(*map(build_reason, actual))), 1, max_reasons
        )
        return (
            self.score(applications_df)
            .filter(F.col("default_prob") >= threshold)
            .select(
                "application_id",
                "default_prob",
                F.posexplode(top_reasons).alias("place", "reason"),
            )
            .filter("reason.saved < 0")
            .select(
                "application_id",
                "default_prob",
                (F.col("place") + 1).alias("position"),
                "reason.column_name",
                F.negative("reason.saved").alias("added_log_odds"),
            )
        )

    def _filled_inputs(self) -> dict[str, Column]:
        return {
            name: F.coalesce(present(name), F.lit(self.medians[name]))
            for name in INPUTS
        }
