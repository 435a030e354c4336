"""Calibration of the scorecard intercept so that predicted defaults match observed defaults."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.models.scorecard import Scorecard
from loanloom.schema import LABEL

_BINS_PER_UNIT = 128
_TOLERANCE = 1e-10


def calibrate_intercepts(
    scorecard: Scorecard, loans: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the `intercept` matching each group's default count, and the implied `odds_factor`.

    A single pass aggregates the loans into log-odds bins of width 1/128. A bin's count, mean and
    variance approximate its predicted defaults at any intercept well enough to solve to within
    1e-8. The search therefore runs on the bins, whose number depends on the score range rather than
    the group size. There is no solution for a group that lacks either outcome.
    """
    return (
        scorecard.score(loans)
        .groupBy(*group_cols, F.floor(F.col("log_odds") * _BINS_PER_UNIT))
        .agg(
            F.count("*").alias("loans"),
            F.avg("log_odds").alias("mean"),
            F.var_pop("log_odds").alias("variance"),
            F.sum(LABEL).alias("defaults"),
            F.sum("default_prob").alias("predicted"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum("defaults").alias("default_count"),
            (F.sum("predicted") / F.sum("loans")).alias("mean_prob_before"),
            F.collect_list(F.struct("loans", "mean", "variance")).alias("bins"),
        )
        .withColumn(
            "shift", _solve_log_odds_shift(F.col("bins"), F.col("default_count"))
        )
        .withColumn("intercept", scorecard.intercept + F.col("shift"))
        .withColumn("odds_factor", F.exp("shift"))
        .drop("bins", "shift")
    )


def _solve_log_odds_shift(bins: Column, default_count: Column) -> Column:
    """Find by bisection the log-odds shift at which a group's `bins` predict `default_count`."""

    def solve(
        loan_counts: np.ndarray, means: np.ndarray, variances: np.ndarray, defaults: int
    ) -> float:
        if not 0 < defaults < loan_counts.sum():
            return np.nan
        target_log_odds = np.log(defaults / (loan_counts.sum() - defaults))
        shift = target_log_odds - means.max() - 1
        step = np.ptp(means) + 2
        while (step := step / 2) > _TOLERANCE:
            p = np.exp(-np.logaddexp(0, -(means + shift + step)))
            mean_p = p + variances / 2 * p * (1 - p) * (1 - 2 * p)
            if loan_counts @ mean_p < defaults:
                shift += step
        return shift

    @F.pandas_udf("double")
    def solve_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(map(solve, *columns), dtype=float)

    return solve_udf(bins["loans"], bins["mean"], bins["variance"], default_count)
