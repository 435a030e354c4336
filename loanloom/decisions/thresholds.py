"""Select the default probability threshold below which loans are approved.

A threshold sweep scans the loans once instead of once per threshold: loans are aggregated by the
first threshold that approves them, and cumulative sums over that small result cover all thresholds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.decisions.pricing import aggregate_subtotals
from loanloom.functions import risk
from loanloom.functions.columns import preceding_window, position, cumulative_window
from loanloom.functions.numeric import (
    grid_point,
    count_grid_points_reached,
    round_half_even,
    total,
)
from loanloom.operators.distributions import fill_missing_bins
from loanloom.operators.running import with_running_totals
from loanloom.schema import MODEL_KEY

SWEEP_COLUMNS = (
    "step",
    "threshold",
    "n_approved",
    "approval_rate",
    "n_defaults",
    "total_el",
    "total_revenue",
    "net_profit",
)
RECOVERY_PERCENTS = tuple(range(0, 90, 10))

# Maps each subtotal column to the name of its cumulative sum over the approved loans.
_APPROVED_SUMS = {
    "scores": "n_approved",
    "defaults": "n_defaults",
    "el": "total_el",
    "revenue_est": "total_revenue",
}


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced thresholds. Each approves loans with a probability strictly below it."""

    low: float = 0.05
    high: float = 0.60
    steps: int = 50

    def __post_init__(self) -> None:
        if self.steps < 2 or not self.low < self.high:
            raise ValueError("a grid needs at least two steps, and low below high")

    def threshold(self, step: Column) -> Column:
        """Return the threshold at a zero-based step index."""
        return grid_point(step, self.low, self.high, self.steps - 1)

    def first_approving_step(self) -> Column:
        """Return the first `step` that approves a priced row, or `self.steps` if none does."""
        step_index = count_grid_points_reached(
            F.col("default_prob"), self.low, self.high, self.steps - 1
        )
        return F.coalesce(step_index, F.lit(self.steps)).alias("step")


def sweep(
    priced_df: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute `scored_count` and the approved loans' `SWEEP_COLUMNS` per group and threshold."""
    return sweep_from_subtotals(
        aggregate_subtotals(priced_df, [*by, grid.first_approving_step()]), by, grid
    )


def sweep_from_subtotals(
    subtotals_df: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    grid: ThresholdGrid = ThresholdGrid(),
    also: Sequence[str] = (),
) -> DataFrame:
    """Build a sweep from `aggregate_subtotals` output grouped by first approving step.

    Columns in `also` are accumulated too. A step that approves no additional loans adds exactly 0,
    so it always ties with the previous step.
    """
    sum_aliases = _APPROVED_SUMS | {name: name for name in also}
    running_window = cumulative_window(by, "step")
    step_totals_df = subtotals_df.groupBy(*by, "step").agg(
        *(F.sum(name).alias(name) for name in sum_aliases)
    )
    derived_cols = {
        "threshold": round_half_even(grid.threshold(F.col("step")), 4),
        "approval_rate": _approval_rate(),
        "net_profit": _net_profit(),
    }
    return (
        fill_missing_bins(step_totals_df, by, "step", grid.steps + 1, list(sum_aliases))
        .withColumn("scored_count", F.sum("scores").over(Window.partitionBy(*by)))
        .withColumns(
            {
                alias: F.sum(name).over(running_window)
                for name, alias in sum_aliases.items()
            }
        )
        .filter(F.col("step") < grid.steps)
        .withColumns(derived_cols)
        .select(*by, "scored_count", *SWEEP_COLUMNS, *also)
    )


def merge_sweeps(
    sweep_dfs: Sequence[DataFrame], by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Merge sweeps of disjoint loan subsets that share a grid, preserving ties between steps."""
    output_cols = [*by, "scored_count", *SWEEP_COLUMNS]
    sum_cols = ["scored_count", *_APPROVED_SUMS.values()]
    return (
        reduce(DataFrame.union, (df.select(output_cols) for df in sweep_dfs))
        .groupBy(*by, "step", "threshold")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns({"approval_rate": _approval_rate(), "net_profit": _net_profit()})
        .select(output_cols)
    )


def mark_optimal(
    sweep_df: DataFrame, by: Sequence[str] = MODEL_KEY, profit_col: str = "net_profit"
) -> DataFrame:
    """Flag each group's highest `profit_col` as `is_optimal`. Ties go to the lowest threshold."""
    return sweep_df.withColumn(
        "is_optimal", position(by, F.desc(profit_col), "step") == 1
    )


def select_optimal(
    sweep_df: DataFrame, by: Sequence[str] = MODEL_KEY, profit_col: str = "net_profit"
) -> DataFrame:
    """Return the most profitable sweep row for each group."""
    return (
        mark_optimal(sweep_df, by, profit_col).filter("is_optimal").drop("is_optimal")
    )


def compute_recovery_sensitivity(
    priced_df: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    recovery_percents: Sequence[int] = RECOVERY_PERCENTS,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Return the optimal sweep row for each group and assumed `recovery_pct`.

    Expected loss is proportional to loss given default (LGD), so a single sweep at 100% LGD can be
    rescaled for every scenario.
    """
    scenarios_df = (
        sweep(
            priced_df.withColumn("el", risk.expected_loss("default_prob", 1)), by, grid
        )
        .withColumn("recovery_pct", F.explode(F.lit(list(recovery_percents))))
        .withColumn("total_el", F.col("total_el") * (1 - F.col("recovery_pct") / 100))
        .withColumn("net_profit", _net_profit())
    )
    return select_optimal(scenarios_df, [*by, "recovery_pct"])


def backtest_thresholds(
    priced_df: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Run a walk-forward backtest: test each issue year at the best threshold of all prior years.

    Realised profit prices the same approved loans using actual outcomes instead of probabilities.
    """
    year_keys = [*by, "test_year"]
    dated_df = priced_df.filter("issue_date IS NOT NULL").withColumn(
        "test_year", F.year("issue_date")
    )
    realised_revenue = total(risk.expected_revenue("actual_default"))
    realised_loss = total(risk.expected_loss("actual_default", F.col("lgd")))
    subtotals_df = aggregate_subtotals(
        dated_df,
        [*year_keys, grid.first_approving_step()],
        (realised_revenue - realised_loss).alias("realised_profit"),
    )
    prior_years_window = preceding_window([*by, "step"], "test_year")
    history_df = (
        sweep_from_subtotals(subtotals_df, year_keys, grid, also=["realised_profit"])
        .withColumn("earlier_profit", F.sum("net_profit").over(prior_years_window))
        .filter("earlier_profit IS NOT NULL")
    )
    return select_optimal(history_df, year_keys, "earlier_profit").select(
        *year_keys,
        "threshold",
        "scored_count",
        "n_approved",
        "n_defaults",
        F.col("net_profit").alias("expected_profit"),
        "realised_profit",
    )


def find_exact_cutoff(priced_df: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Find each group's most profitable `cutoff` among all its distinct scores.

    Loans scored at or below the cutoff are approved. Ties go to the cutoff that approves the fewest
    loans. If no cutoff is profitable, `cutoff` is null and no loans are approved.
    """
    score_totals_df = priced_df.groupBy(*by, "default_prob").agg(
        F.count("*").alias("scores"),
        F.sum("actual_default").alias("defaults"),
        (total("revenue_est") - total("el")).alias("profit"),
    )
    score_nulls_last = F.coalesce("default_prob", F.lit(math.inf))
    curve_df = with_running_totals(
        score_totals_df, by, score_nulls_last, ["scores", "defaults", "profit"]
    )
    # Only a score with positive profit can improve on the previous one. Checking this explicitly
    # keeps floating-point error at running-total block boundaries from breaking ties.
    is_candidate = F.expr(
        "default_prob IS NOT NULL AND profit > 0 AND profit_running > 0"
    )
    negated_profit = F.negative("profit_running").alias("loss")
    candidate = F.struct(
        negated_profit, "default_prob", "scores_running", "defaults_running"
    )
    approved_count = F.zeroifnull("best.scores_running")
    return (
        curve_df.groupBy(*by)
        .agg(
            F.min(F.when(is_candidate, candidate)).alias("best"),
            F.sum("scores").alias("size"),
        )
        .select(
            *by,
            F.col("best.default_prob").alias("cutoff"),
            approved_count.alias("n_approved"),
            (approved_count / F.col("size")).alias("approval_rate"),
            F.zeroifnull("best.defaults_running").alias("n_defaults"),
            F.zeroifnull(F.negative("best.loss")).alias("net_profit"),
        )
    )


def _approval_rate() -> Column:
    return F.col("n_approved") / F.col("scored_count")


def _net_profit() -> Column:
    return F.col("total_revenue") - F.col("total_el")
