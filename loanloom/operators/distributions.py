"""Per-group histograms and box plot statistics for a numeric column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, map_values
from loanloom.functions.numeric import grid_point, count_grid_points_reached, present
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.quantiles import column_quantiles

BINS = 40
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey fences lie this many interquartile ranges beyond the quartiles. The tolerance keeps
# floating-point error from flagging a value exactly on a fence as an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def fill_missing_bins(
    df: DataFrame,
    group_cols: Sequence[str],
    bin_col: str,
    num_bins: int,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per group for every bin below `num_bins`, zero-filling missing `measures`."""
    window = Window.partitionBy(*group_cols).orderBy(bin_col)
    first_bin = F.when(F.lag(bin_col).over(window).isNull(), 0).otherwise(
        F.col(bin_col)
    )
    last_bin = F.lead(bin_col, default=num_bins).over(window) - 1
    is_original = F.col("_slot") == F.col(bin_col)
    zero_filled = [
        F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in measures
    ]
    return (
        df.withColumn("_covered", F.sequence(first_bin, last_bin))
        .withColumn("_slot", F.explode("_covered"))
        .select(*group_cols, F.col("_slot").alias(bin_col), *zero_filled)
    )


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: ColumnOrName, bins: int = BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant group
    gets a range of width 1 centred on its value. `density` times bin width sums to 1 per group.
    """
    values_df = df.select(*group_cols, present(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(*group_cols).agg(
        (min_value - margin).alias("low"),
        (max_value + margin).alias("high"),
        F.count("*").alias("size"),
    )

    key_cols = [*group_cols, "low", "high", "size"]
    grid = (F.col("low"), F.col("high"), bins)
    bin_index = (
        F.least(count_grid_points_reached(F.col("value"), *grid), F.lit(bins)) - 1
    )
    counts_df = (
        SkewAwareLookup.of(ranges_df, group_cols)
        .attach(values_df)
        .groupBy(*key_cols, bin_index.alias("bin"))
        .agg(F.count("*").alias("loan_count"))
    )
    bin_low = grid_point(F.col("bin"), *grid)
    bin_high = grid_point(F.col("bin") + 1, *grid)
    return fill_missing_bins(counts_df, key_cols, "bin", bins, ["loan_count"]).select(
        *group_cols,
        "bin",
        bin_low.alias("bin_low"),
        bin_high.alias("bin_high"),
        "loan_count",
        F.try_divide(F.col("loan_count") / F.col("size"), bin_high - bin_low).alias(
            "density"
        ),
    )


def flag_outliers(
    df: DataFrame, group_col: str, groups: Sequence[int], value_col: str
) -> DataFrame:
    """Drop rows missing `value_col` and add exact per-group quartiles for a small set of `groups`.

    Outliers also get a `side` (`low` or `high`) and the `fence` on that side.
    """
    value = F.col(value_col)
    group_values = {
        f"group_{i}": F.when(F.col(group_col) == group, value)
        for i, group in enumerate(groups)
    }
    quantiles = column_quantiles(
        df.withColumns(group_values), list(group_values), list(QUARTILES.values())
    )
    group_quartiles = [
        quantiles.get(name, [None] * len(QUARTILES)) for name in group_values
    ]
    quartile_cols = {
        name: map_values(group_col, dict(zip(groups, values))).cast("double")
        for name, values in zip(QUARTILES, zip(*group_quartiles))
    }

    q1, q3 = F.col("q1"), F.col("q3")
    low_fence = q1 - IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + IQR_MULTIPLIER * (q3 - q1)
    is_below = value < low_fence - FENCE_TOLERANCE
    is_above = value > high_fence + FENCE_TOLERANCE
    outlier_cols = {
        "side": F.when(is_below, "low").when(is_above, "high"),
        "fence": F.when(is_below, low_fence).when(is_above, high_fence),
    }
    return (
        df.filter(present(value).isNotNull())
        .withColumns(quartile_cols)
        .withColumns(outlier_cols)
    )


def compute_box_plot_stats(
    df: DataFrame, group_col: str, groups: Sequence[int], value_col: str
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each of a small set of `groups`."""
    side = F.col("side")
    inlier_value = F.when(side.isNull(), F.col(value_col))
    flagged_df = flag_outliers(df, group_col, groups, value_col)
    return flagged_df.groupBy(group_col).agg(
        F.count("*").alias("loan_count"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
        F.greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
        F.count_if(side == "low").alias("outliers_low"),
        F.count_if(side == "high").alias("outliers_high"),
    )
