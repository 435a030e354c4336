"""Numeric helpers that treat both null and NaN as missing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column

Number = Column | float


def present(value: ColumnOrName) -> Column:
    """Return `value` as a double, converting NaN to null so aggregates and comparisons skip it."""
    return F.nanvl(value, F.expr("double(NULL)"))


def replace_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "double"]
    return df.replace(math.nan, None, subset=double_columns)


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round to `digits` decimal places, with ties to even.

    Monetary sums often land on half a cent, plus floating-point error that varies with the
    partitioning. Rounding to six extra decimal places first removes that error and preserves ties.
    """
    pre_rounded = F.rint(column(value) * 10.0 ** (digits + 6)) / 1e6
    return F.rint(pre_rounded) / 10.0**digits


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range from `low` to `high`, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def logistic(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def scale_odds(probability: Column, factor: Number) -> Column:
    """Multiply the odds of `probability` by `factor` and return the resulting probability."""
    return factor * probability / (1 + (factor - 1) * probability)


def magnitude_bin(value: ColumnOrName, resolution: int) -> Column:
    """Return a log-scale bin index, non-decreasing in `value`, for values of unknown range.

    Each bin has a relative width of about 1 / `resolution`. The logarithm of any double lies
    between -745 and 710, so there are fewer than 3,000 * `resolution` bins.
    """
    unsigned_bin = F.floor((F.ln(F.abs(value)) + 746) * resolution)
    return F.coalesce(F.sign(value).cast("long") * unsigned_bin, F.lit(0))


def grid_point(index: Column, low: Number, high: Number, num_intervals: int) -> Column:
    """Return point `index` of an evenly spaced grid whose endpoints are exactly `low` and `high`."""
    return F.when(index == num_intervals, high).otherwise(
        low + index * ((high - low) / num_intervals)
    )


def count_grid_points_reached(
    value: Column, low: Number, high: Number, num_intervals: int
) -> Column:
    """Count the grid points (see `grid_point`) at or below `value`, returning null for null.

    Division only locates the nearest point. A direct comparison with that point decides whether it
    counts, so floating-point error never misplaces a value that lies exactly on a grid point.
    """
    steps = F.try_divide(value - low, F.lit((high - low) / num_intervals))
    nearest_index = F.least(
        F.greatest(F.rint(steps), F.lit(0)), F.lit(num_intervals)
    ).cast("int")
    return nearest_index + (
        value >= grid_point(nearest_index, low, high, num_intervals)
    ).cast("int")
