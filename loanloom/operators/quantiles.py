"""Exact quantiles without a global sort and without collecting a group's values in one task.

Spark's built-in `percentile` and `median` merge all distinct values of a group in a single task.
This module instead builds histograms with map-side aggregation. The bin counts identify the bin
that contains a target rank, and only that bin is refined.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import (
    constant_at_position,
    cumulative_window,
    stack_columns,
)
from loanloom.functions.numeric import magnitude_bin, present
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.running import with_running_totals
from loanloom.schema import DataError

# The initial histogram uses bins with a relative width of 1 / COLUMN_FINENESS. Each refinement
# pass divides BINS_PER_PASS bins among all the ranges that it narrows.
COLUMN_FINENESS = 256
BINS_PER_PASS = 2**18
# Use coarser bins per group, so partial aggregation still reduces the data before the shuffle.
GROUP_FINENESS = 16


@dataclass(frozen=True)
class ValueRange:
    """A column's range [`low`, `high`], with `count` values inside it and `before` values below."""

    column: str
    low: float
    high: float
    before: int
    count: int


class RankSearch:
    """Finds the values at given ranks in a few numeric columns, ignoring null and NaN.

    Each pass is one scan that returns a bounded number of bins, regardless of row count or
    duplicates. Two passes are usually enough for millions of rows, and three for billions.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], bins: pd.DataFrame | None = None
    ):
        """Compute the initial histograms, unless precomputed `bins` are provided."""
        self._rows = df
        if bins is None:
            bins = _collect_bins(
                _unpivot_values(df, [], columns),
                magnitude_bin("value", COLUMN_FINENESS),
            )
        self._bins = {
            name: bins[bins["place"] == index] for index, name in enumerate(columns)
        }
        self.counts = {
            name: int(col_bins["n"].sum()) for name, col_bins in self._bins.items()
        }

    def find(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], ValueRange]:
        """Map each (column, 1-based rank) to the range of values equal to the one at that rank."""
        ranges = {
            (name, rank): _find_range_at_rank(rank, name, self._bins[name], 0)
            for name, rank in targets
        }
        while unresolved := list(
            dict.fromkeys(span for span in ranges.values() if span.low < span.high)
        ):
            refined_bins = self._bins_inside(unresolved)
            for (name, rank), span in ranges.items():
                if span in refined_bins:
                    ranges[name, rank] = _find_range_at_rank(
                        rank, name, refined_bins[span], span.before
                    )
        return ranges

    def _bins_inside(
        self, spans: Sequence[ValueRange]
    ) -> dict[ValueRange, pd.DataFrame]:
        low = constant_at_position(span.low for span in spans)
        high = constant_at_position(span.high for span in spans)
        value = F.col("value")
        bins_per_span = max(BINS_PER_PASS // len(spans), 2)
        values_df = _unpivot_values(self._rows, [], [span.column for span in spans])
        bins = _collect_bins(
            values_df.where(value.between(low, high)),
            F.floor((value - low) / (high - low) * bins_per_span),
        )
        return {span: bins[bins["place"] == index] for index, span in enumerate(spans)}


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column, omitting columns with no values.

    Quantile q is linearly interpolated at position q * (n - 1) of the n sorted values.
    """
    return _interpolate_quantiles(RankSearch(df, columns), probabilities)


def cumulative_medians(
    df: DataFrame, columns: Sequence[str], period_col: str, cutoffs: Sequence[int]
) -> dict[int, dict[str, float]]:
    """Return, for each cutoff, the exact medians over the rows with `period_col` < cutoff.

    All cutoffs share the same scans. The first scan counts each row once, by period, and those
    counts are then accumulated. A column with no values before a cutoff is omitted for that cutoff.
    """
    series = {
        f"{name}_{cutoff}": (name, cutoff) for name in columns for cutoff in cutoffs
    }
    bin_index = magnitude_bin("value", COLUMN_FINENESS)
    bin_counts_df = _count_bins(
        _unpivot_values(df, [period_col], columns), ["place", period_col], bin_index
    )
    bins = bin_counts_df.toArrow().to_pandas()
    cumulative_bins = pd.concat(
        bins[(bins["place"] == columns.index(name)) & (bins[period_col] < cutoff)]
        .groupby("bin")
        .agg({"n": "sum", "low": "min", "high": "max"})
        .assign(place=index)
        for index, (name, cutoff) in enumerate(series.values())
    )
    masked_cols = {
        key: F.when(F.col(period_col) < cutoff, F.col(name))
        for key, (name, cutoff) in series.items()
    }
    quantiles = _interpolate_quantiles(
        RankSearch(df.withColumns(masked_cols), list(series), cumulative_bins), [0.5]
    )
    medians = {cutoff: {} for cutoff in cutoffs}
    for key, (median,) in quantiles.items():
        name, cutoff = series[key]
        medians[cutoff][name] = median
    return medians


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median. Raises `DataError` listing any columns with no values."""
    quantiles = column_quantiles(df, columns, [0.5])
    if empty_columns := [name for name in columns if name not in quantiles]:
        raise DataError(
            f"no value to take a median from in: {', '.join(empty_columns)}"
        )
    return {name: median for name, (median,) in quantiles.items()}


def group_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact median of each column per group, omitting groups with no values.

    Scales to any number of groups. Only the distinct values in the bins around each group's
    median are sorted.
    """
    series_keys = [*by, "place"]
    values_df = _unpivot_values(df, by, columns)
    value = F.col("value")
    cumulative_count = F.col("through")
    group_size = F.col("size")
    preceding_count = cumulative_count - F.col("n")
    contains_median = (2 * preceding_count <= group_size) & (
        group_size <= 2 * cumulative_count
    )

    median_ranges_df = (
        _count_bins(values_df, series_keys, magnitude_bin(value, GROUP_FINENESS))
        .withColumn("through", F.sum("n").over(cumulative_window(series_keys, "bin")))
        .withColumn("size", F.sum("n").over(Window.partitionBy(*series_keys)))
        .where(contains_median)
        .groupBy(*series_keys, "size")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min(preceding_count).alias("earlier"),
        )
    )
    candidates_df = (
        SkewAwareLookup.of(median_ranges_df, series_keys)
        .attach(values_df)
        .where(value.between(F.col("low"), F.col("high")))
        .groupBy(*series_keys, "size", "earlier", "value")
        .agg(F.count("*").alias("n"))
    )
    median_exprs = [
        F.avg(F.when(F.col("place") == index, value)).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        with_running_totals(candidates_df, series_keys, value, ["n"])
        .withColumn("through", F.col("earlier") + F.col("n_running"))
        .where(contains_median)
        .groupBy(*by)
        .agg(*median_exprs)
    )


def _interpolate_quantiles(
    search: RankSearch, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    def get_adjacent_ranks(pos: float) -> tuple[int, int]:
        return math.floor(pos) + 1, math.ceil(pos) + 1

    positions = {
        name: [q * (n - 1) for q in probabilities]
        for name, n in search.counts.items()
        if n
    }
    ranges = search.find(
        (name, rank)
        for name in positions
        for pos in positions[name]
        for rank in get_adjacent_ranks(pos)
    )

    def interpolate(name: str, pos: float) -> float:
        lower, upper = (ranges[name, rank].low for rank in get_adjacent_ranks(pos))
        return lower if lower == upper else (1 - pos % 1) * lower + pos % 1 * upper

    return {
        name: [interpolate(name, pos) for pos in positions[name]] for name in positions
    }


def _unpivot_values(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.select(*by, stack_columns(map(present, columns))).where(
        "value IS NOT NULL"
    )


def _count_bins(
    values_df: DataFrame, by: Sequence[str], bin_index: Column
) -> DataFrame:
    return values_df.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _collect_bins(values_df: DataFrame, bin_index: Column) -> pd.DataFrame:
    """Collect each column's non-empty bins in ascending order. `bin_index` bounds their number."""
    return (
        _count_bins(values_df, ["place"], bin_index)
        .toArrow()
        .sort_by("bin")
        .to_pandas()
    )


def _find_range_at_rank(
    rank: int, column: str, bins: pd.DataFrame, before: int
) -> ValueRange:
    """Return the bin that contains `rank`, where `before` values precede the first of `bins`."""
    cumulative_counts = before + bins["n"].cumsum().to_numpy()
    index = cumulative_counts.searchsorted(rank)
    count, low, high = (bins[stat].iat[index].item() for stat in ("n", "low", "high"))
    return ValueRange(column, low, high, int(cumulative_counts[index]) - count, count)
