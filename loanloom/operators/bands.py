"""Compare the distributions of groups across a column's decile bands."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, constant_at_position, stack_columns
from loanloom.functions.numeric import present
from loanloom.operators.quantiles import RankSearch

NUM_BANDS = 10
MISSING_BAND = NUM_BANDS
# Lower bound on a band's share, since an empty band would make the divergence infinite.
MIN_SHARE = 0.0001


def compute_decile_cuts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return the nine decile cut points of each column, all infinite if it has no values."""
    search = RankSearch(df, columns)
    ranks = {
        name: [(k * count + NUM_BANDS - 1) // NUM_BANDS for k in range(1, NUM_BANDS)]
        for name, count in search.counts.items()
    }
    results = search.find(
        (name, rank) for name in columns for rank in ranks[name] if rank
    )
    return {
        name: [results[name, rank].low if rank else math.inf for rank in ranks[name]]
        for name in columns
    }


def compute_band_shares(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], group_cols: Sequence[str]
) -> DataFrame:
    """Return the `row_count` and an array of band `shares` per group and `column_name`.

    A value's band is the number of its column's `cuts` below it, or `MISSING_BAND` if missing.
    """
    cuts_below = sum(
        (F.col("value") > constant_at_position(cut)).cast("int")
        for cut in zip(*cuts.values())
    )
    band = F.coalesce(cuts_below, F.lit(MISSING_BAND)).alias("band")
    counts_df = (
        df.select(*group_cols, stack_columns(map(present, cuts)))
        .groupBy(*group_cols, "place", band)
        .count()
    )

    row_count = F.sum("count")
    band_counts = F.map_from_entries(F.collect_list(F.struct("band", "count")))
    shares = F.transform(
        F.lit(list(range(NUM_BANDS + 1))),
        lambda i: F.zeroifnull(band_counts[i]) / row_count,
    )
    grouped = counts_df.groupBy(
        *group_cols, constant_at_position(cuts).alias("column_name")
    )
    return grouped.agg(row_count.alias("row_count"), shares.alias("shares"))


def jeffreys_divergence(shares: ColumnOrName, other_shares: ColumnOrName) -> Column:
    """Return the Jeffreys divergence of two share arrays: the sum of (a - b) * ln(a / b)."""

    def band_term(share: Column, other_share: Column) -> Column:
        a = F.greatest(share, F.lit(MIN_SHARE))
        b = F.greatest(other_share, F.lit(MIN_SHARE))
        return (a - b) * F.ln(a / b)

    terms = F.zip_with(shares, other_shares, band_term)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
