"""Ranks and running totals over groups of any size.

A window partitioned by group sorts each group in a single task. This module instead splits large
groups into blocks of consecutive rows. Window functions run within each block, and a much smaller
window over one summary row per block provides each block's starting offset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import (
    ColumnOrName,
    alias_columns,
    position,
    cumulative_window,
    sum_preceding,
)
from loanloom.functions.numeric import magnitude_bin
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.workspace import (
    cache_if_small,
    is_expensive_to_recompute,
    observe_metrics,
    stage_to_parquet,
)

# Tables with at most this many rows are not split into blocks.
ONE_TASK_ROWS = 250_000
# Target rows per block. Blocks grow larger if their number would otherwise exceed `MAX_BLOCKS`.
BLOCK_ROWS = 20_000
MAX_BLOCKS = 2**15

_SAMPLES_PER_BLOCK = 32
_LEADING_BLOCK_RESOLUTION = 16


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    place: Column,
    weights: Sequence[str],
    peek: ColumnOrName | None = None,
) -> DataFrame:
    """Add `<weight>_running` (including the current row) and `<weight>_total` for each weight.

    Each group is sorted ascending by `place`, which must be numeric, non-null and unique within
    the group. If `peek` (a non-null column) is given, `next` holds its value on the group's next row.
    """
    rows, observation = observe_metrics(rows, size=F.count("*"))
    rows = stage_to_parquet(rows).withColumn("_place", place)
    if observation.get["size"] > ONE_TASK_ROWS:
        bucketed_df = _with_balanced_ranges(rows, observation.get["size"])
        totals_df = totals_by_block(
            bucketed_df, by, F.col("_range").cast("int"), ["_place"], weights, peek
        )
        return totals_df.drop("_place", "_range")

    group_window = Window.partitionBy(*by)
    running_window = cumulative_window(by, "_place")
    new_cols = {}
    for name in weights:
        new_cols[f"{name}_running"] = F.sum(name).over(running_window)
        new_cols[f"{name}_total"] = F.sum(name).over(group_window)
    if peek is not None:
        new_cols["next"] = F.lead(peek).over(group_window.orderBy("_place"))
    return rows.withColumns(new_cols).drop("_place")


def totals_by_block(
    rows: DataFrame,
    by: Sequence[str],
    block: Column,
    order: Sequence[str],
    weights: Sequence[str],
    peek: ColumnOrName | None = None,
) -> DataFrame:
    """Like `with_running_totals`, for groups sorted by a known `block` and then by `order`.

    An offset row holding the total weight of all preceding blocks is prepended to each block, so
    the rows are shuffled once and no join is needed.
    """
    blocks_df = rows.withColumn("_block", block)
    block_keys = ["_block", *by]
    block_window = Window.partitionBy(*block_keys).orderBy(F.desc("_opens"), *order)
    group_window = Window.partitionBy(*by)
    running_window = cumulative_window(block_keys, F.desc("_opens"), *order)

    block_aggs = {}
    offset_cols = {"_opens": F.lit(True)}
    new_cols = {}
    for name in weights:
        block_aggs[name] = F.sum(name)
        offset_cols[name] = sum_preceding(name, by, "_block")
        offset_cols[f"{name}_total"] = F.sum(name).over(group_window)
        new_cols[f"{name}_running"] = F.sum(name).over(running_window)
        new_cols[f"{name}_total"] = F.first(f"{name}_total").over(running_window)
    if peek is not None:
        block_aggs["head"] = F.min_by(peek, F.struct(*order))
        offset_cols["next"] = F.lead("head").over(group_window.orderBy("_block"))
        new_cols["next"] = F.coalesce(
            F.lead(peek).over(block_window), F.first("next").over(running_window)
        )

    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*alias_columns(block_aggs))
        .select(*block_keys, *alias_columns(offset_cols))
    )
    return (
        blocks_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter("_opens IS NULL")
        .drop("_block", "_opens")
    )


def with_rank(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 0-based `rank` within its group and the `group_size`, using one global sort.

    The sorted rows are staged because range partition boundaries are sampled and could change if
    recomputed.
    """
    sorted_df = stage_to_parquet(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_block": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets_df = (
        sorted_df.groupBy(*by, "_block")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .select(
            *by,
            "_block",
            (sum_preceding("size", by, "_block") - F.col("first_id")).alias("_shift"),
            F.sum("size").over(Window.partitionBy(*by)).alias("group_size"),
        )
    )
    rank = (F.col("_id") + F.col("_shift")).alias("rank")
    joined_df = SkewAwareLookup.of(offsets_df, [*by, "_block"]).attach(sorted_df)
    return joined_df.select(*rows.columns, rank, "group_size")


def with_label_rank(labels: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Add the `rank` of distinct labels. Cardinality is usually low, but unbounded for free text."""
    labels = stage_to_parquet(labels) if is_expensive_to_recompute(labels) else labels
    cached_df = cache_if_small(labels)
    if cached_df is None:
        return with_rank(labels, by, [label]).drop("group_size")
    return cached_df.withColumn("rank", position(by, label).cast("long") - 1)


def first_n_per_group(
    rows: DataFrame, by: Sequence[str], sequence_col: str, count: int
) -> DataFrame:
    """Return the first `count` rows of each group by `sequence_col`, which may have gaps.

    One pass finds the block in which each group reaches `count`. Later rows are not shuffled, and
    rows past the highest such block across all groups are filtered out at the scan.
    """
    blocks_df = rows.withColumn(
        "_block", magnitude_bin(sequence_col, _LEADING_BLOCK_RESOLUTION)
    )
    cutoff_lookup = SkewAwareLookup.stored(
        blocks_df.groupBy(*by, "_block")
        .agg(F.count("*").alias("size"), F.max(sequence_col).alias("_end"))
        .withColumn("room", count - sum_preceding("size", by, "_block"))
        .filter("room > 0")
        .groupBy(*by)
        .agg(
            F.max("_block").alias("_last_block"),
            F.max("_end").alias("_end"),
            F.min("room").alias("_room"),
        ),
        by,
    )
    (max_sequence,) = cutoff_lookup.table.select(F.max("_end")).first()
    return (
        cutoff_lookup.attach(blocks_df.filter(F.col(sequence_col) <= max_sequence))
        .filter("_block <= _last_block")
        .withColumn("_turn", position([*by, "_block"], sequence_col))
        .filter("_block < _last_block OR _turn <= _room")
        .select(*rows.columns)
    )


def _with_balanced_ranges(rows: DataFrame, size: int) -> DataFrame:
    """Add `_range`, a bucket index that increases with `_place`.

    The boundaries do not affect the totals. They come from a bounded-size sample, which keeps the
    buckets roughly equal in size even when `_place` is skewed.
    """
    num_buckets = min(size // BLOCK_ROWS + 2, MAX_BLOCKS)
    fraction = min(num_buckets * _SAMPLES_PER_BLOCK / size, 1.0)
    sample = (
        rows.select("_place").sample(fraction, seed=0).toArrow()["_place"].to_numpy()
    )
    bounds = np.sort(sample)[:: len(sample) // num_buckets + 1]
    splits = np.unique([-np.inf, 0.0, *bounds, np.inf]).tolist()
    return Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(
        rows
    )
