"""Data mixing with source weights that vary over training, using only built-in Spark functions.

Training time runs from 0 to 1. The integral of a source's weight schedule determines its target
word count, and the cumulative integral gives the number of words due at any time. Each source's
documents are queued in a seeded random order, repeated for every epoch. A document's position is
the time at which its middle word is due, and all documents are range-sorted by that position.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column
from loanloom.llm.staging import (
    StagingArea,
    columns_except,
    unique_column_name,
    ensure_unique_key,
)
from loanloom.operators.running import BLOCK_ROWS, totals_by_block

# The (time, weight) knots of a piecewise linear function. Times increase from 0 to 1, and repeating
# a time creates a step.
Schedule = Sequence[tuple[float, float]]

# Decreasing, increasing and peaking midway, with mean weights of 3, 1 and 2.
STANDARD_SCHEDULES: Sequence[Schedule] = (
    ((0.0, 4.0), (1.0, 2.0)),
    ((0.0, 0.5), (1.0, 1.5)),
    ((0.0, 1.0), (0.5, 3.0), (1.0, 1.0)),
)
# The mix size as a multiple of the corpus word count, and the epoch limit per source.
BUDGET = 1.5
MAX_EPOCHS = 2.0

# Running totals are computed in blocks. These bound the log2 of the block count per source.
_LEAST_BLOCK_BITS, _MOST_BLOCK_BITS = 8, 20
_ADDED_COLUMNS = ("epoch", "position")


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    num_words = F.regexp_count(column(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.zeroifnull(num_words).cast("long")


def create_schedule_table(
    spark: SparkSession, schedules: Mapping[str | None, Schedule]
) -> DataFrame:
    """Create a DataFrame of `source` and `schedule` from the given mapping."""
    rows = (
        F.struct(
            F.lit(source).cast("string").alias("source"),
            _schedule_literal(knots).alias("schedule"),
        )
        for source, knots in schedules.items()
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


@dataclass(frozen=True)
class Curriculum:
    """A sampling plan for a training data mix.

    `sources` lists each `source` with its `source_size` and `target` in words. `readings` has one
    row per row of `docs`, with `doc_id`, `size`, `source_size`, `target`, and the `positions` at
    which the document is sampled, one per epoch that includes it.
    """

    docs: DataFrame
    key: str
    sources: DataFrame
    readings: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        schedules: DataFrame | Sequence[Schedule] = STANDARD_SCHEDULES,
        budget: float = BUDGET,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
    ) -> Self:
        """Plan the data mix for `docs`, which must have `doc_id`, `source` and `text` columns.

        `schedules` is either a table in the format of `create_schedule_table`, or a short sequence
        of schedules assigned round-robin to the sources in code point order, nulls last. A total of
        `budget` times the corpus word count is allocated in proportion to the schedule integrals.
        Any allocation beyond `max_epochs` of a source is redistributed to the others. Documents are
        never split, so a source misses its target by at most half a document.

        A null source is treated like any other, and a source without a schedule contributes
        nothing. Null or blank texts are never sampled. Every row is a separate document, even if
        its `doc_id` is null or duplicated. Empty input gives an empty plan. The plan is
        deterministic.
        """
        docs, key = ensure_unique_key(docs)
        size = word_count("text").alias("size")
        with StagingArea(docs.sparkSession) as staging:
            doc_sizes, num_docs = staging.counted(
                docs.select(
                    F.col(key).alias("row"),
                    "doc_id",
                    F.col("source").cast("string"),
                    size,
                )
            )
            sources = staging.write(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
            if not isinstance(schedules, DataFrame):
                schedules = _assign_schedules_round_robin(staging, sources, schedules)
            weighted_sources = staging.write(
                _integrate_schedules(_join_on_source(sources, schedules))
            )
            sources = staging.kept(
                staging.write(_allocate_targets(weighted_sources, budget, max_epochs))
            )
            queued_docs = _join_on_source(
                _add_queue_midpoints(doc_sizes, num_docs, seed), sources
            )
            positions = _positions(max_epochs).alias("positions")
            doc_positions = queued_docs.select(
                "row", "doc_id", "size", "source_size", "target", positions
            )
            doc_positions = staging.kept(staging.write(doc_positions))
        return cls(
            docs, key, sources.select("source", "source_size", "target"), doc_positions
        )

    def order(self) -> DataFrame:
        """Return `doc_id`, `size`, `epoch` and `position` for every sample, sorted by position."""
        return self._in_order().drop("row")

    def usage(self) -> DataFrame:
        """Return sampling statistics for each row of `docs`.

        The result has `doc_id`, `size`, `source_size`, `target`, the words `taken` across all
        epochs, and the `first_position` and `first_turn` of the document's first sample.
        `first_turn` is the one-based rank among all samples in training order. Both are null for a
        document that is never sampled.
        """
        with StagingArea(self.docs.sparkSession) as staging:
            samples = _add_row_numbers(
                staging, self._in_order().select("row", "size", "position")
            )
            sample_stats = samples.groupBy("row").agg(
                F.sum("size").alias("taken"),
                F.min("position").alias("first_position"),
                F.min("turn").alias("first_turn"),
            )
            usage = self.readings.drop("positions").join(sample_stats, "row", "left")
            return staging.kept(staging.write(usage.fillna(0, "taken").drop("row")))

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per time a document is sampled, in position order.

        The result has the input columns plus `epoch` and `position`, which replace any existing
        columns with those names.
        """
        join_key = unique_column_name(self.docs, "_read")
        samples = self.readings.select(
            F.col("row").alias(join_key), _explode_positions()
        )
        docs = self.docs.select(columns_except(self.docs, *_ADDED_COLUMNS))
        mixed_docs = docs.join(samples, F.col(self.key) == F.col(join_key))
        mixed_docs = mixed_docs.orderBy("position", join_key, "epoch").drop(join_key)
        return mixed_docs if self.key == "doc_id" else mixed_docs.drop(self.key)

    def _in_order(self) -> DataFrame:
        samples = self.readings.select("row", "doc_id", "size", _explode_positions())
        return samples.orderBy("position", "row", "epoch")


def _explode_positions() -> Column:
    return F.posexplode("positions").alias(*_ADDED_COLUMNS)


def _schedule_literal(schedule: Schedule) -> Column:
    times, weights = zip(*schedule)
    if (
        times[0] != 0
        or times[-1] != 1
        or list(times) != sorted(times)
        or min(weights) < 0
    ):
        raise ValueError(
            f"a schedule needs times from 0 to 1 and no negative weight: {schedule}"
        )
    knots = (
        F.struct(F.lit(float(time)), F.lit(float(weight))) for time, weight in schedule
    )
    return F.array(*knots).cast("array<struct<time: double, weight: double>>")


def _join_on_source(df: DataFrame, source_attrs: DataFrame) -> DataFrame:
    """Null-safe left join on `source`. Spark splits a skewed source across many tasks."""
    join_condition = F.col("source").eqNullSafe(F.col("_source"))
    return df.join(
        source_attrs.withColumnRenamed("source", "_source"), join_condition, "left"
    ).drop("_source")


def _add_row_numbers(staging: StagingArea, sorted_df: DataFrame) -> DataFrame:
    """Add a one-based row number, `turn`. Rows are materialized first to pin partition ranges."""
    order_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    staged_df = staging.write(sorted_df.withColumns(order_cols)).withColumn(
        "turn", F.lit(1)
    )
    numbered_df = totals_by_block(staged_df, [], F.col("part"), ["place"], ["turn"])
    return numbered_df.select(*sorted_df.columns, F.col("turn_running").alias("turn"))


def _assign_schedules_round_robin(
    staging: StagingArea, sources: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign `schedules` round-robin to the sorted sources. Scales to any number of sources."""
    numbered_df = _add_row_numbers(
        staging, sources.select("source").orderBy(F.asc_nulls_last("source"))
    )
    schedule_idx = ((F.col("turn") - 1) % len(schedules)).cast("int")
    return numbered_df.select(
        "source",
        F.array(*map(_schedule_literal, schedules))[schedule_idx].alias("schedule"),
    )


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add each schedule's integral as `weight`, along with its `segments` of positive area.

    Each segment stores the cumulative area of the preceding segments in `before`.
    """

    def build_segment(knot: Column, index: Column) -> Column:
        next_knot = F.col("schedule")[index + 1]
        width = next_knot["time"] - knot["time"]
        return F.struct(
            knot["time"].alias("start"),
            knot["weight"].alias("height"),
            F.try_divide(next_knot["weight"] - knot["weight"], width).alias("slope"),
            (width * (knot["weight"] + next_knot["weight"]) / 2).alias("area"),
        )

    def sum_areas(segments: Column) -> Column:
        return F.aggregate(
            segments, F.lit(0.0), lambda acc, segment: acc + segment["area"]
        )

    def add_preceding_area(segment: Column, index: Column) -> Column:
        return segment.withField("before", sum_areas(F.slice("segments", 1, index)))

    segments = F.transform(
        F.slice("schedule", 1, F.array_size("schedule") - 1), build_segment
    )
    return sources.withColumn(
        "segments", F.filter(segments, lambda segment: segment["area"] > 0)
    ).select(
        "source",
        "source_size",
        F.transform("segments", add_preceding_area).alias("segments"),
        F.zeroifnull(sum_areas(F.col("segments"))).alias("weight"),
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until no new source is capped."""
    max_words = max_epochs * F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_words, words_per_weight * F.col("weight"))
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _add_queue_midpoints(doc_sizes: DataFrame, num_docs: int, seed: int) -> DataFrame:
    """Add `middle`, the word offset of each document's midpoint in its source's shuffled queue."""
    block_bits = min(
        max((num_docs // BLOCK_ROWS).bit_length(), _LEAST_BLOCK_BITS), _MOST_BLOCK_BITS
    )
    hashed_df = doc_sizes.withColumn(
        "ticket", F.xxhash64(F.col("row").cast("long"), F.lit(seed))
    )
    block = F.shiftright("ticket", 64 - block_bits)
    running_totals = totals_by_block(
        hashed_df, ["source"], block, ["ticket", "row"], ["size"]
    )
    midpoint = F.col("size_running") - F.col("size") / 2
    return running_totals.select(*doc_sizes.columns, midpoint.alias("middle"))


def _positions(max_epochs: float) -> Column:
    """Return a document's scheduled times, one per epoch that falls within its source's target."""
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    areas = F.transform(
        sampled_offsets, lambda offset: offset / F.col("target") * F.col("weight")
    )
    return F.transform(areas, _invert_schedule)


def _invert_schedule(area: Column) -> Column:
    """Return the time at which the schedule's integral reaches `area`, which must be positive."""
    segment = F.element_at(F.filter("segments", lambda seg: seg["before"] < area), -1)
    remaining = area - segment["before"]
    height = segment["height"]
    # Solve height * t + slope * t**2 / 2 = remaining, in a form that also holds for zero slope.
    final_height = F.sqrt(
        F.greatest(height * height + 2 * segment["slope"] * remaining, F.lit(0.0))
    )
    return segment["start"] + 2 * remaining / (height + final_height)
