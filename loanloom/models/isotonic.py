"""Probability calibration by isotonic regression of historical outcomes on model scores.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until their default rates are
strictly increasing. Merge order does not matter, so each task first pools its own range partition
of the sorted scores. The remaining rates in a partition are increasing ratios of integers, and n
loans allow only about n^(2/3) of those. A single final task per model is therefore enough,
regardless of the number of distinct scores. MLlib would only fit one model at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.decisions.pricing import Policy, join_loans
from loanloom.functions import risk
from loanloom.functions.numeric import clip
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.schema import MODEL_KEY
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import stage_to_parquet

FIT_CUTOFF_DATE = "2018-01-01"

# Number of bins over [0, 1] for the range join. Each bin holds the few segments that overlap it.
_NUM_BINS = 1024
# Default rates often fall exactly on a tier boundary, so round off float error before tiering.
_TIER_DIGITS = 9


@dataclass(frozen=True)
class IsotonicMapping:
    """Per-model mapping from raw scores to calibrated probabilities.

    Each row of `pools` is a score range (`low` to `high`) with its `loans` and `defaults` counts.
    """

    pools: DataFrame

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Self:
        """Fit on `model_name`, `default_prob` (must not be missing) and `actual_default`."""

        def pool_adjacent_violators(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pools = []
            for batch in batches:
                for model, low, high, loans, defaults in zip(
                    *batch.to_pydict().values()
                ):
                    while pools and pools[-1][0] == model:
                        _, prev_low, _, prev_loans, prev_defaults = pools[-1]
                        if prev_defaults * loans < defaults * prev_loans:
                            break
                        pools.pop()
                        low, loans = prev_low, loans + prev_loans
                        defaults += prev_defaults
                    pools.append((model, low, high, loans, defaults))
            if pools:
                yield pa.record_batch(
                    [list(column) for column in zip(*pools)], batch.schema
                )

        score = F.col("default_prob")
        counts_df = scored_df.groupBy(
            *MODEL_KEY, score.alias("low"), score.alias("high")
        ).agg(F.count("*").alias("loans"), F.sum("actual_default").alias("defaults"))
        partial_pools_df = counts_df.orderBy(*MODEL_KEY, "low").mapInArrow(
            pool_adjacent_violators, counts_df.schema
        )
        by_model_df = partial_pools_df.repartition(*MODEL_KEY).sortWithinPartitions(
            *MODEL_KEY, "low"
        )
        return cls(by_model_df.mapInArrow(pool_adjacent_violators, counts_df.schema))

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add `calibrated_prob`, interpolating linearly between pools.

        It is constant within a pool and outside the fitted range, and null for a model with no pools.
        """
        score = F.col("default_prob")
        start = F.col("_start")
        end = F.col("_end")
        fraction = F.when(F.col("_from") == F.col("_to"), 0).otherwise(
            (score - start) / (end - start)
        )
        segment_lookup = SkewAwareLookup.of(self._segments(), [*MODEL_KEY, "_cell"])
        return (
            segment_lookup.attach(scored_df.withColumn("_cell", _cell(score)))
            .filter(start.isNull() | ((start <= score) & (score < end)))
            .withColumn(
                "calibrated_prob",
                F.col("_from") + fraction * (F.col("_to") - F.col("_from")),
            )
            .select(*scored_df.columns, "calibrated_prob")
        )

    def save(self, output: OutputFolder) -> None:
        """Write the `score_mapping` table."""
        output.table("score_mapping", self.pools)

    @classmethod
    def load(cls, spark: SparkSession, folder: OutputFolder) -> Self:
        """Load a mapping written by `save`."""
        return cls(spark.read.parquet(folder.location("score_mapping")))

    def _segments(self) -> DataFrame:
        """Return the linear segments of each model's curve, with one row per overlapping bin."""
        rate = F.col("defaults") / F.col("loans")
        window = Window.partitionBy(*MODEL_KEY).orderBy("low")
        is_first_pool = F.row_number().over(window) == 1
        pools_df = self.pools.withColumns(
            {
                "rate": rate,
                "start": F.when(is_first_pool, -math.inf).otherwise(F.col("low")),
                "next_low": F.lead("low", default=math.inf).over(window),
                "next_rate": F.coalesce(F.lead(rate).over(window), rate),
            }
        )
        flat_cols = ("start", "high", "rate", "rate")
        sloped_cols = ("high", "next_low", "rate", "next_rate")
        segments = F.stack(F.lit(2), *flat_cols, *sloped_cols).alias(
            "_start", "_end", "_from", "_to"
        )
        bins = F.sequence(_cell(F.col("_start")), _cell(F.col("_end")))
        return (
            pools_df.select(*MODEL_KEY, segments)
            .filter("_start < _end")
            .withColumn("_cell", F.explode(bins))
        )


def recalibrate(
    scores_df: DataFrame,
    loans_df: DataFrame,
    output: OutputFolder,
    fit_before: str = FIT_CUTOFF_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Fit and save each model's mapping on loans issued before `fit_before`, then apply it to all.

    Writes and returns `recalibrated_scores`, tiered and priced by the calibrated probability.
    Scores that are missing or have no matching loan are dropped.
    """
    is_before_cutoff = F.coalesce(
        F.col("issue_date") < F.lit(fit_before).cast("date"), F.lit(False)
    )
    matched_df = join_loans(scores_df, loans_df).filter("default_prob IS NOT NULL")
    base_cols = ("loan_id", *MODEL_KEY, "in_fit", "default_prob")
    matched_df = stage_to_parquet(
        matched_df.withColumn("in_fit", is_before_cutoff).select(
            *base_cols, "actual_default", "loan_amnt"
        )
    )
    IsotonicMapping.fit(matched_df.filter("in_fit")).save(output)

    calibrated_prob = F.col("calibrated_prob")
    tier = risk.risk_tier(
        F.round(calibrated_prob, _TIER_DIGITS), policy.low_limit, policy.medium_limit
    )
    loss = risk.expected_loss(calibrated_prob, 1 - policy.recovery_rate)
    calibrated_df = IsotonicMapping.load(scores_df.sparkSession, output).apply(
        matched_df
    )
    result_df = calibrated_df.select(
        *base_cols, calibrated_prob, tier.alias("risk_tier"), loss.alias("el")
    )
    return output.table("recalibrated_scores", result_df)


def _cell(score: Column) -> Column:
    return F.floor(clip(score, 0, 1) * _NUM_BINS)
