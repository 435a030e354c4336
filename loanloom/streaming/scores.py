"""Incrementally update the approval threshold sweep as scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.decisions import pricing, thresholds
from loanloom.decisions.pricing import Policy
from loanloom.decisions.thresholds import SWEEP_COLUMNS, ThresholdGrid
from loanloom.schema import LABEL, MODEL_KEY
from loanloom.sinks.outputs import OutputFolder
from loanloom.streaming.jobs import BookJob
from loanloom.workspace import ROWS_PER_TASK

# Approximate loans per state key. Loans are bucketed because each key costs four RocksDB calls.
# Each score reads its whole bucket, so buckets are sized to fit in one 4 KB RocksDB block.
LOANS_PER_STATE_KEY = 32

_PRICING_COLUMNS = ("loan_id", "loan_amnt", "int_rate", "term", LABEL)


class LiveSweep(BookJob):
    """Maintains each model's threshold sweep over all scores so far, flagging the optimal threshold.

    Scores are matched to loans through a stream-stream join. Each batch's sweep is then merged into
    the stored one, so neither earlier scores nor unrelated state keys are read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: OutputFolder,
        loans: DataFrame,
        policy: Policy = Policy(),
        grid: ThresholdGrid = ThresholdGrid(),
    ):
        super().__init__(spark, output)
        self._loans = loans
        self._policy = policy
        self._grid = grid

    def result(self) -> DataFrame:
        return super().result().select(*MODEL_KEY, *SWEEP_COLUMNS, "is_optimal")

    def _book(self) -> DataFrame:
        """Return one row per state key (`entry`), with the key count and an array per pricing column."""
        num_loans = self._loans.count()
        num_state_keys = num_loans // LOANS_PER_STATE_KEY + 1
        array_cols = (f"loans.{name}" for name in _PRICING_COLUMNS)
        return (
            _with_state_key(self._loans.select(*_PRICING_COLUMNS), num_state_keys)
            .repartition(num_loans // ROWS_PER_TASK + 1, "entry")
            .groupBy("entry")
            .agg(F.collect_list(F.struct(*_PRICING_COLUMNS)).alias("loans"))
            .select("entry", F.lit(num_state_keys).alias("entries"), *array_cols)
        )

    def _effects(self, stream_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        scores = stream_df.select("loan_id", *MODEL_KEY, "default_prob")
        # A query's state key can't change, so jobs started with per-loan keys keep using them.
        if "entry" not in snapshot_df.columns:
            return pricing.join_loans(scores, snapshot_df)

        (num_state_keys,) = self._seed.latest().select("entries").first() or (1,)
        scores = _with_state_key(scores, num_state_keys).withColumnRenamed(
            "loan_id", "scored_id"
        )
        joined = pricing.join_loans(scores, snapshot_df.drop("entries"), on="entry")
        array_cols = joined.drop(*scores.columns).columns
        return (
            joined.select("*", F.posexplode("loan_id").alias("place", "listed_id"))
            .filter("listed_id = scored_id")
            .select(
                *MODEL_KEY,
                "default_prob",
                *(F.get(name, "place").alias(name) for name in array_cols),
            )
        )

    def _report(
        self, batch_df: DataFrame, previous_reports: list[DataFrame]
    ) -> DataFrame:
        sweep = thresholds.sweep(
            pricing.price(batch_df, self._policy), MODEL_KEY, self._grid
        )
        return thresholds.mark_optimal(
            thresholds.merge_sweeps([sweep, *previous_reports])
        )


def _with_state_key(df: DataFrame, num_state_keys: int) -> DataFrame:
    """Drop rows with a null `loan_id` and add its hash bucket as the state key, `entry`."""
    state_key = F.pmod(F.xxhash64(F.col("loan_id").cast("long")), F.lit(num_state_keys))
    return df.filter("loan_id IS NOT NULL").withColumn("entry", state_key)
