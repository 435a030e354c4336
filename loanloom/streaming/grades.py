"""Incrementally update default rates by grade as exported loans finish, default or recover.

Export records and status updates are both converted to events that set a loan's outcome as of a
timestamp. The state holds the latest event for each exported loan. Each batch retracts the previous
outcomes of the affected loans from the stored counts and adds the new ones. Spark's built-in
streaming aggregations can't do this because they don't expose a key's previous value.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanloom.functions import cells
from loanloom.functions.columns import map_values
from loanloom.ingest.current_loans import get_latest_records
from loanloom.ingest.servicing import is_valid_update
from loanloom.schema import GRADES, LABEL
from loanloom.sinks.outputs import OutputFolder
from loanloom.streaming.jobs import BookJob
from loanloom.tuning import default_settings

# Approximate loans per state key. Each key costs a Python call, which takes milliseconds, far longer
# than merging its loans. The trade-off is that a single update rewrites the key's entire state.
LOANS_PER_STATE_KEY = 1024
# Each row of an Arrow batch may load another key's state, so batch size is capped to bound the loans.
LOANS_PER_ARROW_BATCH = 2_560_000

# A loan's state key must never change. Snapshots without metadata were bucketed with this size.
_UNTRACKED_LOANS_PER_STATE_KEY = 256

_GRADES = [*GRADES, "other"]
_COUNT_COLUMNS = ("loan_count", "finished_count", "default_count")
# Event sort order. Updates have no grade, and win timestamp ties against export records.
_EVENT_COLUMNS = ["loan_id", "at", "is_update", "update_id", "outcome", "grade"]
_NO_OUTCOME = _NO_GRADE = -1


class GradeDefaultRates(BookJob):
    """Maintains counts of loans, finished loans and defaults by grade as status updates arrive."""

    def __init__(self, spark: SparkSession, output: OutputFolder, exports: DataFrame):
        super().__init__(spark, output)
        self._exports = exports

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        max_records = str(LOANS_PER_ARROW_BATCH // LOANS_PER_STATE_KEY)
        with default_settings(
            self.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": max_records}
        ):
            return super().start(stream_df, trigger_interval)

    def _book(self) -> DataFrame:
        grade_to_index = {grade: index for index, grade in enumerate(_GRADES)}
        grade_index = map_values(
            cells.grade_or_other(cells.grade("grade")), grade_to_index
        )
        records = get_latest_records(self._exports, ["grade", LABEL])
        return _to_events(records, "export_date", F.lit(False), F.lit(0), grade_index)

    def _note(self) -> dict:
        return {"loans_per_entry": LOANS_PER_STATE_KEY}

    def _effects(self, stream_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        valid_updates = stream_df.where(is_valid_update())
        update_events = _to_events(
            valid_updates,
            "status_at",
            F.lit(True),
            F.col("update_id"),
            F.lit(_NO_GRADE),
        )
        loans_per_key = self._seed.last_note().get(
            "loans_per_entry", _UNTRACKED_LOANS_PER_STATE_KEY
        )
        num_state_keys = self._seed.latest().count() // loans_per_key + 1
        return _compute_count_deltas(snapshot_df.union(update_events), num_state_keys)

    def _report(
        self, batch_df: DataFrame, previous_reports: list[DataFrame]
    ) -> DataFrame:
        counts = batch_df.withColumn(
            "grade", F.lit(_GRADES)[F.col("grade").cast("int")]
        )
        for report in previous_reports:
            counts = counts.union(report.select("grade", *_COUNT_COLUMNS))
        totals = counts.groupBy("grade").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return totals.withColumn(
            "default_rate", F.try_divide("default_count", "finished_count")
        )


def _to_events(
    df: DataFrame,
    time_col: str,
    is_update: Column,
    update_id: Column,
    grade_index: Column,
) -> DataFrame:
    since_epoch = F.col(time_col).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    epoch_micros = since_epoch.cast("decimal(24, 6)") * 10**6
    fields = (
        F.col("loan_id"),
        epoch_micros,
        is_update,
        update_id,
        cells.outcome(LABEL),
        grade_index,
    )
    events = df.select(
        [field.cast("long").alias(name) for name, field in zip(_EVENT_COLUMNS, fields)]
    )
    return events.fillna(_NO_OUTCOME)


def _compute_count_deltas(events: DataFrame, num_state_keys: int) -> DataFrame:
    """Compute the count deltas for each batch of `events`, with `grade` as an index into `_GRADES`."""

    def get_latest_events(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort(rows.T[::-1])]
        _, group_starts, group_sizes = np.unique(
            rows[:, 0], return_index=True, return_counts=True
        )
        grades = np.maximum.reduceat(rows[:, -1], group_starts)
        return np.column_stack([rows[group_starts + group_sizes - 1, :-1], grades])

    def count_by_grade(loans: np.ndarray) -> np.ndarray:
        outcome, grade = loans[:, -2:].T
        min_outcomes = _NO_OUTCOME, 0, 1
        counts = [
            np.bincount(grade[outcome >= min_outcome], minlength=len(_GRADES))
            for min_outcome in min_outcomes
        ]
        return np.column_stack(counts)

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                get_latest_events(batch.to_numpy()), columns=_EVENT_COLUMNS
            )

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes = state.get[0] if state.exists else b""
        loans = previous_loans = np.frombuffer(state_bytes, np.int64).reshape(
            -1, len(_EVENT_COLUMNS)
        )
        for batch in batches:
            loans = get_latest_events(
                np.vstack([loans, batch[_EVENT_COLUMNS].to_numpy()])
            )
        loans = loans[loans[:, -1] != _NO_GRADE]
        state.update((loans.tobytes(),))
        deltas = np.column_stack(
            [
                range(len(_GRADES)),
                count_by_grade(loans) - count_by_grade(previous_loans),
            ]
        )
        # Spark buffers state updates until a batch of output rows is full, so emit zero deltas too.
        yield pd.DataFrame(deltas, columns=["grade", *_COUNT_COLUMNS])

    # Deduplicate map-side before the shuffle, so a loan with many updates doesn't skew one task.
    output_schema = ", ".join(f"{name} long" for name in ("grade", *_COUNT_COLUMNS))
    return (
        events.mapInPandas(deduplicate_batches, events.schema)
        .withColumn("entry", F.pmod(F.xxhash64("loan_id"), F.lit(num_state_keys)))
        .groupBy("entry")
        .applyInPandasWithState(
            update_state,
            output_schema,
            "loans binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where(" OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS))
    )
