"""Loan status history as validity periods (SCD Type 2), for point-in-time outcome lookups.

An export record is an observation at the start of its export date, and an update is one at its own
timestamp. All observations are stored, so late-arriving data just recomputes its loan's periods.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.operators.running import totals_by_block
from loanloom.schema import LABEL
from loanloom.sinks.outputs import OutputFolder
from loanloom.sinks.versioned import COMPACTED_METADATA, KeyedTable, VersionedTable
from loanloom.tuning import default_settings, narrow_row_settings
from loanloom.workspace import stage_to_parquet, run_concurrently


class StatusHistory:
    """Persisted status periods of all exported loans, and the observations they derive from."""

    def __init__(self, spark: SparkSession, output: OutputFolder):
        self._observations = KeyedTable(
            spark, output.location("observations"), _deduplicate_observations
        )
        self._periods = KeyedTable(
            spark, output.location("status_periods"), _filter_latest_versions
        )
        self._ignored = VersionedTable(spark, output.location("ignored_observations"))

    def merge(self, exports: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert export records and status updates, old or new, and return all `periods`.

        Periods are recomputed only for loans with a new observation. Duplicates cause no writes.
        """
        spark = exports.sparkSession
        row_count = exports.count() + updates.count()
        if versions := self._observations.upserts.versions():
            row_count += self._observations.upserts.read(*versions).count()
        with default_settings(spark, narrow_row_settings(spark, row_count)):
            self._merge(exports, updates)
        return self.periods()

    def periods(self) -> DataFrame:
        """Return one row per loan and period. `valid_to` is null for a loan's current period."""
        return self._periods.read().drop("edition")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the period in effect at `timestamp` for each loan observed by then."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_ended = F.coalesce(F.col("valid_to") <= as_of_ts, F.lit(False))
        return self.periods().filter((F.col("valid_from") <= as_of_ts) & ~has_ended)

    def ignored(self) -> DataFrame:
        """Return observations with no loan ID, timestamp or status, or for an unknown loan."""
        return self._ignored.latest()

    def _merge(self, exports: DataFrame, updates: DataFrame) -> None:
        incoming_df = _to_observations(
            exports, "export_date", "row_id", is_update=False
        ).union(_to_observations(updates, "status_at", "update_id", is_update=True))
        report = F.when(
            F.isnotnull("status_text"), F.struct("is_update", "id", "status_text")
        )
        value_columns = report.alias("report"), (~F.col("is_update")).alias("exported")
        keyed_df = incoming_df.dropna(subset=["loan_id", "at"])
        self._observations.merge(keyed_df.select("loan_id", "at", *value_columns))
        self._observations.compact_if_due()

        stored_df = self._observations.read()
        exported_ids = stage_to_parquet(
            stored_df.filter("exported").select("loan_id").distinct()
        )
        jobs = {
            "periods": lambda: self._catch_up(stored_df, exported_ids),
            "ignored": lambda: self._set_aside(incoming_df, exported_ids),
        }
        run_concurrently(exports.sparkSession, jobs)

    def _catch_up(self, stored_df: DataFrame, exported_ids: DataFrame) -> None:
        """Recompute periods for the loans in all unprocessed observation upserts."""
        observation_upserts = self._observations.upserts
        period_upserts = self._periods.upserts
        pending = [
            v
            for v in observation_upserts.versions()
            if v >= period_upserts.next_version()
        ]
        if not pending:
            return
        if period_upserts.versions():
            exported_ids = stage_to_parquet(
                exported_ids.intersect(
                    observation_upserts.read(*pending).select("loan_id")
                )
            )
        reported_df = stored_df.filter("report IS NOT NULL").join(
            exported_ids, "loan_id", "left_semi"
        )
        periods = _periods(reported_df).withColumn("edition", F.lit(pending[-1]))
        period_upserts.write(periods, pending[-1], COMPACTED_METADATA)
        self._periods.compact_if_due()

    def _set_aside(self, observations: DataFrame, exported_ids: DataFrame) -> None:
        if self._ignored.versions():
            observations = observations.union(self._ignored.latest())
        is_complete = (
            F.isnotnull("loan_id") & F.isnotnull("at") & F.isnotnull("status_text")
        )
        valid_updates = observations.filter(is_complete & F.col("is_update"))
        unmatched_updates = valid_updates.join(exported_ids, "loan_id", "left_anti")
        self._ignored.revise(
            observations.filter(~is_complete).union(unmatched_updates).distinct()
        )


def _to_observations(
    rows: DataFrame, time_col: str, id_col: str, is_update: bool
) -> DataFrame:
    return rows.select(
        "loan_id",
        F.col(time_col).cast("timestamp_ntz").alias("at"),
        F.lit(is_update).alias("is_update"),
        F.col(id_col).alias("id"),
        cells.text(LABEL).alias("status_text"),
    )


def _deduplicate_observations(rows: DataFrame) -> DataFrame:
    """Keep the highest-priority `report` per loan and timestamp, and whether it was exported then."""
    max_exprs = (F.max(name).alias(name) for name in ("report", "exported"))
    return rows.groupBy("loan_id", "at").agg(*max_exprs)


def _filter_latest_versions(periods: DataFrame) -> DataFrame:
    latest_versions = periods.groupBy("loan_id").agg(F.max("edition").alias("edition"))
    return periods.join(latest_versions, ["loan_id", "edition"], "left_semi").select(
        periods.columns
    )


def _periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations with the same status into periods (gaps and islands).

    Windows are partitioned by loan and day rather than by loan alone. A reverse-chronological pass
    finds the first observation of each period and counts the observations from there onward.
    """
    day = F.unix_date(F.col("at").cast("date"))
    reports = observations.select(
        "loan_id",
        "at",
        "report.status_text",
        F.lit(1).alias("left"),
        _interval_to_epoch().alias("back"),
    )
    # Stage first, or the windows would reuse the few partitions of the preceding join on loan_id.
    reports = stage_to_parquet(reports)
    period_starts = (
        totals_by_block(
            reports, ["loan_id"], -day, ["back"], ["left"], peek="status_text"
        )
        .filter("next IS DISTINCT FROM status_text")
        .select("loan_id", "at", "status_text", F.col("left_running").alias("left"))
    )
    period_starts = stage_to_parquet(period_starts).withColumn("period", F.lit(1))
    numbered_df = totals_by_block(
        period_starts, ["loan_id"], day, ["at"], ["period"], F.struct("at", "left")
    )
    return numbered_df.select(
        "loan_id",
        F.col("period_running").cast("int").alias("period_no"),
        "status_text",
        cells.outcome("status_text").alias(LABEL),
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        (F.col("left") - F.zeroifnull("next.left")).alias("observation_count"),
    )


def _interval_to_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") - F.col("at")
