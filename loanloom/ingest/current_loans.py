"""Deduplicate overlapping exports to maintain the latest record for each loan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ingest.cleaning import parse_records
from loanloom.schema import LOAN_COLUMNS
from loanloom.sinks.outputs import OutputFolder
from loanloom.sinks.versioned import KeyedTable, VersionedTable
from loanloom.tuning import CODEGEN_SETTINGS, default_settings
from loanloom.workspace import stage_to_parquet, run_concurrently

# A loan's latest record is the last one when ordered by these columns.
RECENCY_COLUMNS = ("export_date", "row_id")

_RECORD_COLUMNS = ("row_id", "portfolio_id", "export_date")


def get_latest_records(
    exports: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return `RECENCY_COLUMNS` and `columns` from the latest record of each loan.

    `agg_exprs` are computed over all of the loan's records. Using an aggregate lets Spark reduce
    heavily duplicated loans map-side, before the shuffle.
    """
    return (
        exports.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(F.max(F.struct(*RECENCY_COLUMNS, *columns)).alias("record"), *agg_exprs)
        .select("*", "record.*")
        .drop("record")
    )


class CurrentLoans:
    """A persisted table of the latest cleaned record for each loan, including open loans.

    The stored upserts retain every `row_id`, which identifies exactly the records already merged.
    Merges are therefore idempotent, and exports may arrive in parts, out of order or repeatedly.
    """

    def __init__(self, spark: SparkSession, output: OutputFolder):
        self._table = KeyedTable(
            spark, output.location("current_loans"), _merge_records
        )
        self._without_id = VersionedTable(spark, output.location("without_loan_id"))

    def merge(self, exports: DataFrame) -> DataFrame:
        """Upsert new records one export at a time and return the updated table."""
        dates = [
            str(date) for (date,) in exports.select("export_date").distinct().collect()
        ]
        records = (
            parse_records(
                exports.filter("loan_id IS NOT NULL"), ["loan_id", *_RECORD_COLUMNS]
            )
            .withColumn("first_export_date", F.col("export_date"))
            .withColumn("record_count", F.lit(1).cast("long"))
        )
        jobs = {
            "loans": lambda: self._upsert(records, dates),
            "others": lambda: self._set_aside(exports.filter("loan_id IS NULL"), dates),
        }
        with default_settings(exports.sparkSession, CODEGEN_SETTINGS):
            run_concurrently(exports.sparkSession, jobs)
        self._table.compact_if_due()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read()

    def without_loan_id(self) -> DataFrame:
        """Read the raw records that were quarantined because their `loan_id` is null."""
        return self._without_id.read(*self._without_id.versions())

    def _upsert(self, records: DataFrame, dates: Sequence[str]) -> None:
        upserts = self._table.upserts
        # Partition the backlog by export date in one scan, so each upsert reads only its own export.
        new_records = stage_to_parquet(
            _filter_new_records(upserts, records, dates), partition_by="export_date"
        )
        for date in sorted(dates):
            export = new_records.filter(
                F.col("export_date") == F.lit(date).cast("date")
            )
            if not export.isEmpty():
                _append(upserts, export, [date])
        if not upserts.versions():
            _append(upserts, new_records, [])

    def _set_aside(self, records: DataFrame, dates: Sequence[str]) -> None:
        new_records = _filter_new_records(self._without_id, records, dates)
        if not self._without_id.versions() or not new_records.isEmpty():
            _append(self._without_id, new_records, dates)


def _append(table: VersionedTable, records: DataFrame, dates: Sequence[str]) -> None:
    """Commit `records` with metadata that maps each export date to the versions containing it."""
    version = table.next_version()
    versions_by_date = table.last_note()
    updated_entries = {
        date: [*versions_by_date.get(date, []), version] for date in dates
    }
    table.write(records, version, versions_by_date | updated_entries)


def _filter_new_records(
    table: VersionedTable, records: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return the `records` not yet in `table`, reading only row IDs from the versions for `dates`."""
    versions_by_date = table.last_note()
    versions = {version for date in dates for version in versions_by_date.get(date, [])}
    if not versions:
        return records
    return records.join(table.read(*versions), "row_id", "left_anti").select(
        records.columns
    )


def _merge_records(loans: DataFrame) -> DataFrame:
    latest_records = get_latest_records(
        loans,
        ["portfolio_id", *LOAN_COLUMNS],
        F.min("first_export_date").alias("first_export_date"),
        F.sum("record_count").alias("record_count"),
    )
    return latest_records.select(
        "loan_id", *_RECORD_COLUMNS, "first_export_date", "record_count", *LOAN_COLUMNS
    )
