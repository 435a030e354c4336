"""Keep the outcomes of exported loans up to date from the servicing feed.

Export records and status updates are both mapped to rows of `loan_id`, `record` and `update`, with
one of the two structs null. Both structs sort by recency, so a loan's state is the maximum of each,
which makes merging order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.columns import map_values
from loanloom.ingest.current_loans import RECENCY_COLUMNS
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.schema import LABEL, TABLES
from loanloom.sinks.outputs import OutputFolder
from loanloom.sinks.versioned import KeyedTable, VersionedTable

# Maps each status text to its repayment stage.
STAGE_BY_STATUS = {
    "Issued": "current",
    "Current": "current",
    "In Grace Period": "grace",
    "Late (16-30 days)": "late",
    "Late (31-120 days)": "very_late",
    "Default": "lost",
    "Charged Off": "lost",
    "Does not meet the credit policy. Status:Charged Off": "lost",
    "Fully Paid": "paid",
    "Does not meet the credit policy. Status:Fully Paid": "paid",
}
OPEN_STATUSES = tuple(
    status for status, stage in STAGE_BY_STATUS.items() if stage in ("current", "grace")
)

_RECORD_TYPE = (
    "struct<export_date: date, row_id: bigint, grade: string, status_text: string>"
)
_UPDATE_TYPE = (
    "struct<status_at: timestamp_ntz, update_id: bigint, status_text: string>"
)


def is_valid_update() -> Column:
    """Return whether a status update has a loan ID, a timestamp and a status."""
    return (
        F.isnotnull("loan_id")
        & F.isnotnull("status_at")
        & ~cells.is_missing_value(LABEL)
    )


def build_update_struct() -> Column:
    """Build the `update` struct from a valid status update."""
    return F.struct(
        "status_at", "update_id", cells.trim_whitespace(LABEL).alias("status_text")
    )


def exports_to_states(exports: DataFrame) -> DataFrame:
    """Convert export records to state rows, dropping those without a loan ID."""
    return exports.filter("loan_id IS NOT NULL").select(
        "loan_id",
        F.struct(
            *RECENCY_COLUMNS, "grade", cells.text(LABEL).alias("status_text")
        ).alias("record"),
        F.lit(None).cast(_UPDATE_TYPE).alias("update"),
    )


def updates_to_states(updates: DataFrame) -> DataFrame:
    """Convert status updates to state rows. `update` is null for invalid ones."""
    return updates.select(
        "loan_id",
        F.lit(None).cast(_RECORD_TYPE).alias("record"),
        F.when(is_valid_update(), build_update_struct()).alias("update"),
    )


def fold_states(states: DataFrame) -> DataFrame:
    """Aggregate to one row per loan, with its latest record and its latest update."""
    latest_exprs = [F.max(name).alias(name) for name in ("record", "update")]
    return states.groupBy("loan_id").agg(*latest_exprs)


def compute_current_states(exports: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each loan's latest state from the full tables, without persisting it."""
    return fold_states(exports_to_states(exports).union(updates_to_states(updates)))


def resolve_status(update: Column) -> Column:
    """Return the status text of a loan's `update`, or of its `record` if that is null or stale."""
    return F.coalesce(_null_if_stale(update)["status_text"], "record.status_text")


def compute_roll_rates(exports: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute loan counts and roll rates from the stage at last export to the current stage."""
    from_stage_total = F.sum("loan_count").over(Window.partitionBy("from_stage"))
    return (
        compute_current_states(exports, updates)
        .filter("record IS NOT NULL")
        .groupBy(
            map_values("record.status_text", STAGE_BY_STATUS, "other").alias(
                "from_stage"
            ),
            map_values(resolve_status(F.col("update")), STAGE_BY_STATUS, "other").alias(
                "to_stage"
            ),
        )
        .agg(F.count("*").alias("loan_count"))
        .withColumn("roll_rate", F.col("loan_count") / from_stage_total)
    )


def outcomes(states: DataFrame) -> DataFrame:
    """Return each exported loan's current status and label, and its label at the last export.

    `states` is the output of `fold_states`.
    """
    fresh_update = _null_if_stale(F.col("update"))
    status = resolve_status(F.col("update"))
    return states.filter("record IS NOT NULL").select(
        "loan_id",
        fresh_update["update_id"].alias("update_id"),
        status.alias("status_text"),
        F.coalesce(fresh_update["status_at"].cast("date"), "record.export_date").alias(
            "status_date"
        ),
        cells.outcome(status).alias(LABEL),
        cells.outcome("record.status_text").alias("export_loan_status"),
    )


class LoanStatuses:
    """Persisted table of each loan's latest export record and latest update.

    An update that arrives before its loan's first export is stored, but the loan is left out of the
    results until it is exported.
    """

    def __init__(self, spark: SparkSession, output: OutputFolder):
        self._table = KeyedTable(spark, output.location("loan_statuses"), fold_states)
        self._unmatched = VersionedTable(spark, output.location("unmatched_updates"))

    def refresh(self, exports: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert exports and status updates, old or new, and return every exported loan's status.

        Updates with a null or unknown loan ID are quarantined, the latter until their loan is
        exported. Rows that change nothing cause no writes.
        """
        self._table.merge(exports_to_states(exports).union(updates_to_states(updates)))
        self._table.compact_if_due()
        states = self._table.read()

        candidate_updates = updates.select(*TABLES["status_updates"])
        if self._unmatched.versions():
            candidate_updates = candidate_updates.union(self._unmatched.latest())
        unmatched_ids = SkewAwareLookup.stored(
            states.filter("record IS NULL").select("loan_id"), ["loan_id"]
        )
        self._unmatched.revise(
            unmatched_ids.attach(candidate_updates, "left_semi").distinct()
        )
        return outcomes(states)

    def unmatched_updates(self) -> DataFrame:
        """Return the quarantined updates that match no exported loan."""
        return self._unmatched.latest()


def _null_if_stale(update: Column) -> Column:
    """Return a loan's latest `update`, or null if it predates the export, which already reflects it.

    If the latest update is stale, so are all earlier ones, so only the latest needs to be stored.
    """
    return F.when(
        update["status_at"].cast("date") >= F.col("record.export_date"), update
    )
