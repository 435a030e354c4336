"""Streaming job for the servicing feed, which has late, duplicate and out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanloom.functions import cells
from loanloom.ingest import servicing
from loanloom.schema import LABEL
from loanloom.sinks.outputs import OutputFolder
from loanloom.sinks.versioned import KeyedTable
from loanloom.streaming.feeds import deduplicate_stream
from loanloom.streaming.jobs import StreamJob, idempotent_batch_writer


class LatestStatus(StreamJob):
    """Maintains each loan's latest status, first default time and update count."""

    def __init__(self, spark: SparkSession, output: OutputFolder):
        super().__init__(spark, output)
        self._table = KeyedTable(
            spark, output.location("latest_status"), _aggregate_updates
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        valid_df = feed_df.filter(servicing.is_valid_update()).drop("received_at")
        updates_df = deduplicate_stream(valid_df, "update_id").select(
            "loan_id",
            servicing.build_update_struct().alias("update"),
            F.when(cells.outcome(LABEL) == 1, F.col("status_at")).alias(
                "first_default_at"
            ),
            F.lit(1).cast("long").alias("update_count"),
        )
        return idempotent_batch_writer(
            updates_df, self._table.upserts, self._table.upsert
        )

    def result(self) -> DataFrame:
        return self._table.read().select(
            "loan_id",
            "update.update_id",
            "update.status_at",
            "update.status_text",
            cells.outcome("update.status_text").alias(LABEL),
            "first_default_at",
            "update_count",
        )


def _aggregate_updates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("loan_id").agg(
        F.max("update").alias("update"),
        F.min("first_default_at").alias("first_default_at"),
        F.sum("update_count").alias("update_count"),
    )
