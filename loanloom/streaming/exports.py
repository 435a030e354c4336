"""Streaming job that cleans incoming export records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanloom.ingest.cleaning import parse_records
from loanloom.schema import LABEL, LOAN_COLUMNS
from loanloom.streaming.jobs import StreamJob

_RECORD_ID_COLUMNS = ("row_id", "portfolio_id", "export_date", "loan_id")


class ExportCleaning(StreamJob):
    """Appends finished loans to one table, and all other records to another.

    Both tables are partitions of a single file sink and share its commit log, so after any
    interruption each record is either in exactly one of them or still unprocessed.
    """

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        raw_df = stream_df.withColumn("raw_status", F.col(LABEL))
        partition_value = F.when(F.isnull(LABEL), "set_aside").otherwise("loans")
        records = parse_records(raw_df, [*_RECORD_ID_COLUMNS, "raw_status"]).withColumn(
            "kind", partition_value
        )
        return self._append(records, "records").partitionBy("kind")

    def result(self) -> DataFrame:
        return self._table("loans").select(*_RECORD_ID_COLUMNS, *LOAN_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the unlabeled records with their raw status."""
        return self._table("set_aside").drop("kind", LABEL)

    def _table(self, name: str) -> DataFrame:
        return self._stored("records").filter(F.col("kind") == name)
