"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once writes.

No job uses a watermark. Rows can arrive weeks late and must still be counted, so deduplication keys
and running totals are retained indefinitely in RocksDB on the executors, backed by the checkpoint.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loanloom.sinks.outputs import OutputFolder
from loanloom.sinks.versioned import VersionedTable
from loanloom.tuning import default_settings, stream_settings


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, output: OutputFolder):
        self.spark = spark
        self.output = output
        self._schemas: dict[str, StructType] = {}

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform `stream_df` and return a writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval` (e.g. "1 minute"), or `availableNow` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint = self.output.location("checkpoint")
        with default_settings(self.spark, stream_settings(self.spark)):
            return (
                self._writer(stream_df)
                .trigger(**trigger)
                .start(checkpointLocation=checkpoint)
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _append(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends `df` to a Parquet table, exactly once via its commit log."""
        self._schemas[table] = df.schema
        return df.writeStream.format("parquet").option(
            "path", self.output.location(table)
        )

    def _stored(self, table: str) -> DataFrame:
        """Read the rows appended so far. The schema can't be inferred while the table is empty."""
        schema = self._schemas.get(table)
        return self.spark.read.load(self.output.location(table), "parquet", schema)


class ReportJob(StreamJob):
    """A job that maintains a small running aggregate and publishes a `report` after each batch."""

    def __init__(self, spark: SparkSession, output: OutputFolder):
        super().__init__(spark, output)
        self._reports = VersionedTable(spark, output.location("report"))

    @abstractmethod
    def _totals(self, stream_df: DataFrame) -> DataFrame:
        """Return a low-cardinality streaming aggregate of `stream_df`."""

    @abstractmethod
    def _report(self, totals: DataFrame) -> DataFrame:
        """Build the report from the running totals."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def publish_report(totals: DataFrame, batch_id: int) -> None:
            self._reports.publish(self._report(totals), batch_id)

        return idempotent_batch_writer(
            self._totals(stream_df), self._reports, publish_report
        ).outputMode("complete")

    def result(self) -> DataFrame:
        return self._reports.latest()


class BookJob(StreamJob):
    """A job that evaluates a stream against a static loan snapshot and updates totals incrementally.

    The snapshot is taken on the first start only. It is loaded into the state store with the first
    batch, so the cost of later batches depends on their own size rather than the snapshot's.
    """

    def __init__(self, spark: SparkSession, output: OutputFolder):
        super().__init__(spark, output)
        self._seed = VersionedTable(spark, output.location("book"))
        self._reports = VersionedTable(spark, output.location("report"))

    @abstractmethod
    def _book(self) -> DataFrame:
        """Build the loan snapshot that initializes the state."""

    def _note(self) -> dict:
        """Return metadata to store with the snapshot, so that restarts know the state layout."""
        return {}

    @abstractmethod
    def _effects(self, stream_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Combine `stream_df` with the streamed snapshot to produce the report's input rows."""

    @abstractmethod
    def _report(
        self, batch_df: DataFrame, previous_reports: list[DataFrame]
    ) -> DataFrame:
        """Merge a batch of `_effects` output into `previous_reports`, which has at most one item."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def publish_report(batch_df: DataFrame, batch_id: int) -> None:
            previous_reports = (
                [self._reports.latest(before=batch_id)] if batch_id else []
            )
            self._reports.publish(self._report(batch_df, previous_reports), batch_id)

        if not self._seed.versions():
            self._seed.write(self._book(), version=0, note=self._note())
        return idempotent_batch_writer(
            self._effects(stream_df, self._seed.as_stream(0)),
            self._reports,
            publish_report,
        )

    def result(self) -> DataFrame:
        return self._reports.latest()


def idempotent_batch_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` to store each batch in `table`, versioned by batch ID.

    After a restart, Spark may replay a batch that is already stored. That batch is written to the
    `noop` sink, because it must still be computed for the stream's state to advance.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)
