"""Output folder for a job's tables, reports and run metrics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sinks import folders
from loanloom.workspace import new_staging_path, run_concurrently

# Folder of ownership markers: one file per output, naming the job that started writing it.
RECEIPTS_DIR = "_receipts"
# Base name of the JSON file that holds a run's summary metrics and its `finished` flag.
RUN_METRICS = "model_metrics"


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a base path. When `job` rewrites a name, only that output is replaced."""

    path: str
    job: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Return a new staging folder in the shared workspace, for callers that only need results."""
        return cls(new_staging_path(spark, label))

    def location(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.path.rstrip('/')}/{name}"

    def child(self, name: str) -> Self:
        """Return a subfolder for a group of outputs."""
        return type(self)(self.location(name), self.job)

    def claim(self, spark: SparkSession, name: str) -> str:
        """Record or verify ownership of an output before writing it, and return its path.

        A job may only overwrite its own previous output. Anything else at the path, such as an
        input table with the same name, raises `FileExistsError`.
        """
        location = self.location(name)
        marker_path = self.location(f"{RECEIPTS_DIR}/{name}")
        if not folders.exists(spark, location):
            folders.write_text(spark, marker_path, self.job)
        elif not folders.exists(spark, marker_path):
            raise FileExistsError(
                f"{location} is not an earlier output, so it won't be replaced"
            )
        elif (owner := folders.read_text(spark, marker_path)) != self.job:
            raise FileExistsError(
                f"{location} is an output of '{owner}', so it won't be replaced"
            )
        return location

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table and return a DataFrame that reads it back."""
        location = self.claim(df.sparkSession, name)
        df.write.parquet(location, mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(location)

    def tables(
        self, spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the stored tables by name."""

        def write_table(name: str) -> DataFrame:
            return self.table(name, builders[name]())

        return run_concurrently(
            spark, {name: partial(write_table, name) for name in builders}
        )

    def csv(self, name: str, df: DataFrame, order_by: Sequence[str]) -> None:
        """Write a small report as a single sorted file, `<name>.csv`, with a header."""
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        self._plain_file(name, "csv", sorted_df, header=True, escape='"')

    def json(self, name: str, df: DataFrame) -> None:
        """Write a small report as a single JSON Lines file, `<name>.json`, keeping null fields."""
        self._plain_file(name, "json", df.coalesce(1), ignoreNullFields=False)

    def begin_run(self, spark: SparkSession) -> None:
        """Overwrite the previous run's metrics so that an interrupted run can't appear finished."""
        folders.write_text(
            spark, self.claim(spark, f"{RUN_METRICS}.json"), '{"finished":false}\n'
        )

    def finish_run(self, metrics_df: DataFrame) -> None:
        """Write the run's metrics and mark it finished. Call after writing all other outputs."""
        self.json(RUN_METRICS, metrics_df.withColumn("finished", F.lit(True)))

    def _plain_file(
        self,
        name: str,
        file_format: str,
        coalesced_df: DataFrame,
        **options: str | bool,
    ) -> None:
        spark = coalesced_df.sparkSession
        location = self.claim(spark, f"{name}.{file_format}")
        staging_path = new_staging_path(spark, "report")
        coalesced_df.write.save(staging_path, file_format, **options)
        (part_file,) = folders.glob_paths(spark, staging_path, "part-*")
        folders.copy_file(spark, part_file, location)
        folders.remove_folder(spark, staging_path)
