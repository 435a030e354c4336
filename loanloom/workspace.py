"""Utilities for materializing intermediate tables and running independent jobs concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.functions.columns import alias_columns
from loanloom.sinks.folders import remove_folder

# A table within these limits is small enough to hold in memory and process in one task. Row size
# is measured on the executors, so oversized rows are never collected to the driver.
SMALL_ROWS = 10_000
SMALL_ROW_BYTES = 4096
SMALL_BYTES = 8 * 2**20
# Results computed from more input than this are staged without first trying to cache them.
COSTLY_INPUT_BYTES = 256 * 2**20

# Target number of rows per training or scoring task.
ROWS_PER_TASK = 250_000

_PROCESS_FOLDER = f"loanloom-{uuid.uuid4().hex}"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_folder()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique staging path under the shared folder."""
    parent = (
        _temporary_folder.get()
        or f"{get_shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context on exit. DataFrames that read it become unusable."""
    folder = new_staging_path(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        remove_folder(spark, folder)


def stage_to_parquet(
    rows: DataFrame, partition_by: str | None = None, for_training: bool = False
) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics. Spark can't split a row group, so `for_training` limits
    each file to `ROWS_PER_TASK` rows.
    """
    spark = rows.sparkSession
    path = new_staging_path(spark, "stage")
    write_options = {"maxRecordsPerFile": ROWS_PER_TASK} if for_training else {}
    rows.write.options(**write_options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def cache_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect `rows` into an in-memory DataFrame, or return None if it exceeds the size limits."""
    flagged_df = rows.withColumn(
        "_short", F.octet_length(F.to_json(F.struct("*"))) <= SMALL_ROW_BYTES
    )
    masked_columns = {
        name: F.when(F.col("_short"), F.col(name)) for name in rows.columns
    }
    head = flagged_df.withColumns(masked_columns).limit(SMALL_ROWS + 1).toArrow()
    all_rows_fit = all(head["_short"].to_pylist())
    if head.num_rows > SMALL_ROWS or head.nbytes > SMALL_BYTES or not all_rows_fit:
        return None
    return rows.sparkSession.createDataFrame(
        head.drop_columns("_short"), rows.schema
    ).coalesce(1)


def materialize(summary: DataFrame) -> DataFrame:
    """Materialize a typically small table for reuse, in memory if it fits or else as Parquet."""
    if is_expensive_to_recompute(summary):
        summary = stage_to_parquet(summary)
        return cache_if_small(summary) or summary
    return cache_if_small(summary) or stage_to_parquet(summary)


def is_expensive_to_recompute(rows: DataFrame) -> bool:
    """Return whether the estimated input size of `rows` exceeds `COSTLY_INPUT_BYTES`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(sizes) > COSTLY_INPUT_BYTES


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to `rows` that computes `aggregates` during the first action."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(aggregates)), observation


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def estimate_training_tasks(rows: int) -> int:
    """Return the number of tasks needed to train on the given number of rows."""
    return rows // ROWS_PER_TASK + 1


def max_concurrent_jobs(spark: SparkSession, tasks: int) -> int:
    """Return how many jobs of `tasks` tasks each saturate the cores. More only waste memory."""
    return max(2 * spark.sparkContext.defaultParallelism // tasks, 1)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Hashable, Callable[[], Any]], at_once: int = 8
) -> dict:
    """Run independent jobs concurrently so that short stages don't leave the cluster idle.

    Returns the results keyed by job name, in input order.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="loanloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
