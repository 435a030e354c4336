"""Streaming sources over directories of Parquet files."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.schema import TABLES, table_schema
from loanloom.sources.tables import read_table, table_path
from loanloom.workspace import new_staging_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 12_000


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `table`.

    By default Spark skips files a week older than the newest, so `maxFileAge` is raised to keep all.
    """
    reader = spark.readStream.schema(table_schema(table))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(source_dir)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key`, no matter how late the duplicates arrive.

    Streaming `dropDuplicates` only runs after the shuffle, so a hot key would skew a single task.
    Each Arrow batch is therefore deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(keys, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as about `num_batches` micro-batches, for backfills or test runs.

    A table with enough files is read in place. Otherwise it is first rewritten into enough files
    for each batch to use all cores, as far as its size warrants.
    """
    source_dir = table_path(data_dir, table)
    table_df = read_table(spark, data_dir, table)
    if len(table_df.inputFiles()) < num_batches:
        source_dir = new_staging_path(spark, "landing")
        rows_per_batch = table_df.count() // num_batches + 1
        files_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        writer = table_df.select(*TABLES[table]).write
        writer.option(
            "maxRecordsPerFile", rows_per_batch // files_per_batch + 1
        ).parquet(source_dir)
        table_df = spark.read.schema(table_schema(table)).parquet(source_dir)
    return read_file_stream(
        spark, source_dir, table, math.ceil(len(table_df.inputFiles()) / num_batches)
    )
