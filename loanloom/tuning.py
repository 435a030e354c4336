"""Default Spark settings for the jobs. Values already set on the session take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM never JIT-compiles methods over 8,000 bytes, and the generated code that cleans a whole
# record can exceed that. This setting makes Spark use shorter methods, which run much faster.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Input is compressed on disk and grows to several times this size when shuffled.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
# Beyond this many shuffle partitions, the tracking overhead outweighs the reduced spill.
MAX_PARTITIONS = 2**17
# IDs, timestamps and labels compress to a few bytes per row but expand about 30x in a sort. Limit
# each task to roughly this many narrow rows, or this many on-disk or shuffle bytes.
NARROW_ROWS_PER_PARTITION = 500_000
NARROW_BYTES_PER_PARTITION = 8 * 2**20
# Maximum on-disk bytes read per training task, equivalent to a few hundred thousand loans.
TRAINING_BYTES_PER_PARTITION = 16 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping keys that are already set on the session."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale shuffle partitions with input size instead of Spark's fixed 200.

    Adaptive query execution coalesces small partitions and uses shuffled hash joins for them.
    """
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    return {
        _SHUFFLE_PARTITIONS_KEY: str(max(num_partitions, _min_partitions(spark))),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Keep file splits consistent across scans, regardless of the current executor count.
        "spark.sql.files.minPartitionNum": str(_min_partitions(spark)),
    }


def narrow_row_settings(spark: SparkSession, num_rows: int) -> dict[str, str]:
    """Return settings that bound task size when sorting `num_rows` narrow, compressible rows."""
    num_partitions = min(num_rows // NARROW_ROWS_PER_PARTITION + 1, MAX_PARTITIONS)
    num_partitions = max(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            NARROW_BYTES_PER_PARTITION
        ),
        "spark.sql.files.maxPartitionBytes": str(NARROW_BYTES_PER_PARTITION),
    }


def training_scan_settings(spark: SparkSession, num_tasks: int) -> dict[str, str]:
    """Return settings that split a training scan into at least `num_tasks` small tasks.

    The model caches everything a task reads. By default that is up to 128 MB of Parquet, which is
    several times larger as vectors. Either setting prevents this, so a session may override one.
    """
    if num_tasks <= 1:
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.files.maxPartitionBytes": str(TRAINING_BYTES_PER_PARTITION),
    }


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings with few partitions, as these are never coalesced."""
    return (
        _ROCKSDB_STATE_SETTINGS
        | CODEGEN_SETTINGS
        | {_SHUFFLE_PARTITIONS_KEY: str(_min_partitions(spark))}
    )


def _min_partitions(spark: SparkSession) -> int:
    """Return one partition per core, but at least 200 on a cluster, which may still be starting."""
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)
