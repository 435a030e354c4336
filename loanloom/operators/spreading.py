"""Repartitioning of skewed input, so expensive per-row work uses the whole cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition is skewed if it exceeds both this many rows and this multiple of the rows per core.
LARGE_PIECE_ROWS = 20_000
SKEW_FACTOR = 3


def repartition_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file-backed `df` by `keys` if a few tasks would otherwise read most rows.

    Spark can't split a Parquet row group, and one may hold a million rows. The skew check reads
    only the file footers. The shuffle pays off before steps that parse text.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    partition_sizes = [
        size
        for _, size in df.select().groupBy(F.spark_partition_id()).count().collect()
    ]
    skew_threshold = max(
        LARGE_PIECE_ROWS, SKEW_FACTOR * sum(partition_sizes) / num_cores
    )
    return (
        df.repartition(num_cores, *keys)
        if any(size > skew_threshold for size in partition_sizes)
        else df
    )
