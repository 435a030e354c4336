"""Intermediate tables staged in shared storage, and unique row keys for a corpus."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sinks.folders import remove_folder
from loanloom.tuning import default_settings
from loanloom.workspace import observe_metrics, new_staging_path

# Maximum row count at which a table of row keys is broadcast.
BROADCAST_KEYS = 1_000_000

_STAGING_CONF = {
    # Shuffle files are never read again once a staging table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Hashes, ranks and positions have high cardinality, so dictionary encoding is wasted work.
_STAGING_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


class StagingArea:
    """Manage a job's intermediate tables, which truncate lineage and survive executor loss.

    Exiting the `with` block deletes every table that was not retained with `kept`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._tables))

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet in shared storage and return a DataFrame that reads it."""
        path = new_staging_path(self._spark, "step")
        with default_settings(self._spark, _STAGING_CONF):
            df.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Stage `df` and, in the same pass, count all rows or those matching `condition`."""
        df, observation = observe_metrics(
            df, count=F.count("*") if condition is None else F.count_if(condition)
        )
        return self.write(df), observation.get["count"]

    def kept(self, table: DataFrame) -> DataFrame:
        """Exclude a staged table from cleanup and return it."""
        self._tables = [entry for entry in self._tables if entry[0] is not table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given staged tables. No later step may read them."""
        for table, path in list(self._tables):
            if any(table is released for released in tables):
                remove_folder(self._spark, path)
                self.kept(table)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` not in `excluded`, quoting names to allow dots and backticks."""
    names = (name for name in df.columns if name.lower() not in excluded)
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def ensure_unique_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Return `docs` and the name of a unique, non-null key column that follows `doc_id` order.

    The key is `doc_id` unless it has nulls or duplicates. In that case the rows are sorted (nulls
    last, ties broken by content hash) and given a surrogate key. The result is materialized so that
    the keys are stable across task retries.
    """
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return docs, "doc_id"
    key = unique_column_name(docs, "_row")
    content_hash = F.xxhash64(F.to_json(F.struct(*columns_except(docs))))
    sorted_docs = docs.orderBy(F.asc_nulls_last("doc_id"), content_hash)
    with StagingArea(docs.sparkSession) as staging:
        keyed_docs = staging.write(
            sorted_docs.withColumn(key, F.monotonically_increasing_id())
        )
        return staging.kept(keyed_docs), key


def filter_by_keys(
    docs: DataFrame, key: str, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the `docs` whose `key` is in `keys_df.row`, or exclude them if `how` is `left_anti`.

    `keys_df` should be materialized, as it is counted first. If small enough, it is broadcast to
    avoid shuffling the text.
    """
    join_key = unique_column_name(docs, "_listed")
    keys_df = keys_df.select(F.col("row").alias(join_key))
    if keys_df.count() <= BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return docs.join(keys_df, F.col(key) == F.col(join_key), how)
