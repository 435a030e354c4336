"""Exact deduplication with an extendible hash index on shared storage, using only Spark built-ins.

A text's hash key is a prefix of its SHA-256 digest. The index directory maps the leading bits of a
key to a bucket. An overflowing bucket splits on its next bit, and the directory doubles when a
split exceeds the global depth. Each bucket is a key range that one task writes as a single file.
Hash collisions are resolved by chaining: a row is matched to its entry by comparing bytes.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column, position
from loanloom.llm.staging import (
    StagingArea,
    filter_by_keys,
    columns_except,
    ensure_unique_key,
)
from loanloom.workspace import new_staging_path

KEY_BITS = 60
BUCKET_BYTES = 256 * 2**20
# The directory has at most 2**MAX_DEPTH slots, which bounds driver memory usage.
MAX_DEPTH = 17
# Per-entry overhead counted toward a bucket's load, in addition to the size of the text.
ENTRY_BYTES = 100

# Measure loads this many bits deeper than uniform keys would need, so skewed buckets can split.
_EXTRA_DEPTH = 4
# Matches whitespace runs except a single space, which is already normalized and by far most common.
_WHITESPACE_PATTERN = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse ASCII whitespace runs to one space and cast to binary. Null is treated as empty."""
    text = F.coalesce(column(text).cast("string"), F.lit(""))
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ").cast("binary")


def digest_to_key(digest: str, key_bits: int) -> Column:
    """Return the first `key_bits` bits of a hex digest as a long."""
    if not 0 < key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be from 1 to {KEY_BITS}")
    full_key = F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")
    return F.shiftright(full_key, KEY_BITS - key_bits)


@dataclass(frozen=True)
class BucketDirectory:
    """Extendible hash directory that maps the first `depth` bits of a key to a bucket."""

    depth: int
    buckets: tuple[int, ...]
    local_depths: tuple[int, ...]

    @classmethod
    def grown(cls, loads: Mapping[int, int], load_depth: int, capacity: int) -> Self:
        """Split buckets until all fit `capacity`, given `loads` per `load_depth`-bit key prefix."""
        depth, local_depths = 0, [0]
        while depth < load_depth:
            slot_loads = Counter()
            for prefix, load in loads.items():
                slot_loads[prefix >> (load_depth - depth)] += load
            overflowing_slots = [
                slot for slot, load in slot_loads.items() if load > capacity
            ]
            if not overflowing_slots:
                break
            depth, local_depths = depth + 1, [d for d in local_depths for _ in range(2)]
            for slot in overflowing_slots:
                local_depths[2 * slot] = local_depths[2 * slot + 1] = depth

        buckets, bucket = [], -1
        for slot, local_depth in enumerate(local_depths):
            bucket += slot % 2 ** (depth - local_depth) == 0
            buckets.append(bucket)
        return cls(depth, tuple(buckets), tuple(local_depths))

    def bucket_of(self, key: str, key_bits: int) -> Column:
        """Return the bucket ID for a hash key column."""
        return _lookup_constant(self.buckets, F.shiftright(key, key_bits - self.depth))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `slot`, with its `bucket`, `local_depth` and the `global_depth`."""
        return spark.range(len(self.buckets), numPartitions=1).select(
            F.col("id").alias("slot"),
            _lookup_constant(self.buckets, F.col("id")).alias("bucket"),
            _lookup_constant(self.local_depths, F.col("id")).alias("local_depth"),
            F.lit(self.depth).alias("global_depth"),
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    key_bits: int = KEY_BITS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Group rows by whitespace-normalized text and mark each group's smallest `doc_id` as kept.

    Null and empty texts are equal. A null `doc_id` sorts last, and exactly one row is kept when
    several tie on `doc_id`. Other columns are ignored, and empty input gives empty output. Neither
    `key_bits` nor `bucket_bytes` affects the result. The index's `directory` and `buckets` are
    written to `index_dir`, which must be a new path and defaults to a shared staging location.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.
    """
    return _group_duplicates(
        *ensure_unique_key(docs), index_dir, key_bits, bucket_bytes
    ).drop("row")


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns and texts unchanged."""
    keyed_df, row_key = ensure_unique_key(docs)
    groups_df = _group_duplicates(keyed_df, row_key, index_dir, KEY_BITS, BUCKET_BYTES)
    return filter_by_keys(
        keyed_df, row_key, groups_df.filter("NOT kept"), "left_anti"
    ).select(columns_except(docs))


def _group_duplicates(
    docs: DataFrame,
    row_key: str,
    index_dir: str | None,
    key_bits: int,
    bucket_bytes: int,
) -> DataFrame:
    """Build the index and assign each `row` to a group. Only texts sharing a key are shuffled."""
    spark = docs.sparkSession
    texts_df = docs.select(F.col(row_key).alias("row"), "doc_id", "text")

    with StagingArea(spark) as staging:
        hashed_df = staging.write(
            texts_df.select(
                "row",
                "doc_id",
                F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
                F.sha2(normalize_whitespace("text"), 256).alias("text_sha256"),
            ).withColumn("key", digest_to_key("text_sha256", key_bits))
        )
        key_stats_df = staging.write(
            hashed_df.groupBy("key").agg(
                (F.count("*") > 1).alias("shared"), F.max("n_bytes").alias("n_bytes")
            )
        )
        flagged_df = staging.write(
            hashed_df.drop("n_bytes").join(key_stats_df.drop("n_bytes"), "key")
        )
        unique_df = staging.kept(flagged_df).filter("NOT shared")
        candidates_df = flagged_df.filter("shared")
        contents_df = filter_by_keys(texts_df, "row", candidates_df).select(
            "row", normalize_whitespace("text").alias("content")
        )
        probes_df = staging.write(candidates_df.join(contents_df, "row"))

        index_df = _write_index(
            probes_df.unionByName(unique_df, allowMissingColumns=True),
            _build_directory(key_stats_df, key_bits, bucket_bytes),
            key_bits,
            index_dir or new_staging_path(spark, "exact-index"),
        )
        matched_df = probes_df.join(
            index_df.drop("text_sha256"), ["key", "content"]
        ).select(
            "row",
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("row") == F.col("keep_row")).alias("kept"),
            "text_sha256",
        )
        matched_df = staging.kept(staging.write(matched_df))
    singleton_cols = F.col("doc_id"), F.lit(1).cast("long"), F.lit(True)
    return matched_df.union(
        unique_df.select("row", "doc_id", *singleton_cols, "text_sha256")
    )


def _build_directory(
    keys: DataFrame, key_bits: int, bucket_bytes: int
) -> BucketDirectory:
    """Build a directory whose buckets fit `bucket_bytes`, with enough to give every task one.

    All duplicates of a text share one entry, so a hot key cannot overflow a bucket.
    """
    load = F.sum(
        ENTRY_BYTES
        + F.when(F.col("shared"), F.col("n_bytes")).otherwise(0).cast("long")
    )
    total_load = keys.agg(F.zeroifnull(load)).first()[0]
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    capacity = min(bucket_bytes, total_load // num_partitions + ENTRY_BYTES)
    depth = min(
        (total_load // capacity).bit_length() + _EXTRA_DEPTH, MAX_DEPTH, key_bits
    )
    prefix_loads_df = keys.groupBy(F.shiftright("key", key_bits - depth)).agg(load)
    return BucketDirectory.grown(dict(prefix_loads_df.collect()), depth, capacity)


def _write_index(
    df: DataFrame, directory: BucketDirectory, key_bits: int, index_dir: str
) -> DataFrame:
    """Write and reload the index: one entry per distinct text, with content for shared keys."""
    spark = df.sparkSession
    entries_df = (
        df.groupBy("key", "text_sha256", "content")
        .agg(
            F.min("row").alias("keep_row"),
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .withColumn("bucket", directory.bucket_of("key", key_bits))
        .repartitionById(directory.buckets[-1] + 1, "bucket")
        .withColumn("link", position(["bucket", "key"], "content"))
    )
    entries_df.write.parquet(f"{index_dir}/buckets")
    directory.as_table(spark).write.parquet(f"{index_dir}/directory")
    return spark.read.schema(entries_df.schema).parquet(f"{index_dir}/buckets")


def _lookup_constant(values: tuple[int, ...], index: Column) -> Column:
    """Return `values[index]`, passing the values as one string that Catalyst constant-folds."""
    values_array = F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
    return values_array[index.cast("int")]
