"""Incremental exact deduplication of a corpus, using only built-in Spark functions.

The extendible hash index stores every distinct text, so a batch can be compared byte for byte
without rereading earlier documents. A batch reads only the buckets its keys map to and appends one
page to each. A bucket is rewritten only when it splits or has too many pages.

A bucket ID is a 1 bit followed by the bit prefix shared by its keys. Bucket 1 therefore covers all
keys, and bucket n splits into 2n and 2n + 1.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.exact_dedup import (
    BUCKET_BYTES,
    ENTRY_BYTES,
    KEY_BITS,
    MAX_DEPTH,
    BucketDirectory,
    digest_to_key,
    normalize_whitespace,
)
from loanloom.llm.staging import (
    StagingArea,
    filter_by_keys,
    columns_except,
    ensure_unique_key,
)
from loanloom.sinks import folders
from loanloom.workspace import create_small_dataframe

MOST_PAGES = 8

_INDEX_SCHEMA = "key long, content binary, keep_row long, keep_id long, first_batch int"
_TEXT_KEYS = ["key", "content"]


class Bucket(NamedTuple):
    """Bucket metadata: its size in bytes (`load`) and the folders that store its `pages`."""

    load: int = 0
    pages: tuple[str, ...] = ()


@dataclass(frozen=True)
class DedupIndex:
    """A single-writer index of the texts in all committed batches, stored under `folder`.

    A batch is committed once its directory file exists, so an interrupted job has no effect and is
    safe to retry. Files are never overwritten or deleted; pages that the latest directory does not
    reference are no longer read. Neither `key_bits` nor `bucket_bytes` affects the results.
    """

    spark: SparkSession
    folder: str
    key_bits: int = KEY_BITS
    bucket_bytes: int = BUCKET_BYTES

    def add(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index the batch with the zero-based `batch_id` and flag its duplicate rows.

        Texts are compared after `normalize_whitespace`. Among duplicates, the row from the earliest
        batch is kept, then the one with the smallest `doc_id`. Null IDs sort last, and exactly one
        row is kept on a tie. Null and empty texts are equal, other columns are ignored, and empty
        input gives empty output. Re-adding a committed batch is idempotent: it returns the same
        result and leaves the index unchanged.

        Returns each row's `doc_id`, `keep_id`, `first_batch` containing its text, and `kept` flag.
        """
        return self._entered(*ensure_unique_key(docs), batch_id).drop("row")

    def admit(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch as in `add` and return its deduplicated rows with all their columns."""
        keyed_docs, key = ensure_unique_key(docs)
        duplicates = self._entered(keyed_docs, key, batch_id).filter("NOT kept")
        return filter_by_keys(keyed_docs, key, duplicates, "left_anti").select(
            columns_except(docs)
        )

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return len(folders.glob_paths(self.spark, self.folder, "directory-*.json"))

    def buckets(self) -> dict[int, Bucket]:
        """Return the buckets as of the last committed batch, keyed by bucket ID."""
        if not (num_batches := self.batches()):
            return {1: Bucket()}
        directory = json.loads(
            folders.read_text(self.spark, self._directory_file(num_batches - 1))
        )
        if directory["key_bits"] != self.key_bits:
            raise ValueError(f"{self.folder} has keys of {directory['key_bits']} bits")
        return {
            bucket_id: Bucket(size, tuple(pages))
            for bucket_id, (size, pages) in directory["buckets"]
        }

    def _entered(self, docs: DataFrame, key: str, batch_id: int) -> DataFrame:
        next_batch_id = self.batches()
        buckets = self.buckets()
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"the next batch of {self.folder} is {next_batch_id}, not {batch_id}"
            )
        texts = docs.select(
            F.col(key).alias("row"),
            "doc_id",
            normalize_whitespace("text").alias("content"),
        )
        hashed_texts = texts.withColumn("key", F.sha2("content", 256))

        with StagingArea(self.spark) as steps:
            probes = steps.write(
                hashed_texts.withColumn("key", digest_to_key("key", self.key_bits))
            )
            candidates = self._chains(steps, probes, buckets)
            existing_entries = steps.write(
                candidates.filter(F.col("first_batch") <= batch_id)
            )
            batch_entries = probes.groupBy(_TEXT_KEYS).agg(
                F.min("row").cast("long").alias("keep_row"),
                F.min("doc_id").cast("long").alias("keep_id"),
                F.lit(batch_id).alias("first_batch"),
            )
            new_entries, num_new = steps.counted(
                batch_entries.join(existing_entries, _TEXT_KEYS, "left_anti")
            )
            if batch_id == next_batch_id:
                self._commit(
                    batch_id,
                    self._inserted(new_entries, buckets) if num_new else buckets,
                )
            elif num_new:
                raise ValueError(
                    f"batch {batch_id} of {self.folder} was finished with other texts"
                )

            is_kept = (F.col("first_batch") == batch_id) & (
                F.col("row") == F.col("keep_row")
            )
            result = probes.join(existing_entries.unionByName(new_entries), _TEXT_KEYS)
            result = result.select(
                "row", "doc_id", "keep_id", "first_batch", is_kept.alias("kept")
            )
            return steps.kept(steps.write(result))

    def _chains(
        self, steps: StagingArea, probes: DataFrame, buckets: dict[int, Bucket]
    ) -> DataFrame:
        """Return entries that share a key with `probes`. Keys are matched first, without text."""
        probed_buckets = probes.select(
            self._look_up({bucket_id: bucket_id for bucket_id in buckets})
        ).distinct()
        entries = self._read(
            buckets, (bucket_id for (bucket_id,) in probed_buckets.collect())
        )
        matching_keys = steps.write(
            entries.select("key").intersect(probes.select("key")).toDF("row")
        )
        return filter_by_keys(entries, "key", matching_keys)

    def _inserted(
        self, new_entries: DataFrame, buckets: dict[int, Bucket]
    ) -> dict[int, Bucket]:
        """Write `new_entries` and rewrite overflowing buckets, using one task per bucket."""
        added_bytes = _compute_bucket_sizes(
            new_entries, self._look_up({bucket_id: bucket_id for bucket_id in buckets})
        )
        overflow_ids = {
            bucket_id
            for bucket_id, size in added_bytes.items()
            if self._must_split(bucket_id, buckets[bucket_id].load + size)
            or len(buckets[bucket_id].pages) >= MOST_PAGES
        }
        entries = new_entries.unionByName(self._read(buckets, overflow_ids))
        updated = {
            bucket_id: bucket
            for bucket_id, bucket in buckets.items()
            if bucket_id not in overflow_ids
        }
        added_bytes = {
            bucket_id: size
            for bucket_id, size in added_bytes.items()
            if bucket_id not in overflow_ids
        }
        for bucket_id, size in self._split(entries, overflow_ids).items():
            updated[bucket_id], added_bytes[bucket_id] = Bucket(), size

        page = f"pages-{uuid.uuid4().hex[:12]}"
        partition_ids = {
            bucket_id: i
            for i, bucket_id in enumerate(filter(added_bytes.get, added_bytes))
        }
        (
            entries.withColumn(
                "bucket", self._look_up({bucket_id: bucket_id for bucket_id in updated})
            )
            .repartitionById(
                len(partition_ids),
                self._look_up(dict.fromkeys(updated, 0) | partition_ids),
            )
            .sortWithinPartitions("bucket", "key")
            .write.parquet(f"{self.folder}/{page}", partitionBy="bucket")
        )
        for bucket_id in partition_ids:
            updated[bucket_id] = Bucket(
                updated[bucket_id].load + added_bytes[bucket_id],
                (*updated[bucket_id].pages, page),
            )
        return updated

    def _split(self, entries: DataFrame, overflow_ids: set[int]) -> dict[int, int]:
        """Split overflowing buckets until they fit or reach max depth, and return the new sizes."""
        if not overflow_ids:
            return {}
        max_depth_bucket = 2**self._most_depth + F.shiftright(
            "key", self.key_bits - self._most_depth
        )
        sizes = Counter()
        for bucket_id, size in _compute_bucket_sizes(entries, max_depth_bucket).items():
            sizes.update(
                {bucket_id >> bits: size for bits in range(self._most_depth + 1)}
            )
        leaf_sizes, pending = {}, list(overflow_ids)
        while pending:
            bucket_id = pending.pop()
            if self._must_split(bucket_id, sizes[bucket_id]):
                pending += [2 * bucket_id, 2 * bucket_id + 1]
            else:
                leaf_sizes[bucket_id] = sizes[bucket_id]
        return leaf_sizes

    def _must_split(self, number: int, size: int) -> bool:
        return size > self.bucket_bytes and _bucket_depth(number) < self._most_depth

    @property
    def _most_depth(self) -> int:
        return min(MAX_DEPTH, self.key_bits)

    def _look_up(self, values: Mapping[int, int]) -> Column:
        """Map each `key` to its bucket's value. The global depth is that of the deepest bucket."""
        depth = _bucket_depth(max(values))
        sorted_ids = sorted(
            values, key=lambda bucket_id: bucket_id << depth - _bucket_depth(bucket_id)
        )
        slots = [
            bucket_id
            for bucket_id in sorted_ids
            for _ in range(2 ** (depth - _bucket_depth(bucket_id)))
        ]
        directory = BucketDirectory(
            depth, tuple(map(values.get, slots)), tuple(map(_bucket_depth, slots))
        )
        return directory.bucket_of("key", self.key_bits)

    def _read(self, buckets: dict[int, Bucket], bucket_ids: Iterable[int]) -> DataFrame:
        paths = [
            f"{self.folder}/{page}/bucket={n}"
            for n in bucket_ids
            for page in buckets[n].pages
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit(self, batch_id: int, buckets: dict[int, Bucket]) -> None:
        directory = {"key_bits": self.key_bits, "buckets": sorted(buckets.items())}
        folders.create_text(
            self.spark, self._directory_file(batch_id), json.dumps(directory)
        )

    def _directory_file(self, batch_id: int) -> str:
        return f"{self.folder}/directory-{batch_id:06d}.json"


def _bucket_depth(number: int) -> int:
    return number.bit_length() - 1


def _compute_bucket_sizes(entries: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the size of `entries` in bytes per bucket. Collects at most `2**MAX_DEPTH` rows."""
    size = F.sum(F.length("content").cast("long") + ENTRY_BYTES)
    return dict(entries.groupBy(bucket.alias("bucket")).agg(size).collect())
