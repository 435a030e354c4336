"""Versioned Parquet tables with atomic, idempotent writes for incremental jobs.

Each version is a numbered folder that becomes visible once it has a commit marker. An interrupted
write leaves no marker and is overwritten on retry; replaying a committed version is a no-op. Each
table supports only one writer at a time.

A run never deletes data from earlier runs. Storage still stays proportional to the data, because
a run with no changes writes nothing and compaction waits until the upserts reach the snapshot size.
"""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sinks import folders
from loanloom.workspace import stage_to_parquet

UPSERTS_PER_SNAPSHOT = 16
# Commit metadata for an upsert that already has one row per key.
COMPACTED_METADATA = {"folded": True}

_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A table stored as numbered versions, each committed exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema: StructType | None = None
        self._written: set[int] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = folders.glob_paths(
            self._spark, self._path, f"v[0-9]*/{_COMMIT_MARKER}"
        )
        committed = sorted(int(marker.split("/")[-2][1:]) for marker in markers)
        return [version for version in committed if before is None or version < before]

    def next_version(self) -> int:
        """Return the version number that follows the latest commit."""
        return max(self.versions(), default=-1) + 1

    def last_note(self) -> dict:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        versions = self.versions()
        if not versions:
            return {}
        return json.loads(folders.read_text(self._spark, self._marker(versions[-1])))

    def write(self, df: DataFrame, version: int, note: dict | None = None) -> None:
        """Write `df` with `note` as its commit metadata, unless `version` is already committed."""
        self._schema = df.schema
        if not folders.exists(self._spark, self._marker(version)):
            df.write.mode("overwrite").parquet(self._folder(version))
            folders.create_text(
                self._spark, self._marker(version), json.dumps(note or {})
            )
            self._written.add(version)

    def publish(self, df: DataFrame, version: int) -> None:
        """Commit `df` as a full snapshot, retaining the previous version for readers and retries."""
        self.write(df, version)
        self.forget(before=max((v for v in self._written if v < version), default=0))

    def revise(self, df: DataFrame) -> None:
        """Publish `df` unless it matches the latest version. Its rows must be distinct."""
        if self.versions():
            df = stage_to_parquet(df)
            current_df = self.latest()
            if df.subtract(current_df).union(current_df.subtract(df)).isEmpty():
                return
        self.publish(df, self.next_version())

    def size_in_bytes(self, *versions: int) -> int:
        """Return the total storage size of the given versions."""
        return sum(
            folders.size_in_bytes(self._spark, self._folder(version))
            for version in versions
        )

    def read(self, *versions: int) -> DataFrame:
        """Read all rows of the given versions."""
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*map(self._folder, versions))

    def as_stream(self, version: int) -> DataFrame:
        """Read a version as a streaming DataFrame with a single micro-batch."""
        reader = self._spark.readStream.schema(self.read(version).schema)
        return reader.parquet(self._folder(version))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version."""
        versions = self.versions(before)
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        return self.read(versions[-1])

    def forget(self, before: int) -> None:
        """Delete versions older than `before`, but only those written by this instance."""
        for version in sorted(v for v in self._written if v < before):
            folders.remove_folder(self._spark, self._folder(version))
            self._written.remove(version)

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version:010d}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/{_COMMIT_MARKER}"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only its own rows.

    Upserts are stored alongside the latest snapshot and merged by `fold` at read time. `fold` must
    reduce rows to one per key, preserve the schema, and be independent of row order and batching.
    Periodic compaction into a new snapshot keeps reads fast.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]
    ):
        self.upserts = VersionedTable(spark, f"{path.rstrip('/')}/upserts")
        self._snapshots = VersionedTable(spark, f"{path.rstrip('/')}/snapshots")
        self._fold = fold

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert a streaming micro-batch. Replaying a committed `version` is idempotent."""
        self.upserts.write(df, version)
        if (version + 1) % UPSERTS_PER_SNAPSHOT == 0:
            self._snapshots.publish(self.read(), version)
            self.upserts.forget(
                before=max(self._snapshots.versions(before=version), default=0)
            )

    def merge(self, df: DataFrame) -> None:
        """Upsert only the rows that `df` adds or changes, if any. `fold` must ignore duplicates."""
        if self.upserts.versions():
            current_df = self.read()
            changes_df = stage_to_parquet(
                self._fold(current_df.unionByName(df)).subtract(current_df)
            )
            if changes_df.isEmpty():
                return
        else:
            changes_df = self._fold(df)
        self.upserts.write(changes_df, self.upserts.next_version(), COMPACTED_METADATA)

    def read(self) -> DataFrame:
        """Read the table with all committed upserts applied."""
        snapshot_versions, upsert_versions = self._current()
        sources = (
            (self._snapshots, snapshot_versions),
            (self.upserts, upsert_versions),
        )
        df = reduce(
            DataFrame.unionByName,
            (table.read(*versions) for table, versions in sources if versions),
        )
        return df if self._is_folded(upsert_versions) else self._fold(df)

    def compact_if_due(self) -> None:
        """Compact into a plain Parquet snapshot once the upserts reach the last snapshot's size."""
        snapshot_versions, upsert_versions = self._current()
        if self._is_folded(upsert_versions):
            return
        if self.upserts.size_in_bytes(
            *upsert_versions
        ) >= self._snapshots.size_in_bytes(*snapshot_versions):
            self._snapshots.publish(self.read(), upsert_versions[-1])

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the upsert versions committed since."""
        snapshot_versions = self._snapshots.versions()[-1:]
        upsert_versions = self.upserts.versions()
        if not upsert_versions:
            raise FileNotFoundError("the table has no upserts yet")
        return snapshot_versions, [
            v for v in upsert_versions if v > max(snapshot_versions, default=-1)
        ]

    def _is_folded(self, upsert_versions: list[int]) -> bool:
        return not upsert_versions or (
            upsert_versions == [0] and self.upserts.last_note() == COMPACTED_METADATA
        )
