"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.workspace import (
    cache_if_small,
    is_expensive_to_recompute,
    observe_metrics,
    stage_to_parquet,
)

# Broadcast a table only if its rows, serialized as JSON, total at most this many bytes.
BROADCAST_BYTES = 64 * 2**20
# The most frequent keys are salted to spread each across many tasks. No remaining key can then
# account for more than 0.1% of the rows.
HOT_KEYS = 1000
SALTS = 512


@dataclass(frozen=True)
class SkewAwareLookup:
    """A lookup table joined by broadcast or by salting hot keys, based on size. Null-safe."""

    table: DataFrame
    keys: Sequence[str]
    can_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize a table that is usually small, for reuse across joins."""
        cached_df = None if is_expensive_to_recompute(table) else cache_if_small(table)
        return (
            cls.stored(table, keys)
            if cached_df is None
            else cls(cached_df, keys, can_broadcast=True)
        )

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Stage and measure a table that grows with the data, for reuse across joins."""
        size_bytes = F.zeroifnull(
            F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))
        )
        table, observation = observe_metrics(table, size=size_bytes)
        return cls(
            stage_to_parquet(table),
            keys,
            can_broadcast=observation.get["size"] <= BROADCAST_BYTES,
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table's non-key columns onto `df`.

        If the table is too large to broadcast, its rows for hot keys are replicated once per salt,
        and each partition of `df` picks a replica by its partition ID.
        """
        key_aliases = {key: f"_looked_up_{key}" for key in self.keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        if self.can_broadcast:
            table = F.broadcast(self.table)
        else:
            is_hot = self._is_hot(df)

            def explode_salts(salts_if_hot: Column) -> Column:
                return F.explode(F.when(is_hot, salts_if_hot).otherwise(F.lit([0])))

            df = df.withColumn(
                "_salt", explode_salts(F.array(F.spark_partition_id() % SALTS))
            )
            table = self.table.withColumn(
                "_copy", explode_salts(F.sequence(F.lit(0), F.lit(SALTS - 1)))
            )
            conditions.append(F.col("_salt") == F.col("_copy"))
        joined_df = df.join(
            table.withColumnsRenamed(key_aliases), conditions or F.lit(True), how
        )
        return joined_df.drop(*key_aliases.values(), "_salt", "_copy")

    def _is_hot(self, df: DataFrame) -> Column:
        """Return a predicate that is true for the most frequent join keys in `df`.

        Keys are compared by hash, which stays small however long the key is. A hash collision with
        a hot key only causes a rare key to be salted unnecessarily.
        """
        typed_keys = [
            F.col(key).try_cast(self.table.schema[key].dataType) for key in self.keys
        ]
        key_hash = F.xxhash64(F.struct(typed_keys))
        counts_df = df.groupBy(key_hash).count().filter(F.col("count") > SALTS)
        return key_hash.isin(
            [
                hot_hash
                for hot_hash, _ in counts_df.orderBy(F.desc("count")).take(HOT_KEYS)
            ]
        )
