"""Train/test splitting and resampling for rows with a binary (0/1) label.

Sampling is a deterministic function of the row keys and a seed, so results are unaffected by
partitioning or task retries. `keys` must uniquely identify a row.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED, KeyedRandom
from loanloom.operators.quantiles import RankSearch, ValueRange
from loanloom.operators.running import totals_by_block
from loanloom.schema import LABEL, DataError

TEST_SHARE = 0.2
COPIES_PER_CHUNK = 4096

_DRAWS_PER_TASK = 4_000_000
# Maximum number of rows tied at the cutoff hash whose keys may be collected to the driver.
_MAX_HASH_TIES = 10_000
_INVALID_LABEL_MESSAGE = f"{LABEL} must be 0 or 1 on every row"


def allocate_holdout_counts(
    paid: int, defaulted: int, test_share: float = TEST_SHARE
) -> tuple[int, int]:
    """Return the paid and defaulted loan counts for a test set of `test_share`, rounded up.

    Allocation is proportional, using the largest remainder method. Ties go to the paid class.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    total = paid + defaulted
    test_size = math.ceil(total * Fraction(str(test_share)))
    quotient, remainder = divmod(test_size * defaulted, total or 1)
    test_defaulted = quotient + (2 * remainder > total)
    return test_size - test_defaulted, test_defaulted


def stable_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigning approximately `test_share` of the rows to `test`.

    A row's assignment depends only on its key, so it stays the same as the table grows.
    """
    return _with_split(rows, KeyedRandom(keys, seed).uniform("split") < test_share)


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigning exactly the per-label counts from `allocate_holdout_counts` to `test`.

    Each row's key is hashed to a uniform value, and the lowest hashes of each label form the test
    set. Only the cutoff hash is searched for, so the rows are assigned without a shuffle.
    """
    if test_share == 0:
        return _with_split(rows, F.lit(False))
    row_hash = KeyedRandom(keys, seed).uniform("split")
    label = F.col(LABEL)
    hash_cols = {
        "_paid": F.when(label == 0, row_hash),
        "_defaulted": F.when(label == 1, row_hash),
        "_neither": F.when(label.isin(0, 1), None).otherwise(0.0),
    }
    hashed_df = rows.withColumns(hash_cols)
    search = RankSearch(hashed_df, list(hash_cols))
    paid, defaulted, invalid = search.counts.values()
    if invalid:
        raise DataError(_INVALID_LABEL_MESSAGE)
    quotas = zip(hash_cols, allocate_holdout_counts(paid, defaulted, test_share))
    is_test = F.lit(False)
    for (_, quota), cutoff in search.find(
        (name, quota) for name, quota in quotas if quota
    ).items():
        is_test |= _is_within_cutoff(
            hashed_df, keys, cutoff, places_left=quota - cutoff.before
        )
    return _with_split(hashed_df, is_test).drop(*hash_cols)


def assign_stratified_folds(
    rows: DataFrame, keys: Sequence[str], folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based `fold`, assigning the rows of each label round-robin in random order."""
    paid, defaulted = _count_labels(rows)
    if folds < 2 or min(paid, defaulted) < folds:
        raise DataError(
            "it takes two folds or more, and a paid and a defaulted loan for each"
        )
    rng = KeyedRandom(keys, seed)
    block = rng.integer("pile", below=math.isqrt(paid + defaulted))
    hashed_df = rows.withColumns({"_card": F.lit(1), "_ticket": rng.uniform("fold")})
    numbered_df = totals_by_block(
        hashed_df, [LABEL], block, ["_ticket", *keys], ["_card"]
    )
    return numbered_df.select(
        *rows.columns, (F.col("_card_running") % folds + 1).cast("int").alias("fold")
    )


def bootstrap_copies(
    rows: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `copies`, the number of times each row appears in a class-balanced sample.

    Rows with label 0 appear once. Rows with label 1 are sampled uniformly with replacement to match
    the label 0 count, even if that means downsampling them.
    """
    is_paid = F.col(LABEL) == 0
    is_defaulted = F.col(LABEL) == 1
    paid, defaulted = _count_labels(rows)
    if not defaulted:
        raise DataError("there is no defaulted loan to draw from")

    block = KeyedRandom(keys, seed).integer("pool", below=math.isqrt(defaulted))
    defaulted_df = rows.filter(is_defaulted).withColumn("_seat", F.lit(1))
    numbered_df = totals_by_block(defaulted_df, [LABEL], block, keys, ["_seat"])

    spark = rows.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, paid // _DRAWS_PER_TASK)
    sampled_row_number = (
        KeyedRandom(["id"], seed).integer("bootstrap", below=defaulted) + 1
    )
    sample_counts_df = (
        spark.range(paid, numPartitions=num_partitions)
        .groupBy(sampled_row_number.alias("_seat_running"))
        .agg(F.count("*").alias("copies"))
    )
    return (
        numbered_df.join(sample_counts_df, "_seat_running", "left")
        .select(*rows.columns, F.zeroifnull("copies").alias("copies"))
        .unionByName(rows.filter(is_paid).withColumn("copies", F.lit(1)))
    )


def explode_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each row `copies` times, numbering the repeats from 0 in `copy_no`.

    With very few defaults, one loan can account for a large share of all copies. To avoid skew,
    such loans are split into chunks and repartitioned before they are exploded.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    regular_df = rows.filter(copies.between(1, COPIES_PER_CHUNK)).withColumn(
        "_first", F.lit(0)
    )
    skewed_df = (
        rows.filter(copies > COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys, "_first")
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + COPIES_PER_CHUNK, copies) - 1
    )
    chunks_df = regular_df.unionByName(skewed_df)
    return chunks_df.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "copies", "_first"
    )


def _count_labels(rows: DataFrame) -> tuple[int, int]:
    count_exprs = (F.count_if(F.col(LABEL) == label) for label in (0, 1))
    paid, defaulted, total = rows.select(*count_exprs, F.count("*")).first()
    if paid + defaulted < total:
        raise DataError(_INVALID_LABEL_MESSAGE)
    return paid, defaulted


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _is_within_cutoff(
    hashed_df: DataFrame, keys: Sequence[str], cutoff: ValueRange, places_left: int
) -> Column:
    """Return a predicate that selects the rows whose hash falls within `cutoff`.

    With billions of rows, a few may collide on the cutoff hash. Ties are broken by key.
    """
    row_hash = F.col(cutoff.column)
    if places_left == cutoff.count:
        return row_hash <= cutoff.low
    if cutoff.count > _MAX_HASH_TIES:
        raise DataError(
            f"many rows have the same {', '.join(keys)}, which must identify a row"
        )
    cutoff_row = (
        hashed_df.filter(row_hash == cutoff.low)
        .select(*keys)
        .orderBy(*keys)
        .take(places_left)[-1]
    )
    cutoff_key = F.struct(*(F.lit(cutoff_row[key]).alias(key) for key in keys))
    return (row_hash < cutoff.low) | (
        (row_hash == cutoff.low) & (F.struct(*keys) <= cutoff_key)
    )
