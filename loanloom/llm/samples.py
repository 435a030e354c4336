"""Bounded sampling of training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return at most `max_rows` rows, sampled and ordered by `hash_col`.

    Prefiltering to about twice that many rows bounds the shuffle, regardless of the number of tasks.
    """
    modulus = max(df.count() // (2 * max_rows), 1)
    return df.filter(F.pmod(hash_col, modulus) == 0).orderBy(hash_col).limit(max_rows)
