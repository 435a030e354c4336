"""Tests for train/test splits and resampling: exact counts, no bias, partitioning independence."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.functions.draws import KeyedRandom
from loanloom.operators import sampling
from loanloom.schema import LOAN_KEY, DataError
from tests.support import to_sorted_pandas, collect_tuples


def create_labelled_loans(spark, paid: int, defaulted: int):
    ids_df = spark.range(paid + defaulted)
    return ids_df.selectExpr("id * 7 AS loan_id", f"int(id >= {paid}) AS loan_status")


def held_out(split_df) -> tuple[int, int]:
    counts = dict(
        split_df.where("split = 'test'").groupBy("loan_status").count().collect()
    )
    return counts.get(0, 0), counts.get(1, 0)


@given(st.integers(0, 10**13), st.integers(1, 10**13))
def test_holdout_counts_use_largest_remainder_method(paid, defaulted):
    total = paid + defaulted
    holdout_size = -(-total // 5)
    (paid_quota, paid_remainder), (defaulted_quota, defaulted_remainder) = (
        divmod(holdout_size * count, total) for count in (paid, defaulted)
    )
    unallocated = holdout_size - paid_quota - defaulted_quota
    paid_extra = unallocated * (paid_remainder >= defaulted_remainder)
    expected = (paid_quota + paid_extra, defaulted_quota + unallocated - paid_extra)
    assert sampling.allocate_holdout_counts(paid, defaulted) == expected


@pytest.mark.parametrize(
    ("paid", "defaulted", "expected"),
    [
        (8001, 2003, (1600, 401)),
        (2, 2, (1, 0)),
        (0, 6, (0, 2)),
        (12, 3, (2, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_stratified_split_has_exact_counts(spark, paid, defaulted, expected):
    split_df = sampling.stratified_split(
        create_labelled_loans(spark, paid, defaulted), LOAN_KEY
    )
    assert (held_out(split_df), split_df.count()) == (expected, paid + defaulted)


def test_stratified_split_has_exact_counts_with_tied_random_values(spark, monkeypatch):
    monkeypatch.setattr(
        KeyedRandom, "uniform", lambda self, name: F.expr("pmod(hash(loan_id), 9) / 9")
    )
    assert held_out(
        sampling.stratified_split(create_labelled_loans(spark, 400, 100), LOAN_KEY)
    ) == (80, 20)


@pytest.mark.parametrize(
    "draw",
    [sampling.stratified_split, sampling.stable_split, sampling.bootstrap_copies],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    loans_df = create_labelled_loans(spark, 800, 200)
    baseline = collect_tuples(draw(loans_df, LOAN_KEY))
    assert collect_tuples(draw(loans_df.repartition(7), LOAN_KEY)) == baseline
    assert collect_tuples(draw(loans_df, LOAN_KEY, seed=43)) != baseline


@pytest.mark.parametrize("split", [sampling.stratified_split, sampling.stable_split])
def test_holdout_is_uniform_across_id_deciles(spark, split):
    is_test = (
        to_sorted_pandas(
            split(create_labelled_loans(spark, 40_000, 10_000), LOAN_KEY), "loan_id"
        )["split"]
        == "test"
    )
    for decile in np.split(is_test.to_numpy(), 10):
        assert abs(decile.sum() - len(decile) / 5) <= 2 * math.sqrt(len(decile))


def test_stable_split_preserves_assignments_when_loans_are_added(spark):
    before, after = (
        collect_tuples(
            sampling.stable_split(create_labelled_loans(spark, paid, 100), LOAN_KEY),
            "loan_id",
            "split",
        )
        for paid in (300, 900)
    )
    assert after[: len(before)] == before


@pytest.mark.parametrize(("paid", "defaulted"), [(20_000, 5000), (2000, 6000)])
def test_bootstrap_balances_classes_exactly_with_poisson_like_counts(
    spark, paid, defaulted
):
    result = to_sorted_pandas(
        sampling.bootstrap_copies(
            create_labelled_loans(spark, paid, defaulted), LOAN_KEY
        ),
        "loan_id",
    )
    copies = result["copies"][paid:]
    assert list(result["copies"][:paid]) == [1] * paid
    assert (len(copies), copies.sum()) == (defaulted, paid)
    assert copies.var() == pytest.approx(paid / defaulted, rel=0.1)
    assert (copies == 0).mean() == pytest.approx(math.exp(-paid / defaulted), abs=0.02)


def test_copies_of_single_default_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 16)
    copy_counts_df = sampling.bootstrap_copies(
        create_labelled_loans(spark, 500, 1), LOAN_KEY
    )
    copies_df = sampling.explode_copies(copy_counts_df, LOAN_KEY).where(
        "loan_status = 1"
    )
    result = to_sorted_pandas(
        copies_df.selectExpr("copy_no", "spark_partition_id() AS task"), "copy_no"
    )
    assert list(result["copy_no"]) == list(range(500))
    assert result["task"].nunique() > 1


def test_bootstrap_raises_without_defaulted_loans(spark):
    with pytest.raises(DataError, match="no defaulted loan"):
        sampling.bootstrap_copies(create_labelled_loans(spark, 5, 0), LOAN_KEY)


@pytest.mark.parametrize("draw", [sampling.stratified_split, sampling.bootstrap_copies])
def test_null_label_raises_data_error(spark, draw):
    loans_df = spark.range(9).selectExpr(
        "id AS loan_id", "int(nullif(id % 3, 2)) AS loan_status"
    )
    with pytest.raises(DataError, match="0 or 1"):
        draw(loans_df, LOAN_KEY)
