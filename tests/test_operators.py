"""Test the distributed operators against NumPy and pandas on the same data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanloom.operators.correlation import compute_correlations
from loanloom.operators.distributions import histogram
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.quantiles import (
    RankSearch,
    column_medians,
    column_quantiles,
    group_medians,
)
from loanloom.operators.running import (
    first_n_per_group,
    with_rank,
    with_label_rank,
    with_running_totals,
)
from loanloom.operators.spreading import repartition_if_skewed
from loanloom.schema import DataError
from loanloom.workspace import stage_to_parquet
from tests.support import to_sorted_pandas, spread, collect_tuples

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Return binning edge cases with a skewed group column that has a hot key and nulls."""
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "team": rng.choice(
                np.array(["hot"] * 6 + ["a", "b", None], dtype=object), NUM_ROWS
            ),
            "turn": rng.permutation(NUM_ROWS) * 3 + 1,
            "smooth": rng.normal(size=NUM_ROWS),
            "tied": rng.choice([1.0, 1.0, 2.0, 3.0], NUM_ROWS),
            "crowded": 1 + rng.integers(0, 1000, NUM_ROWS) * 2.0**-52,
            "vast": rng.choice([-1, 1], NUM_ROWS)
            * 10 ** rng.uniform(-300, 300, NUM_ROWS),
            "gappy": np.where(rng.random(NUM_ROWS) < 0.5, np.nan, rng.random(NUM_ROWS)),
        }
    )


VALUE_COLUMNS = ["smooth", "tied", "crowded", "vast", "gappy"]


def test_column_quantiles_are_exact(spark, awkward, any_size):
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    actual = column_quantiles(spread(spark, **awkward), VALUE_COLUMNS, probabilities)
    for name in VALUE_COLUMNS:
        assert actual[name] == pytest.approx(
            np.nanquantile(awkward[name], probabilities), rel=1e-14, abs=0
        )


def test_rank_search_returns_span_of_tied_values(spark):
    search = RankSearch(spread(spark, x=[5.0, 1.0, 5.0, None, 5.0, 9.0]), ["x"])
    span = search.find([("x", 3)])["x", 3]
    assert (search.counts, span.low, span.before, span.count) == ({"x": 5}, 5.0, 1, 3)


def test_median_of_even_count_averages_middle_values(spark):
    assert column_medians(spread(spark, x=[1, 2, 3, 10]), ["x"]) == {"x": 2.5}


def test_median_error_names_all_null_column(spark):
    with pytest.raises(DataError, match="in: y$"):
        column_medians(spread(spark, x=[1.0, 2.0], y=[None, np.nan]), ["x", "y"])


def test_group_medians_are_exact(spark, awkward, any_size):
    actual = to_sorted_pandas(
        group_medians(spread(spark, **awkward), ["team"], VALUE_COLUMNS), "team"
    )
    expected = awkward.groupby("team", dropna=False)[VALUE_COLUMNS].median()
    np.testing.assert_allclose(actual[VALUE_COLUMNS], expected, rtol=1e-14)


def test_running_totals_match_cumulative_sums(spark, awkward, any_size):
    df = spread(spark, **awkward)
    totals_df = with_running_totals(
        df, ["team"], -F.col("smooth"), ["turn"], peek="tied"
    )
    actual = to_sorted_pandas(totals_df, "smooth")[::-1]
    groups = actual.groupby("team", dropna=False)
    assert len(actual) == NUM_ROWS
    np.testing.assert_array_equal(actual["turn_running"], groups["turn"].cumsum())
    np.testing.assert_array_equal(actual["turn_total"], groups["turn"].transform("sum"))
    np.testing.assert_array_equal(actual["next"], groups["tied"].shift(-1))


def test_ranks_have_no_gaps_across_partitions(spark, awkward, any_size):
    actual = to_sorted_pandas(
        with_rank(spread(spark, **awkward), ["team"], ["tied", "turn"]), "tied", "turn"
    )
    groups = actual.groupby("team", dropna=False)
    np.testing.assert_array_equal(actual["rank"], groups.cumcount())
    np.testing.assert_array_equal(
        actual["group_size"], groups["turn"].transform("size")
    )


def test_labels_are_ranked_by_code_point(spark, any_size):
    labels = ["b", "B", "", "\U0001f3e0", "\uff5e", "10", "2"]
    ranked_df = with_label_rank(
        spread(spark, kind=[1] * len(labels), label=labels), ["kind"], "label"
    )
    assert collect_tuples(ranked_df, "rank", "label") == list(enumerate(sorted(labels)))


@pytest.mark.parametrize("count", [1, 100, 1500])
def test_first_n_per_group_matches_pandas(spark, awkward, count):
    actual = first_n_per_group(spread(spark, **awkward), ["team"], "turn", count)
    expected = awkward.sort_values("turn").groupby("team", dropna=False).head(count)
    assert list(to_sorted_pandas(actual, "turn")["turn"]) == list(expected["turn"])


def test_lookup_join_preserves_rows_and_is_null_safe(spark, awkward, any_size):
    values_by_key = {"hot": 1, None: 2, "unused": 3}
    lookup = SkewAwareLookup.of(
        spread(spark, team=values_by_key, fact=values_by_key.values()), ["team"]
    )
    actual = collect_tuples(lookup.attach(spread(spark, **awkward)), "turn", "fact")
    assert actual == sorted(
        zip(awkward["turn"], map(values_by_key.get, awkward["team"]))
    )


def test_large_lookup_distributes_hot_key_across_partitions(spark, awkward, as_if_huge):
    lookup = SkewAwareLookup.of(spread(spark, team=["hot"], fact=[1]), ["team"])
    hot_key_df = lookup.attach(spread(spark, **awkward)).where("team = 'hot'")
    assert (
        len(set(collect_tuples(hot_key_df.selectExpr("fact", "spark_partition_id()"))))
        > 1
    )


def test_only_large_unsplit_file_is_repartitioned(spark):
    small_df, large_df = (
        stage_to_parquet(spark.range(size, numPartitions=1)) for size in (100, 50_000)
    )
    assert repartition_if_skewed(small_df, ["id"]) is small_df
    partition_ids_df = (
        repartition_if_skewed(large_df, ["id"])
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr("loanloom.workspace.SMALL_BYTES", 1000)
    monkeypatch.setattr("loanloom.operators.lookup.BROADCAST_BYTES", 10**6)
    assert SkewAwareLookup.of(spark.range(20_000), ["id"]).can_broadcast
    assert not SkewAwareLookup.of(
        spread(spark, id=["long" * 10**6]), ["id"]
    ).can_broadcast


@pytest.mark.parametrize(
    "values",
    [np.linspace(0.1, 0.7, 41), np.array([4.0, 4.0]), np.array([0.0, 0.0, 1e6])],
    ids=["on every edge", "constant", "empty bins"],
)
def test_histogram_matches_numpy(spark, values):
    actual = to_sorted_pandas(
        histogram(spread(spark, kind=[0] * len(values), x=values), ["kind"], "x"), "bin"
    )
    counts, edges = np.histogram(values, bins=40)
    np.testing.assert_array_equal(actual["loan_count"], counts)
    np.testing.assert_array_equal(actual["bin_high"], edges[1:])
    np.testing.assert_allclose(
        actual["density"], np.histogram(values, 40, density=True)[0]
    )


def test_correlations_handle_large_offsets_and_constant_columns(spark, awkward):
    pdf = pd.DataFrame(
        {
            "x": awkward["smooth"] + 1e9,
            "y": awkward["smooth"] + awkward["tied"],
            "z": 0.1,
        }
    )
    actual = collect_tuples(
        compute_correlations(spread(spark, **pdf), pdf.median().to_dict())
    )
    expected = pytest.approx(pdf["x"].corr(pdf["y"]), rel=1e-12)
    assert actual == [("y", "x", expected), ("z", "x", None), ("z", "y", None)]
