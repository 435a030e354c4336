"""Test that approximate statistics stay within their guaranteed error bounds."""

import numpy as np
import pytest

from loanloom.evaluation.ranking import MAX_AUC_GAP, compute_auc_bounds
from loanloom.profiling.sketches import approx_medians, estimated_rate_quartiles
from tests.support import to_sorted_pandas, pairwise_auc, spread


def is_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, relative_error: float
) -> bool:
    size = len(values)
    return (
        estimate in values
        and (values < estimate).sum() <= (quantile + relative_error) * size + 1
        and (values > estimate).sum() <= (1 - quantile + relative_error) * size + 1
    )


def test_auc_bounds_contain_exact_auc_across_score_distributions(spark):
    rng = np.random.default_rng(8)
    risk = rng.random(2000)
    labels = (rng.random(2000) < risk).astype(int)
    scores_by_model = {
        "spread": risk,
        "tied": risk.round(1),
        "crowded": 0.4 + risk * 1e-9,
        "tiny": risk * 1e-200,
        "constant": np.full(2000, 0.3),
    }
    scored_df = spread(
        spark,
        model_name=[
            *np.repeat(list(scores_by_model), 2000),
            "one outcome",
            "one outcome",
        ],
        default_prob=[*np.concatenate(list(scores_by_model.values())), 0.5, np.nan],
        actual_default=[*np.tile(labels, len(scores_by_model)), 0, 1],
    )
    actual = to_sorted_pandas(
        compute_auc_bounds(scored_df, ["model_name"]), "model_name"
    ).set_index("model_name")

    assert actual.loc["one outcome", ["auc", "auc_low", "auc_high"]].isna().all()
    for name, scores in scores_by_model.items():
        estimate = actual.loc[name]
        exact_auc = pairwise_auc(scores, labels)
        assert estimate.default_count == labels.sum()
        assert estimate.auc_low - 1e-9 <= exact_auc <= estimate.auc_high + 1e-9
        assert estimate.auc_high - estimate.auc_low <= MAX_AUC_GAP
        assert estimate.auc == pytest.approx(exact_auc, abs=MAX_AUC_GAP / 2)


def test_approx_medians_are_within_rank_error(spark):
    increasing = np.arange(100_000.0) ** 2
    with_nans = np.where(increasing % 3 == 0, np.nan, increasing % 1001)
    df = spread(spark, rising=increasing, gappy=with_nans, empty=increasing * np.nan)
    actual = to_sorted_pandas(approx_medians(df, df.columns), "column_name").set_index(
        "column_name"
    )

    assert np.isnan(actual["approx_median"]["empty"])
    for name, values in {
        "rising": increasing,
        "gappy": with_nans[~np.isnan(with_nans)],
    }.items():
        assert list(actual.loc[name][:2]) == [
            len(values),
            len(increasing) - len(values),
        ]
        assert is_within_rank_error(actual["approx_median"][name], values, 0.5, 0.001)


def test_approx_quartiles_are_within_rank_error_for_any_group_size(spark):
    rng = np.random.default_rng(9)
    rates_by_size = {size: rng.lognormal(2, 0.5, size) for size in (1, 7, 60_000)}
    rates = np.concatenate(list(rates_by_size.values()))
    sizes = np.repeat(list(rates_by_size), list(rates_by_size))
    df = spread(spark, portfolio_id=sizes, loan_status=sizes * 0, int_rate=rates)

    for group in to_sorted_pandas(
        estimated_rate_quartiles(df), "portfolio_id"
    ).itertuples():
        values = rates_by_size[group.loan_count]
        assert (group.min_rate, group.max_rate) == (values.min(), values.max())
        for estimate, quantile in (
            (group.q1, 0.25),
            (group.median, 0.5),
            (group.q3, 0.75),
        ):
            assert is_within_rank_error(estimate, values, quantile, 0.01)
