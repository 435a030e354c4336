"""Test risk tiers, pricing and approval thresholds against hand-computed cases."""

import math

import numpy as np
import pytest

from loanloom.decisions import pricing, thresholds
from loanloom.decisions.pricing import Policy
from loanloom.decisions.thresholds import ThresholdGrid
from tests.support import to_sorted_pandas, loans, table, collect_tuples


def price_scores(spark, scores: list, policy: Policy = Policy(), **fields):
    rows = [
        {"loan_id": i, "model_name": "m", "default_prob": p}
        for i, p in enumerate(scores)
    ]
    loans_df = loans(spark, [fields] * len(scores))
    return pricing.price(
        pricing.join_loans(table(spark, "loan_scores", rows), loans_df), policy
    )


def test_boundary_and_missing_scores_get_riskier_tier(spark):
    actual = to_sorted_pandas(
        price_scores(spark, [0.1499, 0.15, 0.3499, 0.35, None, math.nan]), "loan_id"
    )
    assert list(actual["risk_tier"]) == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "High",
    ]


def test_pricing_applies_custom_policy(spark):
    loan = price_scores(spark, [0.2], Policy(0.25, 0.5, 0.75), term="60 months").first()
    assert (loan.risk_tier, loan.lgd) == ("Low", 0.25)
    assert (loan.el, loan.revenue_est) == pytest.approx((500, 4000))


def test_expected_loss_is_computed_without_interest_rate(spark):
    assert collect_tuples(
        price_scores(spark, [0.5], int_rate=math.nan), "el", "revenue_est"
    ) == [(3000, None)]


def test_approval_requires_score_strictly_below_threshold(spark):
    grid_values = np.linspace(0.05, 0.60, 50)
    for scores, first_step_approvals in (
        (grid_values, 0),
        (np.nextafter(grid_values, 0), 1),
    ):
        actual = to_sorted_pandas(
            thresholds.sweep(price_scores(spark, [*scores, None, math.nan])), "step"
        )
        assert list(actual["n_approved"]) == list(
            range(first_step_approvals, first_step_approvals + 50)
        )
        assert list(actual["approval_rate"]) == list(actual["n_approved"] / 52)
        assert list(actual["threshold"]) == list(grid_values.round(4))


def test_select_optimal_breaks_ties_by_lowest_threshold(spark):
    sweep_df = thresholds.sweep(
        price_scores(spark, [0.01, 0.25]), grid=ThresholdGrid(0.1, 0.5, 5)
    )
    assert collect_tuples(
        thresholds.select_optimal(sweep_df), "threshold", "n_approved"
    ) == [(0.3, 2)]


def test_threshold_search_works_without_grouping_columns(spark, any_size):
    scores_df = price_scores(spark, [0.01, 0.25, 0.9]).drop("model_name")
    assert (
        thresholds.select_optimal(thresholds.sweep(scores_df, by=()), by=())
        .first()
        .n_approved
        == 2
    )
    assert thresholds.find_exact_cutoff(scores_df, by=()).first().cutoff == 0.25


def test_exact_cutoff_rejects_all_when_every_loan_is_unprofitable(spark):
    assert collect_tuples(
        thresholds.find_exact_cutoff(price_scores(spark, [0.8, 0.9]))
    ) == [("m", None, 0, 0, 0, 0)]


@pytest.mark.parametrize("shape", [(0.1, 0.5, 1), (0.5, 0.5, 10)])
def test_degenerate_threshold_grid_raises(shape):
    with pytest.raises(ValueError, match="grid"):
        ThresholdGrid(*shape)
