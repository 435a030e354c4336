"""Invariant checks for queries with no SQL equivalent, run with their full settings."""

import math

import pandas as pd
import pytest

from loanloom.evaluation import queries as evaluation
from loanloom.features import queries as features
from loanloom.features.sql import APPLICATIONS, LOAN_BOOK
from loanloom.ingest.sql import LOAD_EXPORT_FILES
from loanloom.models import queries as models
from loanloom.models.sql import scorecard
from loanloom.plans import queries as plans
from loanloom.profiling import queries as profiling
from tests.support import pairwise_auc, run_sql


@pytest.fixture
def run(spark, medium_dir):
    return lambda query: query(spark, medium_dir).toArrow().to_pandas()


@pytest.fixture
def stored(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/loans.parquet")


@pytest.fixture
def held_out(stored) -> int:
    return math.ceil(len(stored) / 5)


def expected_auc(test_size: int):
    return pytest.approx(0.71, abs=0.05 + 2.5 / math.sqrt(test_size))


def test_csv_risk_run(run, medium_dir):
    tiers = run(plans.csv_risk_run).set_index("risk_tier")
    first_row = tiers.iloc[0]
    assert first_row.dataset_size == run_sql(LOAD_EXPORT_FILES, medium_dir).num_rows
    assert (
        tiers["tier_count"].sum()
        == first_row.test_size
        == math.ceil(first_row.dataset_size / 5)
    )
    assert [first_row.lr_auc, first_row.rf_auc] == [
        expected_auc(first_row.test_size)
    ] * 2
    for tier, (low, high) in {
        "Low": (0, 0.15),
        "Medium": (0.15, 0.35),
        "High": (0.35, 1),
    }.items():
        assert (
            not tiers["tier_count"][tier] or low <= tiers["tier_avg_pd"][tier] <= high
        )


def test_book_risk_run(run, stored, held_out):
    loans = run(plans.book_risk_run)
    test_set = loans[loans["split"] == "test"]
    assert (len(loans), len(test_set)) == (len(stored), held_out)
    assert pairwise_auc(
        test_set["default_prob"], test_set["actual_default"]
    ) == expected_auc(held_out)
    assert test_set["el"].equals(test_set["default_prob"] * 0.6 * test_set["loan_amnt"])


def test_train_and_evaluate_models(run, held_out):
    result = run(models.train_and_evaluate_models)
    assert list(result["auc"]) == [expected_auc(held_out)] * 2
    assert (result["avg_precision"] > result["test_defaults"] / held_out + 0.05).all()


def test_cross_validate_models(run, stored):
    result = run(plans.cross_validate_models)
    assert sorted(result["loan_id"]) == sorted(stored["loan_id"])
    for score_col in ("lr_prob", "default_prob"):
        assert pairwise_auc(
            result[score_col], result["actual_default"]
        ) == expected_auc(len(stored))
    assert 0.40 < result["lr_prob"].mean() < 0.52


def test_forest_feature_importance(run):
    result = run(models.forest_feature_importance).sort_values("position")
    assert list(result["position"]) == list(range(1, 13))
    assert 0.75 <= result["importance"].sum() <= 1
    assert "int_rate" in set(result["feature"][:5])
    assert {"dti", "fico_range_low"} <= set(result["feature"][:10])


def test_model_setting_comparison(run, held_out):
    result = run(models.model_setting_comparison).set_index("setting")
    assert list(result["test_auc"]) == [expected_auc(held_out)] * 5
    assert result["train_auc"][10] > result["train_auc"][5]
    assert list(result.index[result["is_best"]]) == [result["test_auc"].idxmax()]


def test_score_new_applications(run, medium_dir):
    scorecard_scores = run_sql(
        f"FROM {scorecard(APPLICATIONS, LOAN_BOOK, -3.5)}", medium_dir
    ).to_pandas()
    joined = run(models.score_new_applications).merge(
        scorecard_scores, on="application_id", validate="1:1"
    )
    assert len(joined) == len(scorecard_scores)
    assert joined["default_prob_x"].rank().corr(joined["default_prob_y"].rank()) >= 0.65


def test_scorecard_intercept_calibration(run, stored):
    result = run(models.scorecard_intercept_calibration)
    assert result["loan_count"].sum() == len(stored)
    calibrated = result.dropna(subset="intercept")
    is_underestimated = (
        calibrated["default_count"] / calibrated["loan_count"]
        > calibrated["mean_prob_before"]
    )
    assert (is_underestimated == (calibrated["odds_factor"] > 1)).all()


def test_bootstrap_balance(run):
    copies = run(features.bootstrap_balance).groupby("loan_status")["copies"]
    paid, defaulted = copies.size()
    assert list(copies.sum()) == [paid, paid]
    assert copies.var()[1] == pytest.approx(paid / defaulted, rel=0.25)


def test_approx_stable_split(run):
    for _, splits in run(features.approx_stable_split).groupby("loan_status")["split"]:
        assert abs((splits == "test").sum() - len(splits) / 5) <= 2 * math.sqrt(
            len(splits)
        )


def test_approx_fill_medians(run, stored):
    for row in run(profiling.approx_fill_medians).itertuples():
        values = stored[row.column_name].dropna()
        larger_side_count = max(
            (values < row.approx_median).sum(), (values > row.approx_median).sum()
        )
        assert (
            row.value_count == len(values)
            and larger_side_count <= 0.501 * len(values) + 1
        )


def test_approx_rate_quartiles(run, stored):
    result = run(profiling.approx_rate_quartiles)
    assert result["loan_count"].sum() == stored["int_rate"].count()
    assert result.eval("min_rate <= q1 <= median <= q3 <= max_rate").all()


def test_approx_roc_auc(run):
    joined = run(evaluation.approx_roc_auc).merge(
        run(evaluation.roc_auc), on="model_name", suffixes=("", "_exact")
    )
    assert joined.eval(
        "auc_low - 1e-9 <= auc_exact <= auc_high + 1e-9 <= auc_low + 0.002"
    ).all()
