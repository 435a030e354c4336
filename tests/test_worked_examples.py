"""Report tests on six synthetic loans, with expected values derived by hand or from formulas."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pytest import approx

from loanloom.decisions import queries as decisions
from loanloom.evaluation import queries as evaluation
from loanloom.ingest import queries as ingest
from loanloom.models import queries as models
from loanloom.profiling import queries as profiling
from tests import odd_tables
from tests.support import DEFAULT_LOAN, collect_tuples

# Each loan is 10,000 at 10% for three years: it earns 3,000 if repaid and loses 6,000 on default.
SCORES = np.array([0.1, 0.2, 0.5, 0.1, 0.2, 0.8])
LABELS = np.array([0, 0, 1, 1, 0, 1])
YEARS = [2015, 2015, 2015, 2016, 2016, 2016]
DEBT_RATIOS = [10.0, 10.0, 20.0, 10.0, 20.0, 20.0]
SECOND_SCORES = [0.2, 0.2, 0.1, 0.1]
STATUS_TRANSITIONS = [
    ("Current", "Fully Paid"),
    ("Issued", None),
    ("Current", "Fully Paid"),
    ("Default", "Current"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    loans = [
        DEFAULT_LOAN
        | {"loan_id": i, "portfolio_id": 1, "issue_date": date(YEARS[i], 6, 1)}
        | {"dti": DEBT_RATIOS[i], "loan_status": int(label)}
        for i, label in enumerate(LABELS)
    ]
    application_overrides = [
        {"dti": 5.0},
        {"dti": None},
        {"dti": 40.0, "pub_rec": 2.0, "term": "60 months"},
        {},
    ]
    tables = {
        "loans": loans,
        "loan_scores": [
            {"loan_id": i, "model_name": name, "default_prob": float(score)}
            for name, scores in (("a", SCORES), ("b", SECOND_SCORES))
            for i, score in enumerate(scores)
        ],
        "applications": [
            DEFAULT_LOAN
            | {"application_id": i, "submitted_at": datetime(2019, 1, 9)}
            | overrides
            for i, overrides in enumerate(application_overrides)
        ],
        "recovery_rates": [
            {"purpose": "car", "valid_from": date(2016, 1, 1), "recovery_rate": 0.9}
        ],
        "loan_exports": [
            {
                "row_id": i,
                "loan_id": i,
                "export_date": date(2019, 1, 1),
                "loan_status": old_status,
            }
            for i, (old_status, _) in enumerate(STATUS_TRANSITIONS)
        ],
        "status_updates": [
            {
                "update_id": i,
                "loan_id": i,
                "status_at": datetime(2019, 2, 1),
                "loan_status": new_status,
            }
            for i, (_, new_status) in enumerate(STATUS_TRANSITIONS)
        ],
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("worked"), tables)
    return lambda query, where="true": query(spark, data_dir).filter(where)


def test_roll_rates(run):
    assert collect_tuples(run(ingest.status_roll_rates)) == [
        ("current", "current", 1, 1 / 3),
        ("current", "paid", 2, 2 / 3),
        ("lost", "current", 1, 1.0),
    ]


def test_information_value(run):
    iv_by_column = dict(collect_tuples(run(profiling.field_information_value)))
    assert iv_by_column.pop("dti") == approx(2 * (2 / 3 - 1 / 3) * math.log(2))
    assert set(iv_by_column.values()) == {0}


def test_application_drift(run):
    (row,) = run(profiling.application_drift, "column_name = 'dti'").collect()
    psi = sum(
        (0.25 - share) * math.log(0.25 / share) for share in (0.5, 0.5, 0.0001, 0.0001)
    )
    assert row[1:] == (date(2019, 1, 1), 4, 0.25, approx(psi))


def test_decline_reasons(run):
    reasons = collect_tuples(run(models.decline_reasons))
    odds = math.exp(-1.5 - 0.1 + 0.8 - 0.15 - 0.1 + 0.6 + 0.3) / math.sqrt(6)
    assert reasons == [
        (2, approx(odds / (1 + odds)), rank, feature, approx(contribution))
        for rank, feature, contribution in (
            (1, "pub_rec", 0.6),
            (2, "dti", 0.5),
            (3, "term", 0.3),
        )
    ]


def test_score_separation(run):
    (row,) = run(evaluation.score_separation, "model_name = 'a'").collect()
    assert row[1:] == approx((2 * 6.5 / 9 - 1, 2 / 3, 0.5, 2 / 3, 0))


def test_auc_confidence_interval(run):
    (row,) = run(evaluation.auc_confidence_interval, "model_name = 'a'").collect()
    concordance = (np.sign(SCORES[LABELS == 1, None] - SCORES[LABELS == 0]) + 1) / 2
    std_error = math.sqrt(
        sum(concordance.mean(axis=axis).var(ddof=1) / 3 for axis in (0, 1))
    )
    assert (row.auc, row.standard_error) == approx((6.5 / 9, std_error))
    assert (row.auc_low, row.auc_high) == approx(
        (6.5 / 9 - 1.96 * std_error, 1), abs=1e-4
    )


def test_probability_accuracy(run):
    (row,) = run(evaluation.probability_accuracy, "model_name = 'a'").collect()
    brier = (0.01 + 0.04 + 0.25 + 0.81 + 0.04 + 0.04) / 6
    log_loss = -math.log(0.9 * 0.8 * 0.5 * 0.1 * 0.8 * 0.8) / 6
    assert row[1:] == approx((6, log_loss, brier, 1 - brier / 0.25))


def test_calibration_deciles(run):
    deciles_df = run(evaluation.score_calibration_deciles, "model_name = 'a'")
    assert collect_tuples(
        deciles_df, "decile", "mean_prob", "default_count", "captured_share"
    ) == [
        (1, 0.8, 1, 1 / 3),
        (2, 0.5, 1, 2 / 3),
        (4, 0.2, 0, 2 / 3),
        (6, 0.2, 0, 2 / 3),
        (7, 0.1, 0, 2 / 3),
        (9, 0.1, 1, 1.0),
    ]


def test_tier_migration(run):
    assert collect_tuples(
        run(evaluation.tier_migration).drop("model_a", "model_b")
    ) == [
        ("High", "Low", 1, 1.0, 10_000, 1.0),
        ("Low", "Low", 1, 1.0, 10_000, 0.5),
        ("Low", "Medium", 1, 0.0, 10_000, 0.5),
        ("Medium", "Medium", 1, 0.0, 10_000, 1.0),
    ]


def test_downturn_stress_test_with_tripled_odds(run):
    stressed_df = run(
        decisions.downturn_stress_test, "model_name = 'a' AND odds_factor = 3"
    )
    high_tier_prob_sum = 2 * 3 / 7 + 3 / 4 + 12 / 13
    assert collect_tuples(
        stressed_df, "risk_tier", "row_count", "total_el", "net_profit"
    ) == [
        (
            "High",
            4,
            approx(6000 * high_tier_prob_sum),
            approx(12_000 - 9000 * high_tier_prob_sum),
        ),
        ("Medium", 2, approx(3000), approx(1500)),
    ]


def test_portfolio_actual_vs_expected_loss(run):
    (row,) = run(decisions.portfolio_loss_surprises, "model_name = 'a'").collect()
    loss_stddev = 6000 * math.sqrt(0.09 + 0.16 + 0.25 + 0.09 + 0.16 + 0.16)
    assert row[2:] == approx((6, 11_400, 18_000, loss_stddev, 6600 / loss_stddev))


def test_threshold_backtest(run):
    (row,) = run(decisions.threshold_backtest, "model_name = 'a'").collect()
    first_threshold_above_20_pct = round(0.05 + 14 * 0.55 / 49, 4)
    assert row[1:] == approx(
        (2016, first_threshold_above_20_pct, 3, 2, 1, 2100 + 1200, 3000 - 6000)
    )


def test_expected_loss_by_loan_type(run):
    (row,) = run(decisions.expected_loss_by_loan_type, "model_name = 'a'").collect()
    assert row[1:] == ("car", 6, 3, approx(0.8 * 6000 + 1.1 * 1000), approx(1.9 * 6000))
