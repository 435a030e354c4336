"""Test the models against brute-force reference fits and check holdout performance."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from loanloom import workspace
from loanloom.features import sql as features_sql
from loanloom.features.model_inputs import ModelInputs
from loanloom.features.preprocessing import Preprocessor
from loanloom.models import queries, training
from loanloom.models.calibration import calibrate_intercepts
from loanloom.models.deployment import ApplicationScorer
from loanloom.models.forest import ForestSettings
from loanloom.models.isotonic import IsotonicMapping
from loanloom.models.logistic import LogisticModel
from loanloom.models.scorecard import Scorecard
from loanloom.models.validation import validate_walk_forward
from loanloom.schema import FEATURES, DataError
from loanloom.sources.tables import deduplicate_applications, read_table
from loanloom.tuning import default_settings
from tests.support import (
    with_read_counter,
    to_sorted_pandas,
    loans,
    fit_logistic_newton,
    pairwise_auc,
    run_sql,
    spread,
    collect_tuples,
)

SMALL_FOREST = ForestSettings(trees=30, max_depth=6)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def is_auc_within_tolerance(auc: float, test_size: int) -> bool:
    """Return whether the AUC is close to the roughly 0.71 achievable on the sample data."""
    return abs(auc - 0.71) < 0.05 + 2.5 / math.sqrt(test_size)


@pytest.fixture(scope="module")
def inputs(book) -> ModelInputs:
    return ModelInputs.prepare(book)


@pytest.fixture(scope="module")
def models(inputs) -> training.TrainedModels:
    return training.TrainedModels.train(inputs, SMALL_FOREST)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_logistic_fit_matches_newton_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    scaled_pdf = run_sql(features_sql.STANDARDIZE_FEATURES, data_dir).to_pandas()
    expected = fit_logistic_newton(
        scaled_pdf[list(FEATURES)].to_numpy(), scaled_pdf["loan_status"].to_numpy()
    )
    actual = to_sorted_pandas(
        queries.logistic_regression_fit(spark, data_dir), "feature"
    ).set_index("feature")
    actual = actual.loc[["intercept", *FEATURES]]
    np.testing.assert_allclose(actual["coefficient"], expected, atol=1e-4)
    np.testing.assert_allclose(actual["odds_ratio"], np.exp(actual["coefficient"]))


def test_constant_feature_has_zero_coefficient(spark):
    loans_df = loans(
        spark, [{"dti": float(i), "loan_status": int(i % 7 < i / 9)} for i in range(40)]
    )
    features_df = Preprocessor.fit(loans_df).transform(loans_df)
    coefs = LogisticModel.fit(features_df).coefficients
    assert [name for name, coef in coefs.items() if coef] == ["dti"]


@pytest.mark.parametrize(
    "own", [{}, {"minPartitionNum": "4"}, {"maxPartitionBytes": "128m"}]
)
def test_logistic_fit_bounds_rows_per_partition(spark, monkeypatch, own):
    original_fit = LogisticRegression.fit
    partition_sizes = []

    def spy_fit(estimator, df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    loans_df = loans(
        spark, [{"dti": float(i), "loan_status": int(i % 5 == 0)} for i in range(2000)]
    )
    inputs = ModelInputs.prepare(loans_df)
    with default_settings(
        spark, {f"spark.sql.files.{name}": own[name] for name in own}
    ):
        training.fit_logistic(inputs)
    assert (
        sum(partition_sizes) == inputs.weighted.count() and max(partition_sizes) <= 400
    )


def test_training_raises_when_split_has_single_class(spark, inputs):
    with pytest.raises(DataError, match="both paid and defaulted"):
        LogisticModel.fit(inputs.loans.where("loan_status = 0"))
    single_default_df = loans(spark, [{"loan_status": int(i == 0)} for i in range(20)])
    with pytest.raises(DataError, match="must each include"):
        training.TrainedModels.train(ModelInputs.prepare(single_default_df))


def test_sample_weights_are_equivalent_to_oversampling(inputs, models):
    oversampled_pdf = to_sorted_pandas(
        inputs.scaler.transform(inputs.balanced), "loan_id"
    )
    expected = fit_logistic_newton(
        oversampled_pdf[list(FEATURES)].to_numpy(),
        oversampled_pdf["loan_status"].to_numpy(),
    )
    actual = [models.logistic.intercept, *models.logistic.coefficients.values()]
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_both_models_reach_expected_holdout_metrics(spark, models, output):
    metrics = models.save_evaluation(output).collect()
    predictions = to_sorted_pandas(
        spark.read.parquet(output.location("test_predictions")), "loan_id"
    )
    assert {row.model_name for row in metrics} == {training.LOGISTIC, training.FOREST}
    for row in metrics:
        model_pdf = predictions[predictions["model_name"] == row.model_name]
        assert model_pdf["default_prob"].between(0, 1).all()
        assert row.auc == pytest.approx(
            pairwise_auc(model_pdf["default_prob"], model_pdf["actual_default"])
        )
        assert (
            row.true_defaults
            == (model_pdf["predicted_default"] & model_pdf["actual_default"]).sum()
        )
        assert is_auc_within_tolerance(row.auc, row.test_size)
        assert row.avg_precision > row.test_defaults / row.test_size + 0.05


def test_feature_importances_sum_to_one_with_int_rate_in_top_five(spark, models):
    actual = to_sorted_pandas(models.forest.importances(spark), "position")
    assert models.forest.trees.getNumTrees == SMALL_FOREST.trees
    assert actual["importance"].sum() == pytest.approx(1)
    assert actual["importance"].is_monotonic_decreasing
    assert "int_rate" in set(actual["feature"][:5])


def test_forest_is_independent_of_partitioning_and_test_set(spark, inputs, models):
    train_only_inputs = replace(
        inputs, loans=inputs.loans.where("split = 'train'").repartition(5)
    )
    refit_forest = training.fit_forest(train_only_inputs, SMALL_FOREST)
    assert collect_tuples(refit_forest.importances(spark)) == collect_tuples(
        models.forest.importances(spark)
    )


def test_only_holdout_loans_are_scored(spark, medium_dir):
    actual = to_sorted_pandas(
        queries.logistic_holdout_scores(spark, medium_dir), "loan_id"
    )
    test_pdf = actual[actual["split"] == "test"]
    train_pdf = actual[actual["split"] == "train"]
    assert train_pdf[["default_prob", "predicted_default"]].isna().all(axis=None)
    assert (test_pdf["predicted_default"] == (test_pdf["default_prob"] > 0.5)).all()
    auc = pairwise_auc(test_pdf["default_prob"], test_pdf["actual_default"])
    assert is_auc_within_tolerance(auc, len(test_pdf))


def test_prior_correction_preserves_ranking_and_restores_default_rate(
    spark, book, medium_dir
):
    actual = to_sorted_pandas(
        queries.prior_corrected_scores(spark, medium_dir), "balanced_prob"
    )
    loans_pdf = to_sorted_pandas(book, "loan_id").set_index("loan_id")
    train_default_rate = loans_pdf.drop(actual["loan_id"])["loan_status"].mean()
    balanced_odds = actual["balanced_prob"] / (1 - actual["balanced_prob"])
    expected = probability(
        np.log(balanced_odds * train_default_rate / (1 - train_default_rate))
    )
    amounts = loans_pdf["loan_amnt"][actual["loan_id"]].to_numpy()

    np.testing.assert_allclose(actual["default_prob"], expected)
    np.testing.assert_allclose(actual["el"], expected * 0.6 * amounts)
    assert actual["default_prob"].mean() == pytest.approx(
        actual["actual_default"].mean(), abs=0.02
    )


def test_hyperparameters_are_compared_on_same_split(inputs, models):
    comparison_df = training.compare_hyperparameters(
        inputs, [0.005, 0.5], [2, 6], SMALL_FOREST
    )
    actual = to_sorted_pandas(comparison_df, "model_name", "setting").set_index(
        "setting"
    )
    assert list(actual["is_best"]) == list(
        actual["test_auc"] == actual["test_auc"].max()
    )
    assert actual["train_auc"][6] > actual["train_auc"][2]
    assert set(actual["train_rows"]) == {models.train_rows}

    balanced_pdf = to_sorted_pandas(models.logistic.score(inputs.balanced), "loan_id")
    expected = pairwise_auc(balanced_pdf["default_prob"], balanced_pdf["loan_status"])
    assert actual["train_auc"][0.5] == pytest.approx(expected, abs=1e-5)


def test_walk_forward_trains_only_on_prior_years(spark, odd_dir):
    actual = to_sorted_pandas(
        queries.walk_forward_validation(spark, odd_dir), "test_year"
    )
    assert list(actual["test_year"]) == [2014, 2015, 2017]
    for row in actual.itertuples():
        train_query, test_query = (
            f"(FROM {features_sql.LOAN_BOOK} WHERE year(issue_date) {operator} {row.test_year})"
            for operator in "<="
        )
        train_pdf, test_pdf = (
            run_sql(
                f"FROM {features_sql.features(subquery, train_query)}", odd_dir
            ).to_pandas()
            for subquery in (train_query, test_query)
        )
        x_train = train_pdf[list(FEATURES)].to_numpy()
        x_test = test_pdf[list(FEATURES)].to_numpy()
        mean = x_train.mean(axis=0)
        std = x_train.std(axis=0)
        coefs = fit_logistic_newton(
            (x_train - mean) / std, train_pdf["loan_status"].to_numpy()
        )
        scores = probability(coefs[0] + (x_test - mean) / std @ coefs[1:])
        assert (row.train_count, row.test_count) == (len(train_pdf), len(test_pdf))
        assert row.mean_prob == pytest.approx(scores.mean(), rel=1e-3)
        assert row.auc == pytest.approx(
            pairwise_auc(scores, test_pdf["loan_status"]), rel=2e-3
        )


def test_walk_forward_scans_input_once_and_uses_exact_medians(spark, book):
    early_loans_df = book.where("issue_date < '2014-01-01'")
    instrumented_df, read_counter = with_read_counter(early_loans_df)
    assert validate_walk_forward(instrumented_df).count() == 2
    assert read_counter.value == early_loans_df.count()

    with_year_df = book.selectExpr("*", "year(issue_date) AS year")
    preprocessors = Preprocessor.fit_before(with_year_df, "year", [1990, 2013, 2017])
    assert list(preprocessors) == [2013, 2017]
    for year, actual in preprocessors.items():
        expected = Preprocessor.fit(with_year_df.where(f"year < {year}"))
        assert actual.medians == expected.medians
        assert collect_tuples(actual.codes.table) == collect_tuples(
            expected.codes.table
        )


def test_isotonic_recalibration_matches_max_min_formula(spark, odd_dir, any_size):
    actual = to_sorted_pandas(
        queries.recalibrate_scores(spark, odd_dir), "model_name", "loan_id"
    )
    joined = """FROM loan_scores JOIN loans USING (loan_id)
        WHERE NOT isnan(default_prob) ORDER BY model_name, loan_id"""
    joined = run_sql(joined, odd_dir).to_pandas(date_as_object=False)
    assert list(actual["in_fit"]) == list(joined["issue_date"] < "2018-01-01")
    for name, model_pdf in actual.groupby("model_name"):
        labels_by_score = joined.loc[model_pdf.index[model_pdf["in_fit"]]].groupby(
            "default_prob"
        )["loan_status"]
        if not len(labels_by_score):
            assert model_pdf["calibrated_prob"].isna().all() and set(
                model_pdf["risk_tier"]
            ) == {"High"}
            continue
        cum_defaults, cum_counts = (
            np.cumsum([0, *totals])
            for totals in (labels_by_score.sum(), labels_by_score.size())
        )
        fitted_probs = [
            (
                (cum_defaults[k:] - cum_defaults[:k, None])
                / (cum_counts[k:] - cum_counts[:k, None])
            )
            .min(axis=1)
            .max()
            for k in range(1, len(cum_defaults))
        ]
        expected = np.interp(
            model_pdf["default_prob"], labels_by_score.size().index, fitted_probs
        )
        np.testing.assert_allclose(
            model_pdf["calibrated_prob"], expected, atol=1e-12, err_msg=name
        )
        np.testing.assert_allclose(
            model_pdf["el"], expected * 0.6 * joined["loan_amnt"][model_pdf.index]
        )
        tiers = np.array(["Low", "Medium", "High"])[
            np.digitize(expected.round(9), [0.15, 0.35])
        ]
        assert list(model_pdf["risk_tier"]) == list(tiers)


def test_isotonic_mapping_is_constant_within_pools_and_linear_between(spark):
    train_data = {
        "default_prob": [0.2, 0.3, 0.4, 0.4, 0.8],
        "actual_default": [0, 1, 0, 0, 1],
    }
    mapping = IsotonicMapping.fit(spread(spark, model_name=["a"] * 5, **train_data))
    scores_df = spread(
        spark, model_name="aaaaab", default_prob=[0.0, 0.25, 0.35, 0.6, 1.0, 0.5]
    )
    actual = [value for *_, value in collect_tuples(mapping.apply(scores_df))]
    assert actual == pytest.approx([0, 1 / 6, 1 / 3, 2 / 3, 1, None])


def test_reloaded_forest_reproduces_scores_and_correlates_with_scorecard(
    spark, book, medium_dir, output
):
    applications_df = read_table(spark, medium_dir, "applications")
    scorer = ApplicationScorer.fit(book, SMALL_FOREST)
    scorer.save(spark, output)
    forest_df = ApplicationScorer.load(spark, output).score(applications_df)
    assert collect_tuples(forest_df) == collect_tuples(scorer.score(applications_df))

    scorecard_df = Scorecard.fit(book).score(deduplicate_applications(applications_df))
    forest_probs, scorecard_probs = (
        to_sorted_pandas(df, "application_id")["default_prob"]
        for df in (forest_df, scorecard_df)
    )
    assert forest_probs.rank().corr(scorecard_probs.rank()) > 0.65


def test_calibrated_intercepts_match_bisection_reference(spark, odd_dir):
    outlier_rows = [
        {"portfolio_id": 2000, "dti": dti, "loan_status": status}
        for dti, status in ((1e7, 1), (-5e4, 1), (10.0, 0), (12.0, 0), (900.0, 1))
    ]
    loans_df = read_table(spark, odd_dir, "loans").union(loans(spark, outlier_rows))
    scorecard = Scorecard.fit(loans_df)
    scores_by_portfolio = to_sorted_pandas(
        scorecard.score(loans_df), "loan_id"
    ).groupby("portfolio_id", dropna=False)
    actual = to_sorted_pandas(
        calibrate_intercepts(scorecard, loans_df, ["portfolio_id"]), "portfolio_id"
    )
    assert actual["intercept"].isna().sum() == 1

    for (_, portfolio_pdf), intercept in zip(
        scores_by_portfolio, actual["intercept"], strict=True
    ):
        if portfolio_pdf["loan_status"].nunique() == 1:
            assert math.isnan(intercept)
            continue
        low, high = -1e6, 1e6
        for _ in range(80):
            mid = (low + high) / 2
            predicted_defaults = probability(
                portfolio_pdf["log_odds"] - scorecard.intercept + mid
            ).sum()
            low, high = (
                (mid, high)
                if predicted_defaults < portfolio_pdf["loan_status"].sum()
                else (low, mid)
            )
        assert intercept == pytest.approx(low, abs=1e-7)
