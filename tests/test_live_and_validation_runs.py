"""Test open-loan scoring against a reference fit, and cross-validation invariants."""

from threading import Barrier

import numpy as np
import pytest

from loanloom.features import sql as features_sql
from loanloom.ingest import sql as ingest_sql
from loanloom.models import validation
from loanloom.models.forest import ForestSettings
from loanloom.models.training import FOREST, LOGISTIC
from loanloom.models.validation import out_of_fold_scores
from loanloom.operators.sampling import assign_stratified_folds
from loanloom.plans.open_book_run import run_on_open_book
from loanloom.schema import FEATURES, DataError
from loanloom.sources.tables import read_table
from tests.support import (
    command,
    read_csv_rows,
    to_sorted_pandas,
    read_json_rows,
    loans,
    fit_logistic_newton,
    run_sql,
    collect_tuples,
)

LIVE_BOOK = f"""(
    SELECT * FROM (SELECT * EXCLUDE (loan_status) FROM ({ingest_sql.MERGE_LATEST_EXPORTS}))
    JOIN ({ingest_sql.APPLY_STATUS_UPDATES}) USING (loan_id))"""
FINISHED_LOANS = f"(FROM {LIVE_BOOK} WHERE loan_status IS NOT NULL)"
OPEN_LOANS = (
    f"(FROM {LIVE_BOOK} WHERE status_text IN ('Current', 'In Grace Period', 'Issued'))"
)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_open_loan_pricing_matches_reference_fit_on_finished_loans(
    spark, tables, output, request
):
    data_dir = request.getfixturevalue(tables)
    input_tables = {"exports": "loan_exports", "updates": "status_updates"}
    paths = {
        option: f"{data_dir}/{table}.parquet" for option, table in input_tables.items()
    }
    assert command("run-open", output, recovery_rate=0.25, **paths) == 0

    train_pdf, test_pdf, open_pdf = (
        run_sql(f"FROM {subquery} ORDER BY loan_id", data_dir).to_pandas()
        for subquery in (
            *(
                features_sql.features(subset, FINISHED_LOANS)
                for subset in (FINISHED_LOANS, OPEN_LOANS)
            ),
            OPEN_LOANS,
        )
    )
    x_train = train_pdf[list(FEATURES)].to_numpy()
    x_test = test_pdf[list(FEATURES)].to_numpy()
    mean = x_train.mean(axis=0)
    std = x_train.std(axis=0) + (x_train.std(axis=0) == 0)
    coefs = fit_logistic_newton(
        (x_train - mean) / std, train_pdf["loan_status"].to_numpy()
    )
    expected = np.exp(-np.logaddexp(0, -coefs[0] - (x_test - mean) / std @ coefs[1:]))

    actual = to_sorted_pandas(
        spark.read.parquet(output.location("scored_loans")), "loan_id"
    )
    np.testing.assert_allclose(actual["default_prob"], expected, rtol=1e-3, atol=1e-300)
    np.testing.assert_allclose(
        actual["el"], actual["default_prob"] * 0.75 * open_pdf["loan_amnt"]
    )
    term_years = np.where(open_pdf["term"] == "60 months", 5, 3)
    interest = open_pdf["loan_amnt"] * open_pdf["int_rate"] / 100 * term_years
    np.testing.assert_allclose(
        actual["revenue_est"], interest * (1 - actual["default_prob"])
    )

    (metrics,) = read_json_rows(output, "model_metrics")
    assert (metrics["finished_loans"], metrics["open_loans"]) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert metrics["total_el"] == pytest.approx(actual["el"].sum())
    assert len(read_csv_rows(output, "scored_loans")) == min(len(test_pdf), 500)


def test_open_book_run_raises_without_defaulted_loans(spark, small_dir, output):
    exports_df, updates_df = (
        read_table(spark, small_dir, t) for t in ("loan_exports", "status_updates")
    )
    with pytest.raises(DataError, match="paid and defaulted"):
        run_on_open_book(
            exports_df.where("loan_status = 'Fully Paid'"), updates_df.limit(0), output
        )


def test_folds_are_stratified_and_independent_of_row_order(spark, book):
    actual = to_sorted_pandas(assign_stratified_folds(book, ["loan_id"], 5), "loan_id")
    fold_sizes = actual.groupby(["loan_status", "fold"]).size().unstack()
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert (
        abs(actual["fold"].corr(actual["loan_id"]))
        < 0.05
        > abs(actual["fold"].autocorr())
    )
    repartitioned_df = assign_stratified_folds(book.repartition(7), ["loan_id"], 5)
    assert list(to_sorted_pandas(repartitioned_df, "loan_id")["fold"]) == list(
        actual["fold"]
    )
    with pytest.raises(DataError, match="defaulted loan for each"):
        assign_stratified_folds(
            loans(spark, [{"loan_status": int(n < 4)} for n in range(20)]),
            ["loan_id"],
            5,
        )


def test_held_out_fold_does_not_leak_into_training(book):
    def collect_scores(df):
        scored_df = out_of_fold_scores(
            df, folds=2, settings=ForestSettings(4, max_depth=3)
        )
        return collect_tuples(
            scored_df.where("fold = 1 AND loan_id % 2 = 0"), "loan_id", LOGISTIC, FOREST
        )

    is_perturbed = "fold = 1 AND loan_id % 2 = 1"
    perturbed_df = assign_stratified_folds(book, ["loan_id"], 2).selectExpr(
        "* EXCEPT (fold, dti, purpose)",
        f"if({is_perturbed}, 500, dti) AS dti",
        f"if({is_perturbed}, 'a new one', purpose) AS purpose",
    )
    np.testing.assert_allclose(
        collect_scores(perturbed_df), collect_scores(book), rtol=1e-6
    )


def test_models_for_small_folds_are_fit_concurrently(spark, small_dir, monkeypatch):
    start_barrier = Barrier(4, timeout=120)

    def with_barrier(fit):
        def wrapper(*args):
            start_barrier.wait()
            return fit(*args)

        return wrapper

    for name in ("fit_logistic", "fit_forest"):
        monkeypatch.setattr(validation, name, with_barrier(getattr(validation, name)))
    loans_df = read_table(spark, small_dir, "loans")
    scored_df = out_of_fold_scores(
        loans_df, folds=2, settings=ForestSettings(2, max_depth=1)
    )
    assert scored_df.dropna(subset=[LOGISTIC, FOREST]).count() == loans_df.count()
