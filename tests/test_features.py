"""Test feature preprocessing, scaling and train/test set preparation."""

import math

import numpy as np
import pytest

from loanloom.features import queries
from loanloom.features.model_inputs import ModelInputs
from loanloom.features.preprocessing import Preprocessor
from loanloom.features.scaling import Scaler
from loanloom.schema import FEATURES, DataError
from loanloom.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_pandas, loans, collect_tuples


def test_ratios_use_imputed_income_and_are_imputed_last(spark):
    loans_df = loans(
        spark,
        [
            {"annual_inc": 20_000.0},
            {"annual_inc": 60_000.0},
            {"annual_inc": math.nan},
            {"annual_inc": 90_000.0, "loan_amnt": 0.0},
            {"annual_inc": 10_000.0, "loan_amnt": None},
        ],
    )
    actual = to_sorted_pandas(Preprocessor.fit(loans_df).transform(loans_df), "loan_id")
    assert list(actual["annual_inc"]) == [20_000, 60_000, 40_000, 90_000, 10_000]
    assert list(actual["inc_to_loan"]) == [2, 6, 4, 4, 4]


@pytest.mark.parametrize(
    ("change", "feature"),
    [
        ({"dti": math.nan}, "dti"),
        ({"term": "36"}, "term_num"),
        ({"loan_amnt": 0.0}, "inc_to_loan"),
    ],
)
def test_fit_raises_on_all_null_feature(spark, change, feature):
    with pytest.raises(DataError, match=f"in: {feature}$"):
        Preprocessor.fit(loans(spark, [change, change]))


def test_preprocessor_ignores_extra_columns(spark):
    loans_df = loans(spark, [{}, {"purpose": "boat"}])
    wide_df = loans_df.selectExpr("*", "7 AS code", "'retail' AS category")
    assert_same_rows(
        Preprocessor.fit(wide_df).transform(wide_df),
        Preprocessor.fit(loans_df).transform(loans_df),
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(DataError, match="grade, dti"):
        ModelInputs.prepare(loans(spark, [{}]).drop("dti", "grade"))


def test_preprocessor_save_load_round_trip(spark, odd_dir, output):
    loans_df = read_table(spark, odd_dir, "loans")
    fitted = Preprocessor.fit(loans_df)
    fitted.save(output)
    loaded = Preprocessor.load(spark, output)
    assert collect_tuples(loaded.transform(loans_df)) == collect_tuples(
        fitted.transform(loans_df)
    )


def test_constant_feature_scales_to_exactly_zero(spark):
    df = spark.range(1003, numPartitions=7).selectExpr(
        *(f"0.1d + id * 0 AS {name}" for name in FEATURES)
    )
    assert set(collect_tuples(Scaler.fit(df).transform(df))) == {(0.0,) * len(FEATURES)}


def test_scaler_is_fit_on_balanced_training_set(spark, odd_dir):
    actual = to_sorted_pandas(queries.split_and_balance(spark, odd_dir), "loan_id")
    features = to_sorted_pandas(queries.feature_table(spark, odd_dir), "loan_id")[
        list(FEATURES)
    ].to_numpy()
    balanced = features.repeat(actual["copies"], axis=0)
    expected = (features - balanced.mean(axis=0)) / balanced.std(axis=0)
    np.testing.assert_allclose(np.stack(actual["scaled"]), expected, atol=1e-9)

    copies = actual.groupby(["split", "loan_status"])["copies"].sum()
    assert copies["test"].sum() == 0
    assert copies["train", 0] == copies["train", 1]
    assert list(actual["split"]) == list(
        to_sorted_pandas(queries.stratified_split(spark, odd_dir), "loan_id")["split"]
    )


def test_saved_train_and_test_sets_are_disjoint(spark, odd_dir, output):
    inputs = ModelInputs.prepare(read_table(spark, odd_dir, "loans"))
    inputs.save(output)
    train_df, test_df, unscaled_df, scaler_df = (
        spark.read.parquet(output.location(name))
        for name in ("train_scaled", "test_scaled", "test_unscaled", "scaler")
    )
    assert train_df.join(test_df, "loan_id").isEmpty()
    assert train_df.selectExpr("avg(loan_status)").first()[0] == 0.5
    assert_same_rows(inputs.scaler.transform(unscaled_df), test_df)
    assert scaler_df.count() == len(FEATURES)


def test_fit_on_training_only_excludes_test_set_from_medians(spark):
    loans_df = loans(
        spark, [{"dti": float(i * i), "loan_status": i % 2} for i in range(20)]
    )
    inputs = ModelInputs.prepare(loans_df, fit_on_training_only=True)
    train_pdf = to_sorted_pandas(inputs.loans.where("split = 'train'"), "loan_id")
    assert inputs.preprocessor.medians["dti"] == train_pdf["dti"].median()
