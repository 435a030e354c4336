"""Preprocess loan fields into the 16 numeric model features, imputing missing values."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.features.categories import (
    ENCODED_FEATURES,
    count_categories,
    build_code_lookup,
    build_code_table,
    build_codes_from_counts,
    encode,
)
from loanloom.functions.columns import constant_at_position, map_values, stack_columns
from loanloom.functions.numeric import present
from loanloom.functions.risk import TERM_MONTHS
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.quantiles import (
    column_medians,
    column_quantiles,
    cumulative_medians,
)
from loanloom.schema import (
    FEATURES,
    GRADES,
    LABEL,
    LOAN_FIELDS,
    LOAN_KEY,
    NUMERIC_FIELDS,
    DataError,
    require_columns,
)
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import (
    observe_metrics,
    materialize,
    create_small_dataframe,
    run_concurrently,
)

# Years of employment for each known `emp_length` value, and the fallback for any other value.
EMP_LENGTH_YEARS = {
    "< 1 year": 0,
    "1 year": 1,
    **{f"{n} years": n for n in range(2, 10)},
    "10+ years": 10,
}
UNKNOWN_EMP_LENGTH = -1
GRADE_NUMBERS = {grade: number for number, grade in enumerate(GRADES, 1)}

_MEDIANS_SCHEMA = "feature string, median double"


@dataclass(frozen=True)
class Preprocessor:
    """Imputation medians and category codes, fitted on training data and applicable to any loans."""

    medians: dict[str, float]
    codes: SkewAwareLookup

    @classmethod
    def fit(cls, loans: DataFrame) -> Self:
        """Fit on `loans`. Raises an error naming the feature if all of its values are missing."""
        require_columns(loans, LOAN_FIELDS)
        jobs = {
            "medians": lambda: _compute_feature_medians(loans),
            "codes": lambda: build_code_lookup(build_code_table(loans)),
        }
        return cls(**run_concurrently(loans.sparkSession, jobs))

    @classmethod
    def fit_before(
        cls, loans: DataFrame, period_col: str, cutoffs: Sequence[int]
    ) -> dict[int, Self]:
        """Fit one preprocessor per cutoff, on the loans whose `period_col` is before that cutoff.

        Takes the same number of passes as a single fit. A cutoff is omitted if any feature has no
        values before it.
        """
        spark = loans.sparkSession
        feature_exprs = _row_level_features()
        features = loans.withColumns(feature_exprs)
        all_medians = (
            cumulative_medians(features, list(feature_exprs), period_col, cutoffs)
            if cutoffs
            else {}
        )
        medians = {
            cutoff: values
            for cutoff, values in all_medians.items()
            if len(values) == len(feature_exprs)
        }
        if not medians:
            return {}
        ratios = {
            f"ratio_{cutoff}": F.when(
                F.col(period_col) < cutoff, _income_to_loan(values["annual_inc"])
            )
            for cutoff, values in medians.items()
        }
        ratios = column_quantiles(features.withColumns(ratios), list(ratios), [0.5])
        counts = materialize(count_categories(loans, [period_col]))

        def fit_for_cutoff(cutoff: int) -> Self:
            codes = build_code_lookup(
                build_codes_from_counts(counts.filter(F.col(period_col) < cutoff))
            )
            return cls(
                medians[cutoff] | {"inc_to_loan": ratios[f"ratio_{cutoff}"][0]}, codes
            )

        valid_cutoffs = (cutoff for cutoff in medians if f"ratio_{cutoff}" in ratios)
        return run_concurrently(
            spark, {cutoff: partial(fit_for_cutoff, cutoff) for cutoff in valid_cutoffs}
        )

    def with_gaps(self, loans: DataFrame) -> DataFrame:
        """Add all features to `loans`, leaving nulls where `transform` would impute the median."""
        return (
            encode(loans, self.codes)
            .withColumns(_row_level_features())
            .withColumn("inc_to_loan", _income_to_loan(self.medians["annual_inc"]))
        )

    def transform(
        self,
        loans: DataFrame,
        keys: Sequence[str] = LOAN_KEY,
        keep: Sequence[str] = (LABEL,),
        skip_imputation: Sequence[str] = (),
    ) -> DataFrame:
        """Return the `keys`, feature and `keep` columns. Each row is transformed independently.

        All features are imputed except those in `skip_imputation`, which is meant for reporting.
        """
        inputs = loans.select(*dict.fromkeys([*keys, *LOAN_FIELDS, *keep]))
        fill_values = {
            name: median
            for name, median in self.medians.items()
            if name not in skip_imputation
        }
        return (
            self.with_gaps(inputs).select(*keys, *FEATURES, *keep).fillna(fill_values)
        )

    def save(self, output: OutputFolder) -> None:
        """Write the `medians` and `category_codes` tables."""
        spark = self.codes.table.sparkSession
        tables = {
            "medians": lambda: create_small_dataframe(
                spark, self.medians.items(), _MEDIANS_SCHEMA
            ),
            "category_codes": lambda: self.codes.table,
        }
        output.tables(spark, tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: OutputFolder) -> Self:
        """Load a preprocessor written by `save`."""
        medians = spark.read.schema(_MEDIANS_SCHEMA).parquet(folder.location("medians"))
        codes = spark.read.parquet(folder.location("category_codes"))
        return cls(dict(medians.collect()), build_code_lookup(codes))


def write_features(loans: DataFrame, output: OutputFolder) -> DataFrame:
    """Fit on `loans`, write the `features` table, and validate that no feature value is missing."""
    # Null and NaN propagate through the sum, so one check covers every feature.
    is_incomplete = present(sum(map(F.col, FEATURES))).isNull()
    features = Preprocessor.fit(loans).transform(loans)
    features, observation = observe_metrics(
        features, incomplete=F.count_if(is_incomplete)
    )
    stored_features = output.table("features", features)
    if observation.get["incomplete"]:
        raise DataError(
            f"{observation.get['incomplete']} loans still lack a feature after filling"
        )
    return stored_features


def compute_imputation_stats(loans: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return each feature's imputed count, fill value and summary statistics after imputation."""
    raw_features = preprocessor.with_gaps(loans.select(*LOAN_FIELDS))
    medians = preprocessor.medians | column_medians(
        raw_features, list(ENCODED_FEATURES.values())
    )
    fill_value = constant_at_position(medians[name] for name in FEATURES)
    return (
        raw_features.select(stack_columns(FEATURES))
        .withColumn("filled", F.coalesce("value", fill_value))
        .groupBy("place")
        .agg(
            constant_at_position(FEATURES).alias("feature"),
            F.count_if(F.isnull("value")).alias("filled_count"),
            fill_value.alias("fill_value"),
            F.avg("filled").alias("mean_value"),
            F.stddev_pop("filled").alias("std_value"),
            F.min("filled").alias("min_value"),
            F.max("filled").alias("max_value"),
            F.count_if(present("filled").isNull()).alias("residual_missing"),
        )
        .drop("place")
    )


def _row_level_features() -> dict[str, Column]:
    """Return expressions for the features that need no fitting, null where they can't be derived."""
    numeric_exprs = {name: present(name) for name in NUMERIC_FIELDS}
    return numeric_exprs | {
        "term_num": map_values("term", TERM_MONTHS),
        "grade_num": map_values("grade", GRADE_NUMBERS).cast("double"),
        "emp_length_num": map_values(
            "emp_length", EMP_LENGTH_YEARS, UNKNOWN_EMP_LENGTH
        ).cast("double"),
        "monthly_payment_est": numeric_exprs["loan_amnt"]
        * (numeric_exprs["int_rate"] / 100)
        / 12,
    }


def _income_to_loan(median_income: float) -> Column:
    return F.try_divide(F.coalesce("annual_inc", F.lit(median_income)), "loan_amnt")


def _compute_feature_medians(loans: DataFrame) -> dict[str, float]:
    """Compute the imputation medians. `inc_to_loan` comes last because it uses imputed incomes."""
    feature_exprs = _row_level_features()
    features = loans.withColumns(feature_exprs)
    medians = column_medians(features, list(feature_exprs))
    ratios = features.select(
        _income_to_loan(medians["annual_inc"]).alias("inc_to_loan")
    )
    return medians | column_medians(ratios, ["inc_to_loan"])
