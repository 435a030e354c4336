"""Profiles of the typed loans table, used as input for the exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.columns import map_values, position
from loanloom.functions.numeric import clip, present, replace_nans
from loanloom.operators.bands import (
    compute_band_shares,
    compute_decile_cuts,
    jeffreys_divergence,
)
from loanloom.operators.correlation import compute_correlations
from loanloom.operators.distributions import (
    flag_outliers,
    compute_box_plot_stats,
    histogram,
)
from loanloom.operators.running import with_label_rank
from loanloom.schema import (
    FEATURES,
    GRADES,
    LABEL,
    LOAN_COLUMNS,
    LOAN_KEY,
    NUMERIC_FIELDS,
    STATUS_LABELS,
)
from loanloom.workspace import materialize

# Clip incomes to this range so that a few extreme values don't distort the histogram.
INCOME_CHART_RANGE = (0, 200_000)


def with_status_label(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Replace the 0/1 `label_col` with a `status_label` column holding its display name."""
    labeled_df = df.withColumn(label_col, map_values(label_col, STATUS_LABELS))
    return labeled_df.withColumnRenamed(label_col, "status_label")


def missing_values(
    loans: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Return the null/NaN count and percentage of each incomplete column, ranked highest first."""
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in columns]
    return (
        replace_nans(loans)
        .agg(F.count("*").alias("size"), *null_counts)
        .unpivot("size", list(columns), "column_name", "missing_count")
        .filter("missing_count > 0")
        .withColumn(
            "missing_pct", F.rint(1e4 * F.col("missing_count") / F.col("size")) / 100
        )
        .withColumn(
            "position", position(["size"], F.desc("missing_pct"), "column_name")
        )
        .drop("size")
    )


def income_histogram(loans: DataFrame) -> DataFrame:
    """Compute a density histogram of annual income for each loan status."""
    income = clip(present("annual_inc"), *INCOME_CHART_RANGE)
    return with_status_label(histogram(loans, [LABEL], income))


def amount_histogram(loans: DataFrame) -> DataFrame:
    """Compute a density histogram of loan amount for each loan status."""
    return with_status_label(histogram(loans, [LABEL], "loan_amnt"))


def rate_box_plot(loans: DataFrame) -> DataFrame:
    """Compute box plot statistics of the interest rate for each loan status."""
    rates_df = loans.select(LABEL, "int_rate")
    return with_status_label(
        compute_box_plot_stats(rates_df, LABEL, list(STATUS_LABELS), "int_rate")
    )


def rate_outliers(loans: DataFrame, keys: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return loans whose interest rate is outside the box plot fences for their status."""
    columns = [*keys, LABEL, "int_rate"]
    flagged_df = flag_outliers(
        loans.select(*columns), LABEL, list(STATUS_LABELS), "int_rate"
    )
    return with_status_label(
        flagged_df.filter("side IS NOT NULL").select(*columns, "side", "fence")
    )


def default_rates(loans: DataFrame, group_col: str) -> DataFrame:
    """Compute the default rate per `group_col` value, including null, and the overall rate."""
    agg_exprs = F.count("*").alias("loan_count"), F.sum(LABEL).alias("default_count")
    counts_df = materialize(loans.groupBy(group_col).agg(*agg_exprs))
    overall_rate = counts_df.select(
        F.sum("default_count") / F.sum("loan_count")
    ).scalar()
    default_rate = F.col("default_count") / F.col("loan_count")
    return counts_df.withColumns(
        {"default_rate": default_rate, "overall_rate": overall_rate}
    )


def default_rate_by_grade(loans: DataFrame) -> DataFrame:
    """Compute the default rate for grades A to G. Other grades only affect the overall rate."""
    return default_rates(loans, "grade").filter(F.col("grade").isin(*GRADES))


def default_rate_by_job_length(loans: DataFrame) -> DataFrame:
    """Compute the default rate per non-null employment length, ranked in code point order."""
    rates_df = default_rates(loans, "emp_length")
    non_null_df = rates_df.withColumn("is_stated", F.isnotnull("emp_length")).filter(
        "is_stated"
    )
    return with_label_rank(non_null_df, ["is_stated"], "emp_length").select(
        "emp_length",
        (F.col("rank") + 1).cast("int").alias("position"),
        *rates_df.columns[1:],
    )


def feature_correlation(
    features_df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Compute pairwise correlations among the label and the features built by `preprocessor`."""
    centers = {name: preprocessor.medians.get(name, 0.0) for name in (*FEATURES, LABEL)}
    return compute_correlations(features_df, centers)


def information_values(
    loans: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Per field, how differently paid and defaulted loans spread over its tenths and its gaps.

    Unlike a correlation, this sees bends and is not swayed by outliers. By the usual reading, below
    0.02 a field is useless on its own, and above 0.3 it is strong. Null without both outcomes.
    """

    def get_class_shares(label: int) -> Column:
        return F.first(F.when(F.col(LABEL) == label, F.col("shares")), ignorenulls=True)

    return (
        compute_band_shares(loans, compute_decile_cuts(loans, fields), [LABEL])
        .groupBy("column_name")
        .agg(
            jeffreys_divergence(get_class_shares(0), get_class_shares(1)).alias(
                "information_value"
            )
        )
    )
