"""Data quality audits that show what cleaning would drop, set to null or estimate in raw exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.columns import constant_at_position, map_values
from loanloom.functions.numeric import total
from loanloom.schema import LABEL, NUMERIC_FIELDS
from loanloom.workspace import materialize

_NUMERIC_COLUMNS = (*NUMERIC_FIELDS, "fico_range_high")


def build_load_report(exports: DataFrame) -> DataFrame:
    """Return row counts in four disjoint categories and the default rate, per portfolio and export."""
    is_status_missing = cells.is_missing_value(LABEL)
    label = F.col("label")
    is_banner = is_status_missing & cells.is_banner("loan_amnt", LABEL)
    return (
        exports.withColumn("label", cells.outcome(LABEL))
        .groupBy("portfolio_id", "export_date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_banner).alias("banner_rows"),
            F.count_if(is_status_missing & ~is_banner).alias("no_status_rows"),
            F.count_if(~is_status_missing & label.isNull()).alias("no_outcome_rows"),
            F.count(label).alias("kept_rows"),
            F.avg(label).alias("default_rate"),
        )
    )


def count_statuses(exports: DataFrame) -> DataFrame:
    """Return each distinct trimmed status with its outcome and its row and loan counts."""
    status_counts = materialize(
        exports.groupBy(cells.text(LABEL).alias("status_text")).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loan_id").alias("loan_count"),
        )
    )
    return status_counts.select(
        "status_text",
        map_values(
            cells.outcome("status_text"), {0: "paid", 1: "default"}, "dropped"
        ).alias("outcome"),
        "row_count",
        "loan_count",
        (F.col("row_count") / status_counts.select(F.sum("row_count")).scalar()).alias(
            "row_share"
        ),
    )


def find_invalid_numbers(exports: DataFrame) -> DataFrame:
    """Return one row per non-missing cell in a numeric column that fails to parse."""
    invalid_values = [
        F.when(cells.is_invalid_number(name), F.col(name)) for name in _NUMERIC_COLUMNS
    ]
    # With a non-outer explode, Spark would evaluate the array a second time to check if it is empty.
    return (
        exports.withColumn("bad_cells", F.array(invalid_values))
        .select("*", F.posexplode_outer("bad_cells").alias("place", "raw_text"))
        .filter("raw_text IS NOT NULL")
        .select(
            "row_id",
            constant_at_position(_NUMERIC_COLUMNS).alias("column_name"),
            "loan_id",
            "raw_text",
            cells.outcome(LABEL).isNotNull().alias("row_kept"),
        )
    )


def compute_fico_estimate_errors(exports: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the two fallback FICO estimates, per grade letter.

    The three input columns have low cardinality, so rows are pre-aggregated and each distinct
    combination is parsed only once.
    """
    grade = cells.grade("grade")
    weight = F.col("count")
    fico = F.col("fico")

    def count_non_null(value: Column) -> Column:
        return total(F.when(value.isNotNull(), weight))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), count_non_null(value))

    return (
        exports.groupBy("grade", "fico_range_low", "fico_range_high")
        .count()
        .select(
            weight,
            cells.grade_or_other(F.substring(grade, 1, 1)).alias("grade_letter"),
            cells.fico_from_grade(grade).alias("grade_estimate"),
            cells.number("fico_range_low").alias("fico"),
            cells.fico_from_range_high("fico_range_high").alias("from_band"),
        )
        .filter(fico.isNotNull())
        .groupBy("grade_letter", "grade_estimate")
        .agg(
            count_non_null(fico).alias("row_count"),
            weighted_mean(fico).alias("mean_fico"),
            weighted_mean(F.abs(F.col("grade_estimate") - fico)).alias(
                "grade_abs_error"
            ),
            count_non_null(F.col("from_band")).alias("high_rows"),
            weighted_mean(F.abs(F.col("from_band") - fico)).alias("high_abs_error"),
        )
    )
