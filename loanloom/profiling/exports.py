"""Vintage and portfolio profiles computed from raw exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.numeric import total
from loanloom.ingest.cleaning import parse_records
from loanloom.ingest.current_loans import get_latest_records
from loanloom.operators.quantiles import group_medians
from loanloom.schema import LABEL
from loanloom.workspace import stage_to_parquet

# Maps each source field to its median column in the portfolio profile.
_MEDIAN_NAMES = {
    "loan_amnt": "median_amount",
    "int_rate": "median_rate",
    "annual_inc": "median_income",
    "dti": "median_dti",
}


def default_rate_by_vintage(exports: DataFrame) -> DataFrame:
    """Compute finished and defaulted loan counts and the default rate by issue quarter and grade.

    Only each loan's latest record counts. A high `open_share` means the rate is still preliminary.
    The three raw columns have low cardinality, so pre-aggregating parses each combination once.
    """
    raw_cols = ("issue_d", "grade", LABEL)
    label = cells.outcome(LABEL)
    loan_count = F.col("count")
    finished_count = total(F.when(label.isNotNull(), loan_count))
    default_count = total(label * loan_count)
    return (
        get_latest_records(exports, raw_cols)
        .groupBy(*raw_cols)
        .count()
        .groupBy(
            F.trunc(cells.issue_month("issue_d"), "quarter").alias("issue_quarter"),
            cells.grade_or_other(cells.grade("grade")).alias("grade"),
        )
        .agg(
            F.sum(loan_count).alias("loan_count"),
            finished_count.alias("finished_count"),
            default_count.alias("default_count"),
            F.try_divide(default_count, finished_count).alias("default_rate"),
            ((F.sum(loan_count) - finished_count) / F.sum(loan_count)).alias(
                "open_share"
            ),
        )
    )


def portfolio_profile(exports: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute the size, default rate and exact medians of each portfolio's finished loans."""
    fields = list(_MEDIAN_NAMES)
    parsed_df = parse_records(exports, ["portfolio_id", "loan_id"], fields)
    finished_df = stage_to_parquet(parsed_df.filter(F.col(LABEL).isNotNull()))
    stats_df = finished_df.groupBy("portfolio_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("loan_id").alias("loan_count"),
        F.avg(LABEL).alias("default_rate"),
        total("loan_amnt").alias("total_amount"),
    )
    medians_df = group_medians(
        finished_df, ["portfolio_id"], fields
    ).withColumnsRenamed(_MEDIAN_NAMES)
    return (
        portfolios.select("portfolio_id", "portfolio_name")
        .join(stats_df, "portfolio_id", "right")
        .join(medians_df, "portfolio_id", "left")
    )
