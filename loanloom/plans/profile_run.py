"""Data profiling pipeline: writes one table per chart and a combined report of their values."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.columns import ColumnOrName, column
from loanloom.ingest.cleaning import clean_exports
from loanloom.profiling import book
from loanloom.schema import LABEL
from loanloom.sinks.outputs import OutputFolder

_BOX_PLOT_STATS = ["q1", "median", "q3", "whisker_low", "whisker_high"]
_HISTOGRAMS = ("income_histogram", "loan_amount_histogram")
# Maps each default-rate chart to its grouping column.
_RATE_CHARTS = {
    "default_rate_by_emp_length": "emp_length",
    "default_rate_by_grade": "grade",
}


def get_profile_builders(loans_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the missing-value report and the charts that need no model features."""
    return {
        "missing_value_report": partial(book.missing_values, loans_df),
        "income_histogram": partial(book.income_histogram, loans_df),
        "loan_amount_histogram": partial(book.amount_histogram, loans_df),
        "rate_boxplot": partial(book.rate_box_plot, loans_df),
        "default_rate_by_emp_length": partial(
            book.default_rate_by_job_length, loans_df
        ),
        "default_rate_by_grade": partial(book.default_rate_by_grade, loans_df),
    }


def profile_exports(exports_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Clean raw exports, write their profile, and return the saved `report` table.

    The report has one row per chart data point, with columns `chart`, `series`, `item` and `value`.
    """
    spark = exports_df.sparkSession
    loans_df = clean_exports(exports_df, output)

    def compute_correlation() -> DataFrame:
        preprocessor = Preprocessor.fit(loans_df)
        return book.feature_correlation(preprocessor.transform(loans_df), preprocessor)

    charts = output.tables(
        spark,
        {"feature_correlation": compute_correlation, **get_profile_builders(loans_df)},
    )
    overall_rate_df = loans_df.agg(F.avg(LABEL).alias("default_rate"))
    return output.table(
        "report", reduce(DataFrame.union, _iter_chart_tables(charts, overall_rate_df))
    )


def _iter_chart_tables(
    charts: Mapping[str, DataFrame], overall_rate_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield each chart's data in the report schema."""
    for chart in _HISTOGRAMS:
        yield _to_report_rows(chart, charts[chart], "status_label", "bin", "density")
    box_stats_df = charts["rate_boxplot"].unpivot(
        "status_label", _BOX_PLOT_STATS, "figure", "rate"
    )
    yield _to_report_rows(
        "rate_boxplot", box_stats_df, "status_label", "figure", "rate"
    )
    for chart, group_col in _RATE_CHARTS.items():
        yield _to_report_rows(
            chart, charts[chart], F.lit("default_rate"), group_col, "default_rate"
        )
        yield _to_report_rows(
            chart, overall_rate_df, F.lit("overall"), F.lit("all"), "default_rate"
        )
    correlation_df = charts["feature_correlation"]
    yield _to_report_rows(
        "feature_correlation", correlation_df, "feature_a", "feature_b", "correlation"
    )


def _to_report_rows(
    chart: str, df: DataFrame, series: ColumnOrName, item: ColumnOrName, value: str
) -> DataFrame:
    report_df = df.select(F.lit(chart), series, column(item).cast("string"), value)
    return report_df.toDF("chart", "series", "item", "value")
