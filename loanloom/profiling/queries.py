"""Query entry points that run each profile on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.preprocessing import Preprocessor
from loanloom.profiling import book, exports
from loanloom.profiling.drift import monthly_drift
from loanloom.profiling.sketches import approx_medians, estimated_rate_quartiles
from loanloom.sources.tables import read_table


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per loan column before preprocessing, ranked highest first."""
    return book.missing_values(read_table(spark, data_dir, "loans"))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of annual income for each loan status."""
    return book.income_histogram(read_table(spark, data_dir, "loans"))


def loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of loan amount for each loan status."""
    return book.amount_histogram(read_table(spark, data_dir, "loans"))


def rate_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the interest rate for each loan status."""
    return book.rate_box_plot(read_table(spark, data_dir, "loans"))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose interest rate is an outlier for their status."""
    return book.rate_outliers(read_table(spark, data_dir, "loans"))


def default_rate_by_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by employment length, alongside the overall rate."""
    return book.default_rate_by_job_length(read_table(spark, data_dir, "loans"))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by grade, alongside the overall rate."""
    return book.default_rate_by_grade(read_table(spark, data_dir, "loans"))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 16 features and the label."""
    loans = read_table(spark, data_dir, "loans")
    preprocessor = Preprocessor.fit(loans)
    return book.feature_correlation(preprocessor.transform(loans), preprocessor)


def field_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each numeric field as a predictor of default."""
    return book.information_values(read_table(spark, data_dir, "loans"))


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and open loan share by issue quarter and grade from raw exports."""
    return exports.default_rate_by_vintage(read_table(spark, data_dir, "loan_exports"))


def portfolio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, default rate and exact medians of finished loans per portfolio from exports."""
    return exports.portfolio_profile(
        read_table(spark, data_dir, "loan_exports"),
        read_table(spark, data_dir, "portfolios"),
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each application field against the training loans."""
    return monthly_drift(
        read_table(spark, data_dir, "applications"),
        read_table(spark, data_dir, "loans"),
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric field within a 0.1% rank error."""
    return approx_medians(read_table(spark, data_dir, "loans"))


def approx_rate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate interest rate quartiles per portfolio and loan status within a 1% rank error."""
    return estimated_rate_quartiles(read_table(spark, data_dir, "loans"))
