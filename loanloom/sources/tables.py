"""Readers for the lender's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.csv_files import CsvFiles, csv_files_from_records


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its on-disk schema, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, table))


def get_export_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Load the `export_records` table as `CsvFiles`."""
    return csv_files_from_records(read_table(spark, data_dir, "export_records"))


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate on `application_id`, since the feed redelivers some applications unchanged."""
    return applications.dropDuplicates(["application_id"])
