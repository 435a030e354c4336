"""Test helpers for building inputs, comparing results and computing reference statistics."""

import csv
import json
import tempfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from loanloom import cli
from loanloom.schema import TABLES, table_schema
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import create_small_dataframe

# A typical synthetic loan. Tests override only the fields they exercise.
DEFAULT_LOAN = {
    "loan_amnt": 10_000.0,
    "term": "36 months",
    "int_rate": 10.0,
    "grade": "B",
    "emp_length": "3 years",
    "home_ownership": "RENT",
    "annual_inc": 50_000.0,
    "purpose": "car",
    "dti": 15.0,
    "delinq_2yrs": 0.0,
    "fico_range_low": 700.0,
    "open_acc": 9.0,
    "pub_rec": 0.0,
    "revol_util": 40.0,
    "loan_status": 0,
}


def create_local_session() -> SparkSession:
    """Create a small local SparkSession with the Spark UI disabled."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of table `name`, filling omitted columns with null."""
    values = ([row.get(column) for column in TABLES[name]] for row in rows)
    return create_small_dataframe(spark, values, table_schema(name))


def loans(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Create one loan per mapping in `overrides`, based on `DEFAULT_LOAN`, with IDs from 0."""
    rows = (
        {"loan_id": loan_id, **DEFAULT_LOAN, **override}
        for loan_id, override in enumerate(overrides)
    )
    return table(spark, "loans", rows)


def spread(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a multi-partition DataFrame from equal-length columns."""
    return spark.createDataFrame(
        pa.table({name: list(v) for name, v in columns.items()})
    )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect `df` into a pandas DataFrame sorted by `sort_columns`."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples in a deterministic order."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return `df` instrumented with an accumulator that counts the rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_table = actual.toArrow()
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        assert row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def command(name: str, output: OutputFolder, **options) -> int:
    """Run a CLI command and return its exit code."""
    args = [
        f"--{option.replace('_', '-')}={value}" for option, value in options.items()
    ]
    return cli.main([name, f"--output={output.path}", *args])


def read_csv_rows(output: OutputFolder, name: str) -> list[dict]:
    """Read a CSV output as a list of dicts."""
    return list(
        csv.DictReader(Path(output.location(f"{name}.csv")).read_text().splitlines())
    )


def read_json_rows(output: OutputFolder, name: str) -> list[dict]:
    """Read a JSON Lines output as a list of dicts."""
    return list(
        map(json.loads, Path(output.location(f"{name}.json")).read_text().splitlines())
    )


def list_parquet_files(output: OutputFolder) -> set[Path]:
    """Return the paths of all Parquet files under the output folder."""
    return set(Path(output.path).rglob("*.parquet"))


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute the AUC by brute force over all pairs of a defaulted and a paid loan."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, c: float = 0.5
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method; return intercept and coefficients."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (p * (1 - p))) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in arrow_table.schema]

    def floats_last_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        floats = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return non_floats, floats

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)),
        key=floats_last_key,
    )
