"""Check that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

import importlib

import pytest

from tests import odd_tables
from tests.support import assert_same_rows, run_sql

PACKAGES = (
    "plans ingest features profiling models evaluation decisions streaming".split()
)


def discover_queries_with_sql() -> dict:
    """Return {name: (query, SQL)} for queries with a same-named SQL statement in their package."""
    queries_with_sql = {}
    for package in PACKAGES:
        queries = vars(importlib.import_module(f"loanloom.{package}.queries"))
        statements = vars(importlib.import_module(f"loanloom.{package}.sql"))
        for name, query in queries.items():
            if callable(query) and isinstance(statements.get(name.upper()), str):
                queries_with_sql[name] = query, statements[name.upper()]
    return queries_with_sql


QUERIES = discover_queries_with_sql()

# One query per operator that takes a different code path on tables too large for a single node.
SIZE_DEPENDENT_QUERIES = """
    capped_export_load export_file_audit export_status_census apply_status_updates
    application_features default_rate_by_emp_length portfolio_profile score_histogram
    average_precision auc_by_portfolio roc_curve_points score_calibration_deciles
    exact_optimal_cutoff portfolio_policy_tiers business_chart_series
""".split()

# Queries with no fitting step, so their result is defined even on empty input.
EMPTY_INPUT_QUERIES = """
    clean_loans load_export_files capped_export_load export_status_census merge_latest_exports
    apply_status_updates missing_value_report category_codes income_histogram rate_boxplot
    default_rate_by_emp_length portfolio_profile application_drift roc_auc roc_curve_points
    score_calibration_deciles decision_layer_run stream_clean_exports stream_latest_status
    stream_threshold_sweep
""".split()


def assert_query_matches_sql(name: str, spark, data_dir: str) -> None:
    query, statement = QUERIES[name]
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(name, spark, small_dir):
    assert_query_matches_sql(name, spark, small_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_rows(name, spark, odd_dir):
    assert_query_matches_sql(name, spark, odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(name, spark, tmp_path):
    assert_query_matches_sql(name, spark, odd_tables.write(tmp_path, {}))
