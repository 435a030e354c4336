"""End-to-end tests of the pipelines and the CLI, verified against the output directory."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from loanloom.ingest import sql as ingest_sql
from loanloom.models.forest import ForestSettings
from loanloom.plans.decision_run import decide
from loanloom.plans.risk_run import RunSettings, run_on_book
from loanloom.sinks.outputs import RECEIPTS_DIR
from loanloom.sources.tables import read_table
from tests.support import (
    command,
    read_csv_rows,
    to_sorted_pandas,
    read_json_rows,
    run_sql,
    collect_tuples,
)

RUN_OUTPUTS = """
    missing_value_report income_histogram loan_amount_histogram rate_boxplot feature_correlation
    default_rate_by_emp_length default_rate_by_grade model_metrics test_predictions roc_points
    classification_report feature_importance logistic_coefficients score_histogram scored_loans
    scored_loans.csv risk_tier_summary tier_business_summary business_chart_series
    threshold_sweep.csv model_metrics.json
""".split()
SMALL_FOREST_OPTIONS = {"trees": 5, "depth": 4}


def list_outputs(output) -> set[str]:
    return {path.name for path in Path(output.path).glob("[!.]*")} - {RECEIPTS_DIR}


def test_csv_run_overwrites_synthetic_run_outputs(spark, small_dir, tmp_path, output):
    assert command("run", output, synthetic=3000, **SMALL_FOREST_OPTIONS) == 0
    assert read_json_rows(output, "model_metrics")[0]["data_source"] == "synthetic"

    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    records = (
        pq.read_table(f"{small_dir}/export_records.parquet")
        .sort_by("record_no")
        .to_pandas()
    )
    for file_id, record_texts in records.groupby("file_id")["record_text"]:
        (exports_dir / f"{file_id}.csv").write_bytes("\n".join(record_texts).encode())
    assert (
        command(
            "run", output, csv=exports_dir, row_cap=100, seed=7, **SMALL_FOREST_OPTIONS
        )
        == 0
    )

    (metrics,) = read_json_rows(output, "model_metrics")
    assert (metrics["data_source"], metrics["nrows_used"], metrics["seed"]) == (
        "exports",
        100,
        7,
    )
    assert (
        metrics["dataset_size"]
        == run_sql(ingest_sql.CAPPED_EXPORT_LOAD, small_dir).num_rows
    )
    assert (
        spark.read.parquet(output.location("scored_loans")).count()
        == metrics["test_size"]
    )


def test_undo_balancing_calibrates_scores_to_observed_default_rate(book, output):
    settings = RunSettings(
        "book", undo_balancing=True, forest=ForestSettings(5, max_depth=3)
    )
    test_set = to_sorted_pandas(
        run_on_book(book, output, settings).scored_loans, "loan_id"
    )
    assert test_set["default_prob"].mean() == pytest.approx(
        test_set["actual_default"].mean(), abs=0.03
    )


def test_decide_command_applies_options(spark, odd_dir, output):
    inputs = {
        "scores": f"{odd_dir}/loan_scores.parquet",
        "loans": f"{odd_dir}/loans.parquet",
    }
    options = {
        "recovery_rate": 1,
        "low_limit": 0,
        "lowest": 0.1,
        "highest": 0.3,
        "steps": 3,
    }
    assert command("decide", output, **inputs, **options) == 0
    sweep_df = spark.read.csv(output.location("threshold_sweep.csv"), header=True)
    zero_loss_rows = {(threshold, "0.0") for threshold in ("0.1", "0.2", "0.3")}
    assert set(collect_tuples(sweep_df, "threshold", "total_el")) == zero_loss_rows
    assert not any(
        "Low" in model["risk_tier_counts"]
        for model in read_json_rows(output, "model_metrics")
    )


@pytest.mark.parametrize(
    ("name", "inputs", "written"),
    [
        ("clean", {"exports": "loan_exports"}, {"loans", "load_counts.json"}),
        ("load", {"records": "export_records"}, {"loans", "files"}),
        ("land", {"records": "export_records"}, {"raw_exports", "files"}),
        ("recalibrate", {"scores": "loan_scores", "loans": "loans"}, {"score_mapping"}),
        (
            "history",
            {"exports": "loan_exports", "updates": "status_updates"},
            {"status_periods"},
        ),
        ("scorecard", {"exports": "loan_exports"}, {"scored_loans", "tier_economics"}),
        ("profile", {"exports": "loan_exports"}, {"report", "missing_value_report"}),
        ("merge", {"exports": "loan_exports"}, {"current_loans", "without_loan_id"}),
        (
            "refresh",
            {"exports": "loan_exports", "updates": "status_updates"},
            {"outcomes"},
        ),
    ],
)
def test_batch_commands_write_their_outputs(
    spark, odd_dir, output, name, inputs, written
):
    paths = {option: f"{odd_dir}/{table}.parquet" for option, table in inputs.items()}
    assert command(name, output, **paths) == 0
    assert written <= list_outputs(output)


@pytest.mark.parametrize(
    ("name", "followed", "inputs", "written"),
    [
        ("stream-exports", "loan_exports", {}, "records"),
        ("stream-decisions", "applications", {"loans": "loans"}, "decisions"),
        ("stream-exposure", "applications", {"loans": "loans"}, "report"),
        ("stream-missing", "applications", {}, "report"),
        ("stream-statuses", "status_updates", {}, "latest_status"),
        ("stream-grades", "status_updates", {"exports": "loan_exports"}, "report"),
        ("stream-sweep", "loan_scores", {"loans": "loans"}, "report"),
    ],
)
def test_stream_commands_process_available_data_and_exit(
    spark, odd_dir, output, name, followed, inputs, written
):
    paths = {option: f"{odd_dir}/{table}.parquet" for option, table in inputs.items()}
    assert command(name, output, landing=f"{odd_dir}/{followed}.*", **paths) == 0
    assert any(Path(output.location(written)).rglob("*.parquet"))


def test_run_accepts_cleaned_exports_but_rejects_duplicate_keys(
    spark, small_dir, output, caplog
):
    clean_output = output.child("cleaned")
    run_output = output.child("run")
    assert (
        command("clean", clean_output, exports=f"{small_dir}/loan_exports.parquet") == 0
    )
    assert (
        command("run", run_output, loans=clean_output.location("loans"), key="loan_id")
        == 1
    )
    assert "loan_id is null or repeated" in caplog.text
    assert (
        command(
            "run",
            run_output,
            loans=clean_output.location("loans"),
            bins=16,
            **SMALL_FOREST_OPTIONS,
        )
        == 0
    )
    assert "row_id" in read_csv_rows(run_output, "scored_loans")[0]


def test_command_does_not_overwrite_another_commands_table(
    spark, odd_dir, output, caplog
):
    exports_path = f"{odd_dir}/loan_exports.parquet"
    assert command("clean", output, exports=exports_path) == 0
    cleaned_files = set(Path(output.location("loans")).iterdir())
    assert command("scorecard", output, exports=exports_path) == 0
    assert command("load", output, records=f"{odd_dir}/export_records.parquet") == 1
    assert "is an output of 'clean'" in caplog.text
    assert set(Path(output.location("loans")).iterdir()) == cleaned_files


def test_load_train_and_score_end_to_end(spark, odd_dir, small_dir, output):
    load_output = output.child("loaded")
    model_output = output.child("model")
    assert (
        command("load", load_output, records=f"{small_dir}/export_records.parquet") == 0
    )
    assert (
        command(
            "train",
            model_output,
            loans=load_output.location("loans"),
            **SMALL_FOREST_OPTIONS,
        )
        == 0
    )
    applications_path = f"{odd_dir}/applications.parquet"
    assert (
        command(
            "score", output, model=model_output.path, applications=applications_path
        )
        == 0
    )
    scored = to_sorted_pandas(
        spark.read.parquet(output.location("scored_applications")), "application_id"
    )
    assert list(scored["application_id"]) == list(range(120))
    assert scored["default_prob"].between(0, 1).all()


def test_invalid_input_logs_error_and_writes_no_outputs(spark, odd_dir, output, caplog):
    assert command("run", output, loans=f"{odd_dir}/applications.parquet") == 1
    assert "lacks these columns: loan_id, loan_status" in caplog.text
    assert not Path(output.path).exists()
