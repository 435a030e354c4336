"""Test export cleaning and incremental merges of exports and status updates."""

from datetime import date, datetime
from pathlib import Path

import pytest

from loanloom.ingest import sql
from loanloom.ingest.cleaning import clean_exports
from loanloom.ingest.current_loans import CurrentLoans
from loanloom.ingest.history import StatusHistory
from loanloom.ingest.servicing import LoanStatuses
from loanloom.schema import DataError
from loanloom.sinks import folders
from loanloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_json_rows,
    run_sql,
    list_parquet_files,
    table,
    collect_tuples,
)

# Synthetic export records; the last has a malformed interest rate and no final outcome.
RECORDS = [
    {"row_id": 1, "int_rate": "10.65%", "loan_status": "Fully Paid"},
    {"row_id": 2, "int_rate": "n/a", "loan_status": "Charged Off"},
    {"row_id": 3, "int_rate": "ten", "loan_status": "Current"},
]


@pytest.fixture
def exports(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_exports")


def test_cleaning_reports_load_counts(spark, output):
    cleaned_df = clean_exports(table(spark, "loan_exports", RECORDS), output)
    assert collect_tuples(cleaned_df, "row_id", "int_rate", "loan_status") == [
        (1, 10.65, 0),
        (2, None, 1),
    ]
    assert read_json_rows(output, "load_counts") == [
        {"raw_rows": 3, "cleaned_rows": 2, "default_rate": 0.5}
    ]


def test_strict_cleaning_raises_on_malformed_record_that_would_be_dropped(
    spark, output
):
    with pytest.raises(DataError, match="ten"):
        clean_exports(table(spark, "loan_exports", RECORDS), output, strict=True)
    assert not Path(output.path).exists()
    valid_df = table(spark, "loan_exports", RECORDS[:2])
    assert clean_exports(valid_df, output, strict=True).count() == 2


def test_only_status_column_is_required(spark, output):
    raw_df = table(spark, "loan_exports", RECORDS)
    assert (
        collect_tuples(clean_exports(raw_df.drop("int_rate"), output), "int_rate")
        == [(None,)] * 2
    )
    with pytest.raises(DataError, match="loan_status"):
        clean_exports(raw_df.drop("loan_status"), output)


@pytest.mark.parametrize(
    "parts",
    [
        ["export_date = '2019-07-15'", "row_id < 200", "true"],
        ["portfolio_id % 2 = 0", "portfolio_id % 2 != 0"],
        ["row_id >= 250", "row_id BETWEEN 100 AND 249", "row_id < 100"],
        [
            "pmod(hash(row_id), 4) < 2",
            "pmod(hash(row_id), 4) IN (1, 2)",
            "pmod(hash(row_id), 4) > 1",
        ],
    ],
    ids=["by date", "by sender", "backwards", "overlapping"],
)
def test_export_merge_is_order_independent_and_idempotent(
    spark, exports, odd_dir, output, parts
):
    for batch_filter in parts:
        current_loans = CurrentLoans(spark, output)
        merged_df = current_loans.merge(exports.filter(batch_filter))
    assert_same_rows(merged_df, run_sql(sql.MERGE_LATEST_EXPORTS, odd_dir))
    assert_same_rows(current_loans.without_loan_id(), exports.filter("loan_id IS NULL"))

    files_before = list_parquet_files(output)
    CurrentLoans(spark, output).merge(exports)
    assert list_parquet_files(output) == files_before


def test_interrupted_merge_resumes_without_data_loss_or_duplicates(
    spark, exports, odd_dir, output, monkeypatch
):
    create_text = folders.create_text

    def fail_on_second_export(session, location, content):
        if "upserts/v0000000001" in location:
            raise InterruptedError
        create_text(session, location, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_text", fail_on_second_export)
        CurrentLoans(spark, output).merge(exports.filter("portfolio_id % 2 = 0"))

    resumed = CurrentLoans(spark, output)
    assert_same_rows(resumed.merge(exports), run_sql(sql.MERGE_LATEST_EXPORTS, odd_dir))
    assert_same_rows(resumed.without_loan_id(), exports.filter("loan_id IS NULL"))


def test_small_merge_does_not_write_new_snapshot(spark, exports, odd_dir, output):
    CurrentLoans(spark, output).merge(exports.filter("row_id != 7"))
    merged_df = CurrentLoans(spark, output).merge(exports)
    assert_same_rows(merged_df, run_sql(sql.MERGE_LATEST_EXPORTS, odd_dir))
    assert len(list(Path(output.location("current_loans/snapshots")).glob("v*"))) == 1


def test_status_refresh_is_incremental_and_idempotent(spark, exports, odd_dir, output):
    updates_df = read_table(spark, odd_dir, "status_updates")
    for export_filter, update_filter in (
        ("row_id < 100", "update_id % 2 = 0"),
        ("true", "update_id % 2 = 1"),
    ):
        LoanStatuses(spark, output).refresh(
            exports.filter(export_filter), updates_df.filter(update_filter)
        )
    files_before = list_parquet_files(output)
    for _ in range(2):
        statuses = LoanStatuses(spark, output)
        refreshed_df = statuses.refresh(exports, updates_df)
    assert list_parquet_files(output) == files_before
    assert_same_rows(refreshed_df, run_sql(sql.APPLY_STATUS_UPDATES, odd_dir))
    unmatched_query = (
        "SELECT DISTINCT * FROM status_updates ANTI JOIN loan_exports USING (loan_id)"
    )
    assert_same_rows(statuses.unmatched_updates(), run_sql(unmatched_query, odd_dir))


def test_unmatched_update_is_applied_once_export_arrives(spark, output):
    record = {
        "row_id": 1,
        "loan_id": 5,
        "export_date": date(2019, 1, 1),
        "loan_status": "Current",
    }
    update = {"update_id": 9, "loan_id": 5, "status_at": datetime(2019, 1, 1)}
    exports_df = table(spark, "loan_exports", [record])
    updates_df = table(spark, "status_updates", [update | {"loan_status": "Default"}])
    statuses = LoanStatuses(spark, output)
    assert statuses.refresh(exports_df.limit(0), updates_df).isEmpty()
    assert statuses.unmatched_updates().count() == 1
    assert collect_tuples(statuses.refresh(exports_df, updates_df.limit(0))) == [
        (5, 9, "Default", date(2019, 1, 1), 1, None)
    ]
    assert statuses.unmatched_updates().isEmpty()


def test_late_arriving_update_corrects_status_periods(spark, output):
    def make_updates(*events):
        rows = (
            {
                "update_id": day,
                "loan_id": 5,
                "status_at": datetime(2019, 1, day),
                "loan_status": status,
            }
            for day, status in events
        )
        return table(spark, "status_updates", rows)

    record = {
        "row_id": 99,
        "loan_id": 5,
        "export_date": date(2019, 1, 2),
        "loan_status": "Issued",
    }
    exports_df = table(spark, "loan_exports", [record])
    history = StatusHistory(spark, output)
    initial_df = history.merge(
        exports_df, make_updates((2, "Current"), (4, "n/a"), (9, " Current "))
    )
    assert collect_tuples(initial_df) == [
        (5, 1, "Current", None, datetime(2019, 1, 2), None, 2)
    ]
    assert collect_tuples(
        history.merge(exports_df.limit(0), make_updates((6, "Default")))
    ) == [
        (5, 1, "Current", None, datetime(2019, 1, 2), datetime(2019, 1, 6), 1),
        (5, 2, "Default", 1, datetime(2019, 1, 6), datetime(2019, 1, 9), 1),
        (5, 3, "Current", None, datetime(2019, 1, 9), None, 1),
    ]
    assert collect_tuples(history.as_of(datetime(2019, 1, 6)), "loan_status") == [(1,)]
    assert collect_tuples(history.ignored(), "is_update", "id") == [(True, 4)]


def test_history_merge_is_incremental_resumable_and_idempotent(
    spark, exports, odd_dir, output, monkeypatch
):
    updates_df = read_table(spark, odd_dir, "status_updates")
    create_text = folders.create_text

    def fail_on_status_periods(session, location, content):
        if "status_periods" in location:
            raise InterruptedError
        create_text(session, location, content)

    StatusHistory(spark, output).merge(
        exports.filter("row_id < 150"), updates_df.filter("update_id > 99")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_text", fail_on_status_periods)
        StatusHistory(spark, output).merge(
            exports, updates_df.filter("update_id % 2 = 0")
        )
    resumed = StatusHistory(spark, output)
    assert_same_rows(
        resumed.merge(exports, updates_df), run_sql(sql.LOAN_STATUS_HISTORY, odd_dir)
    )

    files_before = list_parquet_files(output)
    StatusHistory(spark, output).merge(exports, updates_df)
    assert list_parquet_files(output) == files_before
