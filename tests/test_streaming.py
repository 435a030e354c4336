"""Streaming jobs must end with the same result after any stop, in any batches."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from loanloom.decisions import pricing, thresholds
from loanloom.sinks import versioned
from loanloom.sources.tables import read_table
from loanloom.streaming import sql
from loanloom.streaming.applications import (
    ApplicationDecisions,
    MissingMonitor,
    TierExposure,
    load_or_fit_scorecard,
)
from loanloom.streaming.exports import ExportCleaning
from loanloom.streaming.feeds import read_file_stream, replay_table
from loanloom.streaming.grades import GradeDefaultRates
from loanloom.streaming.scores import LiveSweep
from loanloom.streaming.statuses import LatestStatus
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    with_read_counter,
    loans,
    run_sql,
    table,
    collect_tuples,
)

# Each job with the table that it follows, what else it is made with, and its expected result.
JOBS = {
    ExportCleaning: ("loan_exports", [], sql.STREAM_CLEAN_EXPORTS),
    ApplicationDecisions: (
        "applications",
        ["scorecard"],
        sql.STREAM_APPLICATION_DECISIONS,
    ),
    TierExposure: ("applications", ["scorecard"], sql.STREAM_WEEKLY_TIER_EXPOSURE),
    MissingMonitor: ("applications", [], sql.STREAM_MISSING_MONITOR),
    LatestStatus: ("status_updates", [], sql.STREAM_LATEST_STATUS),
    GradeDefaultRates: (
        "status_updates",
        ["exports"],
        sql.STREAM_DEFAULT_RATE_BY_GRADE,
    ),
    LiveSweep: ("loan_scores", ["loans"], sql.STREAM_THRESHOLD_SWEEP),
}


def delete_last_commit(output) -> None:
    """Leave the checkpoint as if the job had died just after it stored its last batch."""
    commits = Path(output.location("checkpoint/commits"))
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_job_that_dies_mid_batch_resumes_exactly(
    kind, spark, odd_dir, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_SNAPSHOT", 2)
    followed, needs, statement = JOBS[kind]
    rows = odd_tables.build_tables()[followed]
    landing = tmp_path / "landing"
    book = read_table(spark, odd_dir, "loans")
    makers = {
        "loans": lambda: book,
        "exports": lambda: read_table(spark, odd_dir, "loan_exports"),
        "scorecard": lambda: load_or_fit_scorecard(book, output),
    }

    def land_and_run(*parts: int):
        for part in parts:
            odd_tables.write_parquet_file(
                landing / f"{part}.parquet", followed, rows[part::4]
            )
        job = kind(spark, output, *(makers[need]() for need in needs))
        return job.catch_up(
            read_file_stream(spark, str(landing), followed, files_per_batch=1)
        )

    land_and_run(3, 1)
    delete_last_commit(output)
    assert_same_rows(land_and_run(0, 2), run_sql(statement, odd_dir))


@pytest.mark.parametrize(
    "kind", [GradeDefaultRates, LiveSweep], ids=lambda kind: kind.__name__
)
def test_a_small_batch_costs_the_same_on_a_tenfold_book(kind, spark, tmp_path, output):
    followed, costs = JOBS[kind][0], []
    row = {"update_id": 1, "status_at": datetime(2020, 1, 1), "loan_status": "Default"}
    row |= {"model_name": "champion", "default_prob": 0.1}
    for size in (2_000, 20_000):
        book = spark.range(size).selectExpr(
            "id AS loan_id",
            "id AS row_id",
            "DATE'2019-01-01' AS export_date",
            "'A' AS grade",
            "1e4 AS loan_amnt",
            "9d AS int_rate",
            "'36 months' AS term",
            f"{0 if kind is LiveSweep else repr('Current')} AS loan_status",
        )
        landing = tmp_path / str(size)
        for loan in (1, 2):
            odd_tables.write_parquet_file(
                landing / f"{loan}.parquet", followed, [row | {"loan_id": loan}]
            )
            job = kind(spark, output.child(str(size)), book)
            query = job.start(read_file_stream(spark, str(landing), followed))
            query.awaitTermination()
        (batch,) = (batch for batch in query.recentProgress if batch.numInputRows)
        costs.append((batch.numInputRows, batch.stateOperators[0].numRowsUpdated))
    assert costs == [(1, 1), (1, 1)]


def compute_batch_sweep(spark, scores: list[dict], book):
    """The sweep of all `scores` at once, by a plain join."""
    scored = pricing.join_loans(table(spark, "loan_scores", scores), book)
    return thresholds.mark_optimal(thresholds.sweep(pricing.price(scored))).drop(
        "scored_count"
    )


def test_the_sweep_stores_its_book_in_few_entries(spark, tmp_path, output):
    scores = [{"loan_id": 7, "model_name": "champion", "default_prob": 0.1}]
    book = loans(spark, [{"loan_amnt": 1e3 + number} for number in range(2_000)])
    odd_tables.write_parquet_file(tmp_path / "landing/0.parquet", "loan_scores", scores)
    job = LiveSweep(spark, output, book)
    query = job.start(read_file_stream(spark, str(tmp_path / "landing"), "loan_scores"))
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated < 100
    assert_same_rows(job.result(), compute_batch_sweep(spark, scores, book))


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_the_sweep_matches_null_and_repeated_ids_like_a_join(
    spark, tmp_path, output, id_type
):
    changes = [
        {"loan_id": None},
        {"loan_id": -1, "loan_amnt": None, "term": None},
        {"loan_id": 1, "loan_status": 1, "int_rate": math.nan},
        {"loan_id": 1, "loan_amnt": 500.0, "term": "60 months"},
        {"loan_id": 2, "loan_status": None, "loan_amnt": math.nan},
        *({"loan_amnt": 1e3 + number} for number in range(200)),
    ]
    book = loans(spark, changes)
    book = book.withColumn("loan_id", book["loan_id"].cast(id_type))
    scores = [
        {"loan_id": loan, "model_name": model, "default_prob": probability}
        for loan in (None, -1, 1, 1, 2, 50, 150, 2**40)
        for model, probability in [
            ("a", 0.2),
            (None, 0.4),
            ("b", math.nan),
            ("b", None),
        ]
    ]
    odd_tables.write_parquet_file(tmp_path / "landing/0.parquet", "loan_scores", scores)
    feed = read_file_stream(spark, str(tmp_path / "landing"), "loan_scores")
    assert_same_rows(
        LiveSweep(spark, output, book).catch_up(feed),
        compute_batch_sweep(spark, scores, book),
    )


def test_a_sweep_that_began_with_single_loans_resumes_without_the_book(
    spark, tmp_path, output
):
    class SingleLoans(LiveSweep):
        def _book(self):
            return self._loans.select(
                "loan_id", "loan_amnt", "int_rate", "term", "loan_status"
            )

    book = loans(spark, [{}, {"loan_status": 1}])
    landing = tmp_path / "landing"
    counted, reads = with_read_counter(book)
    scores = [
        {"loan_id": loan, "model_name": "champion", "default_prob": 0.1}
        for loan in (0, 1)
    ]
    jobs = SingleLoans(spark, output, book), LiveSweep(spark, output, counted)
    for score, job in zip(scores, jobs):
        odd_tables.write_parquet_file(
            landing / f"{score['loan_id']}.parquet", "loan_scores", [score]
        )
        result = job.catch_up(read_file_stream(spark, str(landing), "loan_scores"))
    assert_same_rows(result, compute_batch_sweep(spark, scores, book))
    assert reads.value == 0


def open_loans(spark, ids):
    """Export records of open loans of grade A."""
    record = {"export_date": date(2019, 1, 1), "grade": "A", "loan_status": "Current"}
    rows = (
        record | {"row_id": number, "loan_id": loan} for number, loan in enumerate(ids)
    )
    return table(spark, "loan_exports", rows)


def write_status_updates(spark, landing: Path, day: int, status: str | None, ids):
    """The feed, after one more file that gives these loans a status on a day."""
    update = {
        "status_at": datetime(2020, 1, day),
        "loan_status": status,
        "update_id": day,
    }
    rows = [update | {"loan_id": loan} for loan in ids]
    odd_tables.write_parquet_file(landing / f"{day}.parquet", "status_updates", rows)
    return read_file_stream(spark, str(landing), "status_updates", files_per_batch=1)


def test_grade_rates_call_python_once_for_a_thousand_loans(spark, tmp_path, output):
    feed = write_status_updates(
        spark, tmp_path / "landing", 1, "Default", range(0, 10_000, 2)
    )
    job = GradeDefaultRates(spark, output, open_loans(spark, range(10_000)))
    query = job.start(feed)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated <= 10
    assert collect_tuples(job.result()) == [("A", 10_000, 5_000, 5_000, 1.0)]


def test_grade_rates_count_repeated_ids_once_and_null_ids_never(
    spark, tmp_path, output
):
    landing = tmp_path / "landing"
    write_status_updates(spark, landing, 2, "Default", [1, 1, None, 99])
    write_status_updates(spark, landing, 1, "Fully Paid", [1, 2, 2])
    feed = write_status_updates(spark, landing, 3, None, [1, 3])
    job = GradeDefaultRates(spark, output, open_loans(spark, [1, 1, None, 2, 3]))
    assert collect_tuples(job.catch_up(feed)) == [("A", 3, 2, 1, 0.5)]


@pytest.mark.parametrize(("note", "entries"), [({}, 8), ({"loans_per_entry": 100}, 21)])
def test_grade_rates_resume_with_the_entries_of_their_first_start(
    spark, tmp_path, output, monkeypatch, note, entries
):
    book = open_loans(spark, range(2_000))
    landing = tmp_path / "landing"
    with monkeypatch.context() as first_start:
        first_start.setattr(GradeDefaultRates, "_note", lambda _: note)
        feed = write_status_updates(spark, landing, 1, "Default", range(2_000))
        GradeDefaultRates(spark, output, book).catch_up(feed)
    job = GradeDefaultRates(spark, output, book)
    query = job.start(
        write_status_updates(spark, landing, 2, "Fully Paid", range(1_500))
    )
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == entries
    assert collect_tuples(job.result()) == [("A", 2_000, 2_000, 500, 0.25)]


def test_every_record_is_either_kept_or_set_aside_with_its_status(
    spark, odd_dir, output
):
    job = ExportCleaning(spark, output)
    kept = job.catch_up(replay_table(spark, odd_dir, "loan_exports"))
    dropped = read_table(spark, odd_dir, "loan_exports").join(
        kept, "row_id", "left_anti"
    )
    assert_same_rows(
        job.set_aside().select("row_id", "raw_status"),
        dropped.selectExpr("row_id", "loan_status AS raw_status"),
    )
    assert len(list(Path(output.location("checkpoint/commits")).glob("[0-9]"))) == 3


def test_a_restart_keeps_the_scorecard_of_the_first_start(spark, output):
    first = load_or_fit_scorecard(loans(spark, [{"dti": 1.0}]), output)
    assert load_or_fit_scorecard(loans(spark, [{"dti": 30.0}]), output) == first
