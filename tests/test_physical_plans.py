"""Physical plan checks that ensure the jobs scale to large tables."""

import re

import pytest

from loanloom.decisions import queries as decisions
from loanloom.evaluation import queries as evaluation
from loanloom.features import queries as features
from loanloom.ingest import history
from loanloom.ingest.cleaning import parse_records
from loanloom.ingest.export_files import parse_file_cells, detect_file_layouts
from loanloom.models import queries as models
from loanloom.profiling import queries as profiling
from loanloom.sources.csv_files import read_csv_files
from loanloom.sources.tables import get_export_files, read_table
from loanloom.tuning import default_settings


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_cleaning_avoids_shuffle_and_prunes_free_text_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(parse_records(read_table(spark, small_dir, "loan_exports")))
    assert not re.search("Exchange|Python", plan)
    assert not columns_read(plan) & {"description", "emp_title"}


def test_csv_record_parsing_avoids_shuffle_and_python_udfs(spark, small_dir, plan_of):
    files = get_export_files(spark, small_dir)
    plan = plan_of(parse_file_cells(files.records, detect_file_layouts(files)))
    assert not re.search(r"\bExchange|Python", plan)


def test_plain_csv_scan_avoids_shuffle_and_python_udfs(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text('emp_title,loan_status\n5" pipe fitter,"Default"\n')
    files = read_csv_files(spark, str(tmp_path))
    plan = plan_of(parse_file_cells(files.records, detect_file_layouts(files)))
    assert "Scan text" in plan and not re.search(r"\bExchange|Python", plan)


def test_status_history_spreads_skewed_key_across_partitions(
    spark, output, monkeypatch, as_if_huge
):
    totals_by_block = history.totals_by_block
    max_partition_shares = []

    def spy_totals_by_block(*args, **kwargs):
        totals_df = totals_by_block(*args, **kwargs)
        partition_sizes = totals_df.rdd.glom().map(len).collect()
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return totals_df

    monkeypatch.setattr(history, "totals_by_block", spy_totals_by_block)
    single_loan_df = spark.range(400).selectExpr(
        "5L AS loan_id",
        "id AS row_id",
        "date_add(DATE '2019-01-01', int(id)) AS export_date",
        "if(id % 2 = 0, 'Current', 'Default') AS loan_status",
    )
    updates_df = single_loan_df.withColumnsRenamed(
        {"row_id": "update_id", "export_date": "status_at"}
    )
    assert (
        history.StatusHistory(spark, output).merge(single_loan_df, updates_df).count()
        == 400
    )
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.5


def test_threshold_sweep_scans_each_table_once_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(decisions.optimal_threshold(spark, small_dir))
    required_columns = (
        "loan_id model_name default_prob loan_amnt int_rate term loan_status"
    )
    assert (plan.count("ReadSchema"), columns_read(plan)) == (
        2,
        set(required_columns.split()),
    )


@pytest.mark.parametrize(
    "query", [features.stratified_split, models.scorecard_pd, profiling.rate_outliers]
)
def test_row_level_queries_avoid_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [profiling.approx_fill_medians, profiling.approx_rate_quartiles]
)
def test_sketches_preserve_scan_parallelism_regardless_of_core_count(
    spark, book, tmp_path, query
):
    book.repartition(40).write.parquet(str(tmp_path / "loans.parquet"))
    sc = spark.sparkContext
    one_file_per_task = {"spark.sql.files.minPartitionNum": "999"}
    with default_settings(spark, one_file_per_task):
        sketches_df = query(spark, str(tmp_path))
        sc.setJobGroup(query.__name__, "")
        sketches_df.collect()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        == 40
    )


def test_top_expected_losses_applies_partial_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        decisions.top_expected_losses(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc,
        decisions.exact_optimal_cutoff,
        decisions.portfolio_policy_tiers,
    ],
)
def test_large_tables_avoid_broadcast_and_single_partition(
    spark, small_dir, plan_of, as_if_huge, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search("Broadcast|SinglePartition|CartesianProduct|Python", plan)
