"""Tests for staging intermediate tables, cleanup and overwrite protection."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loanloom import workspace
from loanloom.sinks.versioned import VersionedTable
from tests.support import with_read_counter, collect_tuples


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_staging_path(configured_session, "stage").startswith(
        "hdfs:///shared/loanloom-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_temporary_workspace_cleans_up_only_its_own_files(spark):
    def stage_table() -> Path:
        return Path(
            urlparse(workspace.stage_to_parquet(spark.range(3)).inputFiles()[0]).path
        )

    outside_path = stage_table()
    with workspace.temporary_workspace(spark):
        inside_path = workspace.run_concurrently(spark, {"in a thread": stage_table})[
            "in a thread"
        ]
        assert inside_path.exists()
    assert outside_path.exists() and not inside_path.exists()


def test_cache_if_small_skips_table_with_oversized_row(spark):
    labels_df = spark.range(3).selectExpr("id", "repeat('x', int(id) * 3000) AS label")
    assert workspace.cache_if_small(labels_df) is None
    assert collect_tuples(workspace.cache_if_small(labels_df.filter("id < 2"))) == [
        (0, ""),
        (1, "x" * 3000),
    ]


def test_materialize_computes_large_expensive_table_once(spark, book, monkeypatch):
    monkeypatch.setattr(workspace, "COSTLY_INPUT_BYTES", 1000)
    monkeypatch.setattr(workspace, "SMALL_ROWS", 10)
    instrumented_df, read_counter = with_read_counter(book.select("loan_id"))
    assert (
        workspace.materialize(instrumented_df).count()
        == read_counter.value
        == book.count()
    )


def test_output_overwrites_only_previous_outputs(spark, output):
    spark.range(3).write.parquet(output.location("loans"))
    with pytest.raises(FileExistsError, match="loans"):
        output.table("loans", spark.range(1))
    assert spark.read.parquet(output.location("loans")).count() == 3

    output.table("report", spark.range(5))
    assert collect_tuples(output.table("report", spark.range(1))) == [(0,)]


def test_committed_version_is_not_overwritten(spark, output):
    table = VersionedTable(spark, output.path)
    table.write(spark.range(1), 0, {"first": True})
    table.write(spark.range(5), 0, {"first": False})
    assert (collect_tuples(table.latest()), table.last_note()) == (
        [(0,)],
        {"first": True},
    )


def test_publish_retains_versions_from_previous_runs(spark, output):
    VersionedTable(spark, output.path).publish(spark.range(1), 0)
    second_run_table = VersionedTable(spark, output.path)
    for version in (1, 2, 3):
        second_run_table.publish(spark.range(version), version)
    assert second_run_table.versions() == [0, 2, 3]
