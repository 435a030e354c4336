"""Test the corpus jobs' physical plans, task serialization and staging cleanup."""

import re
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from loanloom.llm import queries
from loanloom.llm.chain_field import LinearChainCRF
from loanloom.llm.decontamination import PatternIndex, drop_contaminated
from loanloom.llm.language import LanguagePrototypes
from loanloom.llm.near_dedup import SimilarityConfig
from loanloom.llm.prefix_doubling import HotKeys
from loanloom.llm.staging import StagingArea
from loanloom.llm.toxicity import SentenceModel
from loanloom.sources.tables import read_table


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_copies, queries.document_licenses]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, small_dir, capsys, monkeypatch, query
):
    original_write = StagingArea.write
    monkeypatch.setattr(
        StagingArea, "write", lambda self, df: df.explain() or original_write(self, df)
    )
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_decontamination_evaluates_udf_once_without_shuffle(spark, small_dir, capsys):
    docs, benchmark = (
        read_table(spark, small_dir, name) for name in ("documents", "benchmark")
    )
    drop_contaminated(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert plan.count("by_chunk(") == 1 and "Exchange" not in plan


def test_executor_classes_unpickle_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [
            LinearChainCRF,
            HotKeys,
            SimilarityConfig,
            PatternIndex,
            LanguagePrototypes,
            SentenceModel,
        ]
    )
    script = "import pickle, sys; sys.modules['loanloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_staging_cleanup_preserves_only_retained_tables(spark):
    with StagingArea(spark) as staging_area:
        tables = staging_area.write(spark.range(1)), staging_area.kept(
            staging_area.write(spark.range(2))
        )
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    assert [file.exists() for file in files] == [False, True]
