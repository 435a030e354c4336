"""Tests for source mixing: token targets against reference values, and order against schedules."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.curriculum import Curriculum, create_schedule_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus,
    stored,
    count_values,
)


def count_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistribute_targets(sizes: dict) -> dict:
    """Allocate tokens by weight, cap each source at twice its size, and redistribute the excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, 0.0), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        below_cap = [name for name in sources if targets[name] < 2 * sizes[name]]
        for name in below_cap:
            targets[name] += (
                excess * weights[name] / sum(weights[source] for source in below_cap)
            )
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in sources)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in sources}
    return targets


def test_query_meets_targets_within_half_a_document(spark, medium_dir):
    actual = collect_by_id(queries.source_mix(spark, medium_dir))
    rows_by_source = defaultdict(list)
    for doc in stored(medium_dir, "documents"):
        assert actual[doc["doc_id"]]["size"] == count_tokens(doc["text"])
        rows_by_source[doc["source"]].append(actual[doc["doc_id"]])
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in redistribute_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(row["source_size"] == sizes[name] for row in rows)
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        max_doc_size = max(row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - target) <= max_doc_size / 2


def test_query_matches_training_order(spark, tmp_path, any_size):
    rows = [(i, "word " * (i % 7), "en", "abc"[i % 3]) for i in range(300)]
    docs_df = create_corpus(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    sampled_tokens, first_occurrences = Counter(), {}
    for rank, sample in enumerate(Curriculum.plan(docs_df).documents().collect(), 1):
        sampled_tokens[sample.doc_id] += count_tokens(sample.text)
        first_occurrences.setdefault(sample.doc_id, (rank, sample.position))

    actual = collect_by_id(queries.source_mix(spark, str(tmp_path)))
    assert len(first_occurrences) < len(actual) == len(rows)
    for doc_id, row in actual.items():
        assert row["taken"] == sampled_tokens[doc_id]
        assert (row["first_turn"], row["first_position"]) == first_occurrences.get(
            doc_id, (None, None)
        )


def test_order_follows_schedules_regardless_of_input_order_and_partitioning(spark):
    rows = [(i, "word " * 10, "en", "abcd"[i % 4]) for i in range(1600)]
    schedules = {
        "a": [(0, 2), (1, 0)],
        "b": [(0, 0), (0.5, 0), (0.5, 2), (1, 2)],
        "c": [(0, 1), (1, 1)],
    }
    cdfs = {
        "a": lambda t: 2 * t - t * t,
        "b": lambda t: max(2 * t - 1, 0),
        "c": lambda t: t,
    }

    def collect_order(docs_df):
        return (
            Curriculum.plan(
                docs_df, create_schedule_table(spark, schedules), budget=0.9
            )
            .order()
            .collect()
        )

    samples = collect_order(create_corpus(spark, rows))
    assert samples == collect_order(create_corpus(spark, rows[::-1]).repartition(5))
    assert np.all(np.diff([sample.position for sample in samples]) >= 0)
    assert Counter(sample.epoch for sample in samples) == {0: 1200, 1: 240}
    for progress in (0.1, 0.4, 0.5, 0.75, 1):
        counts = Counter(
            "abcd"[sample.doc_id % 4]
            for sample in samples
            if sample.position <= progress
        )
        assert counts["d"] == 0
        assert all(
            abs(counts[name] - 480 * cdf(progress)) <= 0.5 for name, cdf in cdfs.items()
        )


def test_treats_each_edge_case_row_as_separate_document(odd_docs):
    plan, sizes = Curriculum.plan(odd_docs), Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += count_tokens(text)
    targets = {row.source: row.target for row in plan.sources.collect()}
    assert targets == pytest.approx(redistribute_targets(sizes))
    expected = Counter(
        (doc_id, count_tokens(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert count_values(plan.readings, "doc_id", "size") == expected

    mixed_df = plan.documents()
    passthrough_columns = [
        name for name in odd_docs.columns if name not in ("Epoch", "position")
    ]
    assert mixed_df.columns == [*passthrough_columns, "epoch", "position"]
    samples = mixed_df.select("doc_id", "epoch", "position").collect()
    assert samples == plan.order().drop("size").collect()
    assert {2, 3, 4}.isdisjoint(row.doc_id for row in samples)


def test_empty_input_returns_no_rows(no_docs):
    assert Curriculum.plan(no_docs).documents().collect() == []


@pytest.mark.parametrize(
    "schedule", [[(0, 1), (0.9, 1)], [(0, -1), (1, 1)], [(1, 1), (0, 1)]]
)
def test_rejects_invalid_schedule(spark, schedule):
    with pytest.raises(ValueError, match="times from 0 to 1"):
        create_schedule_table(spark, {"web": schedule})
