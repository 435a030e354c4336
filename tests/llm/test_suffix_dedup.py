"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from loanloom.llm import prefix_doubling, queries, suffix_dedup
from loanloom.llm.suffix_dedup import remove_repeated_substrings
from loanloom.tuning import default_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    replace_words,
    prose,
    stored,
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(text) - length + 1) for text in encoded]
    window_counts = Counter(
        text[i : i + length] for text, offsets in zip(encoded, starts) for i in offsets
    )
    results = []
    for text, offsets in zip(encoded, starts):
        removal_mask = bytearray(len(text))
        for i in offsets:
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str], length: int
) -> list[tuple[list, bytes]]:
    results = collect_by_id(remove_repeated_substrings(corpus(spark, texts), length))
    expected = brute_force_dedup(texts, length)
    for doc_id, (spans, remaining) in enumerate(expected):
        assert [
            (span["start"], span["end"]) for span in results[doc_id]["spans"]
        ] == spans
        assert results[doc_id]["kept"] == remaining
    return expected


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = stored(medium_dir, "documents")
    results = collect_by_id(queries.repeated_passages(spark, medium_dir))
    assert len(results) == len(docs)
    for doc, (spans, remaining) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected = doc["doc_id"], size, size - len(remaining), len(spans), digest
        assert tuple(results[doc["doc_id"]].values()) == expected


def test_removes_repeats_at_exact_byte_offsets(spark):
    passage = prose(1, 200)
    repeated_text = prose(2, 60)
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
        f"{repeated_text} | {prose(3, 50)} / {repeated_text}",
        "a" * 200,
        "b" * 201,
        passage[600:700],
        passage[700:850],
        passage[600:850],
        f"é{prose(4, 60)}é",
        f"©{prose(4, 60)}è",
    ]
    spans = [spans for spans, _ in assert_matches_brute_force(spark, texts, 200)]
    assert spans[:4] == [[], [], [(1, 201)], [(1, 201)]]
    assert [len(doc_spans) for doc_spans in spans[4:10]] == [2, 0, 1, 0, 0, 0]
    assert spans[10][0][0] == 1


@pytest.mark.parametrize("length", [25, 60, 200])
def test_overlapping_repeats_with_split_segments_and_skewed_ranks(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "STRETCH_WINDOWS", 3 * length)
    monkeypatch.setattr(prefix_doubling, "PART_SUFFIXES", 8)
    rng = random.Random(length)
    source_text = (
        prose(5, 4 * length) + "".join(rng.choices("ab", k=6 * length)) + "xyz" * length
    )

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(length // 2, 3 * length // 2)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randint(1, 4))) for _ in range(70)
    ]
    texts += [
        replace_words(prose(6, 2 * length), rng.randint(0, 6), seed)
        for seed in range(25)
    ]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_matches_brute_force(spark, texts, length)


def test_frequent_passage_avoids_per_window_comparison(spark, monkeypatch):
    original_distinct = suffix_dedup._distinct
    window_counts = []

    def distinct_spy(df, keys, values):
        if keys == ["bytes"] and "shift" in df.columns:
            window_counts.append(df.count())
        return original_distinct(df, keys, values)

    monkeypatch.setattr(suffix_dedup, "_distinct", distinct_spy)
    monkeypatch.setattr(prefix_doubling, "PART_SUFFIXES", 16)
    passage = prose(7, 80)[:260]
    texts = [
        f"{prose(100 + n, 30)}{n:03}{passage}{n:03}{prose(200 + n, 30)}"
        for n in range(80)
    ]
    assert_matches_brute_force(spark, texts, 200)
    assert len(window_counts) == 1 and window_counts[0] <= 2 * 8 * len(texts)


def test_treats_each_edge_case_row_as_a_separate_document(odd_docs):
    expected = brute_force_dedup([text for _, text, *_ in EDGE_CASE_ROWS], 200)
    actual = Counter(
        (row.doc_id, bytes(row.kept))
        for row in remove_repeated_substrings(odd_docs).collect()
    )
    assert actual == Counter(
        (row[0], remaining) for row, (_, remaining) in zip(EDGE_CASE_ROWS, expected)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_substrings(no_docs).count() == 0


def test_rejects_length_threshold_too_short_to_sample(no_docs):
    with pytest.raises(ValueError, match="at least 25"):
        remove_repeated_substrings(no_docs, 24)
