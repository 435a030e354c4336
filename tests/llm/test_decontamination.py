"""Tests for benchmark decontamination against reference SQL and a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from loanloom.llm import arrays, decontamination, queries, sql
from loanloom.llm.decontamination import (
    PatternIndex,
    drop_contaminated,
    find_contamination,
)
from loanloom.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    binary,
    collect_by_id,
    corpus,
    run_corpus_sql,
    prose,
    count_values,
)
from tests.support import assert_same_rows


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        n = min(len(item_tokens), 13)
        ngrams = {
            item_tokens[start : start + n] for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(tokens) - n + 1):
            if tokens[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        tokens
    )
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(sql.BENCHMARK_CONTAMINATION, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, medium_dir), expected)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 400])
def test_matches_brute_force_across_item_lengths_with_small_vocabulary(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "É", "é", "long-winded", "0123456789ab"], k=num_words
            )
        )

    items = [(length * 5, random_text(length)) for length in range(20)] + [
        (10, random_text(15)),
        (7, None),
    ]
    items.append((None, "only without id"))
    texts = [
        f"{random_text(rng.randint(0, 300))} {item or ''}; {random_text(3)}"
        for _, item in items * 3
    ]
    actual = collect_by_id(
        find_contamination(corpus(spark, texts), benchmark(spark, items))
    )
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id].values())[1:] == brute_force_contamination(
            text, items
        )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = prose(1, 13)
    texts = [
        f"{item.upper()} {prose(2, 247)}",
        f"{item} {prose(2, 248)}",
        item[: item.rindex(" ")],
    ]
    docs_df = corpus(spark, texts)
    benchmark_df = benchmark(spark, [(1, item)])
    assert sorted(collect_by_id(drop_contaminated(docs_df, benchmark_df))) == [1, 2]


def test_shift_table_skips_most_positions_in_clean_text():
    (table,) = PatternIndex.of(binary(prose(seed, 40) for seed in range(50)), 13).tables
    tokenized = arrays.TokenizedTexts.of(
        *arrays.concat_texts(binary([prose(99, 20_000)]))
    )
    assert table.shifts.mean() > 10
    assert len(table.stops(tokenized.hashes(), tokenized.offsets)) < 400


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 100])
def test_classifies_each_edge_case_row(spark, odd_docs, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = [(1, prose(2, 30)), (1, "ONE"), (None, "ünï"), (2, ""), (3, None)]
    expected = [
        (row[0], brute_force_contamination(row[1], items)[-1]) for row in EDGE_CASE_ROWS
    ]
    result_df = find_contamination(odd_docs, benchmark(spark, items))
    assert count_values(result_df, "doc_id", "contaminated") == Counter(expected)
    clean_df = drop_contaminated(odd_docs, benchmark(spark, items))
    assert clean_df.columns == odd_docs.columns
    assert count_values(clean_df, "doc_id") == Counter(
        (doc_id,) for doc_id, flagged in expected if not flagged
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, benchmark(spark, [(1, "one")])).collect() == []


def test_duplicate_ngram_matches_once_per_position():
    index = PatternIndex.of(binary(["la " * 40] * 30), 13)
    tokenized = arrays.TokenizedTexts.of(*arrays.concat_texts(binary(["la " * 1012])))
    assert sorted(index.occurrences(tokenized)[0]) == list(range(1000))


def test_reports_and_distinguishes_items_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", 50)
    preamble = prose(1, 15)
    template = "which of these is number {} among those that you see in a list"
    items = [
        (item_id, f"{preamble} {template.format(item_id)}") for item_id in range(200)
    ]
    texts = [
        f"{preamble} x " * 20,
        " x ".join(map(template.format, (7, 150, 999, 7))),
        prose(2, 30),
    ]
    actual = collect_by_id(
        find_contamination(corpus(spark, texts), benchmark(spark, items))
    )
    assert [len(actual[doc_id]["items"]) for doc_id in range(3)] == [200, 2, 0]
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id].values())[1:] == brute_force_contamination(
            text, items
        )
