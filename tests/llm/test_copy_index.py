"""Tests for the incremental deduplication index against an in-memory reference implementation."""

import re
from collections import Counter
from pathlib import Path

import pytest

from loanloom.llm import copy_index, staging
from loanloom.llm.copy_index import DedupIndex
from loanloom.llm.exact_dedup import ENTRY_BYTES
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, create_corpus, prose, count_values


def brute_force_matches(seen: dict, rows: list[tuple], batch_id: int) -> Counter:
    expected = Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        is_new = text not in seen
        expected[doc_id, *seen.setdefault(text, (doc_id, batch_id)), is_new] += 1
    return expected


def list_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


@pytest.mark.parametrize(("key_bits", "broadcast_keys"), [(3, 0), (60, 1000)])
def test_deduplicates_across_batches_as_buckets_split(
    spark, tmp_path, monkeypatch, key_bits, broadcast_keys
):
    monkeypatch.setattr(staging, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(copy_index, "MOST_PAGES", 1 if key_bits == 3 else 2)
    index = DedupIndex(spark, str(tmp_path), key_bits, bucket_bytes=1500)
    seen = {}
    bucket_counts = []
    for batch_id, num_distinct in enumerate([12, 40, 90]):
        texts = [
            prose(seed, 12).replace(" ", " \n" * batch_id or " ")
            for seed in range(num_distinct)
        ]
        texts += ["hot"] * 40
        rows = [
            (i - 1000 * batch_id, text, "en", "web") for i, text in enumerate(texts)
        ]
        matches_df = index.add(create_corpus(spark, rows), batch_id)
        assert count_values(matches_df, "*") == brute_force_matches(
            seen, rows, batch_id
        )
        bucket_counts.append(len(index.buckets()))

    buckets = index.buckets().values()
    assert 1 < bucket_counts[0] < bucket_counts[2]
    assert sum(bucket.load for bucket in buckets) == sum(
        len(text) + ENTRY_BYTES for text in seen
    )
    assert all(len(bucket.pages) <= copy_index.MOST_PAGES for bucket in buckets)
    assert key_bits == 3 or all(bucket.load <= index.bucket_bytes for bucket in buckets)


def test_batch_retry_is_idempotent_and_updates_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    index = DedupIndex(spark, str(tmp_path), bucket_bytes=1500)
    first_df = corpus(spark, [prose(seed, 12) for seed in range(50)])
    second_df = corpus(spark, ["new"])
    first_matches = count_values(index.add(first_df, 0), "*")
    buckets_before = index.buckets()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(copy_index.folders, "create_text", raise_interrupted)
        index.add(second_df, 1)
    assert index.buckets() == buckets_before

    assert count_values(index.add(second_df, 1), "*") == Counter([(0, 0, 1, True)])
    assert len(buckets_before.items() - index.buckets().items()) == 1
    files_before = list_files(tmp_path)
    assert count_values(index.add(first_df, 0), "*") == first_matches
    with pytest.raises(ValueError, match="other texts"):
        index.add(second_df, 0)
    assert list_files(tmp_path) == files_before


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, odd_docs, no_docs):
    index = DedupIndex(spark, str(tmp_path))
    assert index.add(no_docs, 0).collect() == []
    deduplicated_df = index.admit(odd_docs, 1)
    assert deduplicated_df.columns == odd_docs.columns
    expected = brute_force_matches({}, EDGE_CASE_ROWS, 1).elements()
    assert count_values(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )
    with pytest.raises(ValueError, match="next batch"):
        index.add(no_docs, 3)
    with pytest.raises(ValueError, match="60 bits"):
        DedupIndex(spark, str(tmp_path), key_bits=8).buckets()
