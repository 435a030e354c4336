"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanloom.llm import queries, sql, staging
from loanloom.llm.exact_dedup import (
    BucketDirectory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    run_corpus_sql,
    prose,
    count_values,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return expected


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_copies(spark, medium_dir),
        run_corpus_sql(sql.EXACT_COPIES, medium_dir),
    )


@pytest.mark.parametrize(("key_bits", "broadcast_keys"), [(3, 0), (60, 1000)])
def test_resolves_hash_collisions_by_chaining(
    spark, tmp_path, monkeypatch, key_bits, broadcast_keys
):
    monkeypatch.setattr(staging, "BROADCAST_KEYS", broadcast_keys)
    texts = [
        "a b",
        "a \t\r\n\v\f b",
        "a\nb",
        " a b",
        "\n\na b",
        "a b ",
        "A b",
        "a b",
        None,
        "",
    ]
    texts += [prose(seed % 60, 12) for seed in range(100)] + ["hot"] * 60
    index_path = str(tmp_path / "index")
    result_df = find_exact_duplicates(
        corpus(spark, texts), index_path, key_bits, bucket_bytes=500
    )
    assert count_values(result_df, "*") == brute_force_dedup(list(enumerate(texts)))

    entries = (
        spark.read.parquet(f"{index_path}/buckets")
        .withColumn("file", F.input_file_name())
        .collect()
    )
    slots = {
        row.slot: row for row in spark.read.parquet(f"{index_path}/directory").collect()
    }
    global_depth = slots[0].global_depth
    assert global_depth >= 2 and len(slots) == 2**global_depth
    assert all(
        slots[entry.key >> (key_bits - global_depth)].bucket == entry.bucket
        for entry in entries
    )
    assert len({(entry.bucket, entry.file) for entry in entries}) == len(
        {entry.file for entry in entries}
    )
    assert (
        len({(entry.key, entry.link) for entry in entries})
        == result_df.filter("kept").count()
    )
    assert (max(entry.link for entry in entries) > 1) == (key_bits == 3)


def test_splits_only_buckets_over_capacity():
    directory = BucketDirectory.grown(
        {0b0000: 6, 0b0010: 6, 0b0100: 3, 0b1000: 4, 0b1111: 4}, 4, 10
    )
    assert directory == BucketDirectory(
        3, (0, 1, 2, 2, 3, 3, 3, 3), (3, 3, 2, 2, 1, 1, 1, 1)
    )
    assert BucketDirectory.grown({}, 4, 10) == BucketDirectory(0, (0,), (0,))


def test_deduplicates_edge_case_rows(odd_docs):
    expected = brute_force_dedup(EDGE_CASE_ROWS)
    assert count_values(find_exact_duplicates(odd_docs), "*") == expected
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert count_values(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
