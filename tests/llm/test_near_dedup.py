"""Test ProbMinHash and near-duplicate clustering against brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loanloom.llm import arrays, near_dedup, queries, staging
from loanloom.llm.components import connected_components
from loanloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from loanloom.llm.probminhash import Shingles
from loanloom.llm.staging import StagingArea
from loanloom.workspace import create_small_dataframe
from tests.llm.corpora import (
    binary,
    collect_by_id,
    corpus,
    create_corpus,
    replace_words,
    prose,
    stored,
    count_values,
)


def shingle_weights(text: str) -> dict:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) or [text]
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left: dict, right: dict) -> float:
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in left | right])
        for weights in (left, right)
    )
    shared = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return sum(
        count / np.maximum(x / a, y / b).sum() for (a, b), count in shared.items()
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    weights, cluster_ids = [shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    hash_sets = [set(map(hash, doc_weights)) for doc_weights in weights]
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and 3 * len(
            hash_sets[i] & hash_sets[j]
        ) >= len(hash_sets[i]):
            if reference_similarity(weights[i], weights[j]) >= 0.8 - 1e-9:
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def assert_clusters_match(results: dict, texts: list[str]) -> list[int]:
    expected = brute_force_clusters(texts)
    sizes = Counter(expected)
    assert [tuple(results[doc_id].values()) for doc_id in range(len(results))] == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    return expected


WEIGHTED_TEXTS = [
    prose(1, 40) + f" {prose(2, 9)}" * 30,
    prose(1, 40) + f" {prose(2, 9)}" * 2 + f" {prose(3, 20)}" * 3,
    replace_words(prose(1, 40), 2, 0),
    "two words",
    "...",
]


def test_similarity_and_signature_estimate_match_reference():
    shingles = Shingles.of(binary(WEIGHTED_TEXTS), 5)
    signatures = shingles.signatures(8192)
    for i, j in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = reference_similarity(
            shingle_weights(WEIGHTED_TEXTS[i]), shingle_weights(WEIGHTED_TEXTS[j])
        )
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert shingles.upper_bounds()[i, j] >= expected - 1e-12
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.02
        )


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(binary([*WEIGHTED_TEXTS, prose(7, 900)]), 5)
    for i, signature in enumerate(shingles.signatures(32)):
        doc_slice = slice(*shingles.offsets[i : i + 2])
        iterations = np.arange(600, dtype=np.uint64)[:, None]
        bits = arrays.mix64(
            shingles.hashes[doc_slice] + iterations * arrays.GOLDEN_GAMMA
        )
        arrival_times = (
            np.cumsum(-np.log(((bits >> 24) + 0.5) / 2**40), axis=0)
            / shingles.weights[doc_slice]
        )
        slots = (bits & 0xFFFFFF) * 32 >> 24
        min_indices = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
            for slot in range(32)
        ]
        assert signature.tolist() == shingles.hashes[doc_slice][min_indices].tolist()


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = sorted(stored(medium_dir, "documents"), key=lambda doc: doc["doc_id"])
    assert_clusters_match(
        collect_by_id(queries.near_copies(spark, medium_dir)),
        [doc["text"] for doc in docs],
    )


def test_clusters_stay_connected_when_buckets_span_many_cells(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 5 * near_dedup.ROW_LOAD)
    monkeypatch.setattr(staging, "BROADCAST_KEYS", 0)
    texts = [replace_words(prose(1, 200), seed % 5 + 1, seed) for seed in range(70)]
    texts += [prose(2, 50)] * 40 + [
        f"{prose(3, 100)} {prose(seed, 25)}" for seed in range(10, 40)
    ]
    mutated_text = prose(4, 200)
    for seed in range(20):
        texts.append(mutated_text := replace_words(mutated_text, 3, seed))
    random.Random(0).shuffle(texts)
    expected = assert_clusters_match(
        collect_by_id(find_near_duplicates(corpus(spark, texts))), texts
    )
    assert {1, 20, 40} < set(Counter(expected).values())


@pytest.fixture
def second_trips(monkeypatch) -> Counter:
    """Count how often each row is assigned to a comparison cell after the first pass."""
    assignment_counts = Counter()
    original_assign = near_dedup._final_seats

    def assign_spy(*args):
        assignments_df = original_assign(*args)
        assignment_counts.update(
            assignment["row"] for assignment in assignments_df.collect()
        )
        return assignments_df

    monkeypatch.setattr(near_dedup, "_final_seats", assign_spy)
    return assignment_counts


def test_skips_second_pass_for_texts_compared_in_one_cell(spark, second_trips):
    texts = [
        f"{prose(seed, 200)} {prose(99, extra_words)}"
        for seed in range(10)
        for extra_words in (0, 55)
    ]
    assert assert_clusters_match(
        collect_by_id(find_near_duplicates(corpus(spark, texts))), texts
    ) == [*range(20)]
    assert not second_trips


def test_large_bucket_below_threshold_avoids_pairwise_comparison(spark, second_trips):
    texts = [f"{prose(1, 100)} {prose(seed, 18)}" for seed in range(10, 610)]
    # These two share 96 of their 120 distinct shingles, so they are exactly at the threshold.
    texts += [
        f"{prose(1, 100)} " + " ".join(f"{prefix}{i}" for i in range(12))
        for prefix in "xy"
    ]
    result_df = find_near_duplicates(corpus(spark, texts))
    assert count_values(result_df.filter("NOT kept"), "doc_id", "class_id") == Counter(
        [(601, 600)]
    )
    assert second_trips.total() < len(texts)


def test_shingle_overlap_satisfies_lower_bound():
    texts = [
        *WEIGHTED_TEXTS,
        *(replace_words(WEIGHTED_TEXTS[seed % 2], seed, seed) for seed in range(8)),
        "",
        "",
    ]
    texts += [prose(1, num_words) for num_words in (30, 36, 40, 50)]
    shingles = Shingles.of(binary(texts), 5)
    weights = [shingle_weights(text) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        overlap_bounds = shingles.dues(reference_similarity(weights[i], weights[j]))
        assert (
            len(weights[i].keys() & weights[j].keys())
            >= overlap_bounds[i] + overlap_bounds[j] - 1e-9
        )


def test_every_unresolved_pair_in_a_bucket_is_assigned_to_a_cell(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 4)
    rng = random.Random(0)
    buckets = [rng.sample(range(25), rng.randint(1, 3)) for _ in range(90)]
    rows = [(row, 1, bucket_ids) for row, bucket_ids in enumerate(buckets)]
    candidates_df = create_small_dataframe(
        spark, rows, "row long, load long, circles array<long>"
    )
    compared_pairs = set()
    with StagingArea(spark) as staging_area:
        bucketed_df = near_dedup._with_home_bucket(staging_area, candidates_df)
        members_df = staging_area.write(
            near_dedup._get_bucket_members(
                bucketed_df.withColumn("class", bucketed_df["row"])
            )
        )
        mixed_buckets_df = staging_area.write(
            near_dedup._find_mixed_buckets(members_df)
        )
        for assignments_df in near_dedup._assign_initial_cells(
            bucketed_df
        ), near_dedup._final_seats(members_df, mixed_buckets_df):
            for *_, cell_rows in (
                assignments_df.groupBy("circle", "cell")
                .agg({"row": "collect_set"})
                .collect()
            ):
                compared_pairs.update(combinations(sorted(cell_rows), 2))
    pairs = combinations(range(len(buckets)), 2)
    assert {(i, j) for i, j in pairs if {*buckets[i]} & {*buckets[j]}} == compared_pairs


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, leaf) for leaf in range(200, 260)] * 2
    with StagingArea(spark) as staging_area:
        parents_df = connected_components(
            staging_area, create_small_dataframe(spark, edges, "row long, parent long")
        )
        expected = [(row, 0) for row in range(1, 100)] + [
            (r, 200) for r in (*range(201, 260), 500)
        ]
        assert count_values(parents_df, "row", "parent") == Counter(expected)


def test_keeps_one_row_per_cluster_for_edge_cases(odd_docs):
    dropped = count_values(
        find_near_duplicates(odd_docs).filter("NOT kept"),
        "doc_id",
        "class_id",
        "class_size",
    )
    assert dropped == Counter(
        [(1, 1, 2), (None, 1, 2), (3, 2, 3), (None, 2, 3), (2**63 - 1, -(2**63), 2)]
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert deduplicated_df.count() == odd_docs.count() - 5


def test_clusters_null_texts_and_duplicate_ids_across_cells(
    spark, monkeypatch, second_trips
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 2 * near_dedup.ROW_LOAD)
    rows = [
        (3, None),
        (None, ""),
        (1, prose(1, 30)),
        (None, prose(1, 30)),
        (1, "?!"),
    ] * 6
    result_df = find_near_duplicates(
        create_corpus(spark, [(*row, None, None) for row in rows])
    )
    assert count_values(result_df.filter("kept"), "doc_id", "class_size") == Counter(
        [(3, 12), (1, 12), (1, 6)]
    )
    assert result_df.count() == len(rows) and second_trips


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
