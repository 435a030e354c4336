"""Tests for random forest training, checked against a brute-force split search."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loanloom.models import forest, tree_growth
from loanloom.models.forest import ForestModel, _as_mllib_model
from loanloom.models.tree_growth import ForestSettings, grow_trees
from loanloom.operators.sampling import explode_copies
from loanloom.schema import FEATURES, LABEL
from tests.support import to_sorted_pandas

NUM_ROWS = 3000
SETTINGS = ForestSettings(trees=4, max_depth=4, bins=16)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic loans whose label depends on the first two features."""
    rng = np.random.default_rng(0)
    values = rng.normal(size=(len(FEATURES), NUM_ROWS))
    values[1], values[2] = values[1].round(), 7.0
    labels = (values[0] + values[1] + rng.normal(size=NUM_ROWS) > 0).astype(np.int32)
    base_columns = {
        "loan_id": np.arange(NUM_ROWS),
        "copy_no": np.zeros(NUM_ROWS, np.int32),
        LABEL: labels,
    }
    return spark.createDataFrame(pa.table(base_columns | dict(zip(FEATURES, values))))


@pytest.fixture(scope="module")
def growth(rows):
    return grow_trees(rows, ["loan_id"], NUM_ROWS, SETTINGS, seed=1)


def impurity(labels: np.ndarray) -> float:
    """Return the Gini impurity multiplied by the row count."""
    return 2 * labels.sum() * (1 - labels.mean())


def test_each_split_maximizes_gain_over_candidate_features(rows, growth):
    row_seed = tree_growth.KeyedRandom(["loan_id"], 1).integer(
        "forest", below=2**63 - 1
    )
    loans_pdf = to_sorted_pandas(rows.withColumn("ticket", row_seed), "loan_id")
    values = loans_pdf[list(FEATURES)].to_numpy()
    labels = loans_pdf[LABEL].to_numpy()

    def compute_gain(indices: np.ndarray, feature: int, threshold: float) -> float:
        children = [
            indices[(values[indices, feature] > threshold) == is_right]
            for is_right in (False, True)
        ]
        if min(map(len, children)) < SETTINGS.min_leaf_rows:
            return 0
        return impurity(labels[indices]) - sum(
            impurity(labels[child]) for child in children
        )

    reopened = replace(growth, trees=[nodes.copy() for nodes in growth.trees])
    for tree_id, nodes in enumerate(reopened.trees):
        nodes["is_open"] = True
        sample = tree_growth._bootstrap_sample(
            loans_pdf["ticket"].to_numpy(np.uint64), growth.salt(tree_id)
        )
        indices_by_node = {0: np.repeat(*sample)}
        for node_id, candidates in zip(*reopened.due(tree_id)):
            node, indices = nodes[node_id], indices_by_node[node_id]
            assert [node["paid"], node["defaulted"]] == list(
                np.bincount(labels[indices], minlength=2)
            )
            assert len(set(candidates)) == 4
            best_gain = max(
                compute_gain(indices, f, t)
                for f in candidates
                for t in growth.thresholds[f]
            )
            if node["left"] == node_id:
                assert (
                    best_gain < 1e-9
                    or int(node["path"]).bit_length() == SETTINGS.max_depth + 1
                )
                continue
            threshold = growth.thresholds[node["feature"]][node["cut"]]
            assert (
                compute_gain(indices, node["feature"], threshold)
                == pytest.approx(best_gain)
                and best_gain > 0
            )
            goes_right = values[indices, node["feature"]] > threshold
            indices_by_node[node["left"]], indices_by_node[node["left"] + 1] = (
                indices[~goes_right],
                indices[goes_right],
            )


def test_scores_and_importances_match_tree_traversal(spark, rows, growth):
    model = ForestModel(_as_mllib_model(spark, growth))
    scored_pdf = to_sorted_pandas(model.score(rows), "loan_id")
    values = scored_pdf[list(FEATURES)].to_numpy()

    def evaluate_subtree(nodes: np.ndarray, node_id: int) -> tuple:
        """Return a subtree's scores, predicted classes, root impurity and per-feature gains."""
        node = nodes[node_id]
        gains = np.zeros(len(FEATURES))
        default_rate = node["defaulted"] / (node["paid"] + node["defaulted"])
        leaf_result = (
            np.full(NUM_ROWS, default_rate),
            {default_rate > 0.5},
            2 * node["paid"] * default_rate,
            gains,
        )
        if node["left"] == node_id:
            return leaf_result
        left = evaluate_subtree(nodes, node["left"])
        right = evaluate_subtree(nodes, node["left"] + 1)
        if len(left[1] | right[1]) == 1:
            return leaf_result
        gains[node["feature"]] = leaf_result[2] - left[2] - right[2]
        goes_right = (
            values[:, node["feature"]] > growth.thresholds[node["feature"]][node["cut"]]
        )
        scores = np.where(goes_right, right[0], left[0])
        return scores, {False, True}, leaf_result[2], gains + left[3] + right[3]

    scores, _, _, gains = zip(*(evaluate_subtree(nodes, 0) for nodes in growth.trees))
    np.testing.assert_allclose(scored_pdf["default_prob"], np.mean(scores, axis=0))
    importances = np.mean(
        [tree_gains / tree_gains.sum() for tree_gains in gains], axis=0
    )
    np.testing.assert_allclose(
        model.trees.featureImportances.toArray(), importances, atol=1e-12
    )


def test_bootstrap_samples_are_poisson_and_independent(growth):
    row_seeds = np.random.default_rng(0).integers(
        2**63 - 1, size=200_000, dtype=np.uint64
    )
    sample_counts = np.zeros((2, len(row_seeds)), int)
    for tree_id, tree_counts in enumerate(sample_counts):
        np.put(
            tree_counts, *tree_growth._bootstrap_sample(row_seeds, growth.salt(tree_id))
        )
    frequencies = np.bincount(sample_counts[0])[:5] / len(row_seeds)
    np.testing.assert_allclose(
        frequencies, np.exp(-1) / np.array([1, 1, 2, 6, 24]), atol=0.004
    )
    assert abs(np.corrcoef(sample_counts)[0, 1]) < 0.01


def test_forest_is_independent_of_partitioning(rows, growth, monkeypatch):
    monkeypatch.setattr(tree_growth, "_ROW_BYTES", 2**11)
    monkeypatch.setattr(tree_growth, "_BIN_BYTES", 2**12)
    monkeypatch.setattr(tree_growth, "_CHUNK_ROWS", 97)
    low_memory_settings = replace(SETTINGS, task_memory_mb=1)
    assert tree_growth.plan_task_grid(NUM_ROWS, 2, low_memory_settings) == (6, 1)
    retrained = grow_trees(
        rows.repartition(5), ["loan_id"], NUM_ROWS, low_memory_settings, seed=1
    )
    assert [tree.tolist() for tree in retrained.trees] == [
        tree.tolist() for tree in growth.trees
    ]


@pytest.mark.parametrize("size", [1, 10**6, 10**7, 3 * 10**7, 10**10])
def test_task_grid_uses_all_cores_and_bounds_shard_size(size):
    num_shards, num_groups = tree_growth.plan_task_grid(size, 12, ForestSettings())
    assert size / num_shards <= 2**21 and num_shards * num_groups % 12 == 0


@pytest.mark.parametrize("depth", [0, 2])
def test_truncated_forest_matches_forest_trained_to_same_depth(rows, growth, depth):
    expected = grow_trees(
        rows, ["loan_id"], NUM_ROWS, replace(SETTINGS, max_depth=depth), seed=1
    )
    truncated = growth.up_to(depth)
    assert truncated.settings == expected.settings
    assert [tree.tolist() for tree in truncated.trees] == [
        tree.tolist() for tree in expected.trees
    ]


@pytest.mark.parametrize("depth, bins", [(0, 16), (11, 700)])
def test_scores_match_mllib_without_shuffle(rows, capsys, depth, bins):
    model = ForestModel.fit(
        rows, ["loan_id"], NUM_ROWS, ForestSettings(20, depth, 1, bins)
    )
    edge_values = F.lit([np.nan, np.inf, -np.inf, *model.source.thresholds[0].tolist()])
    input_df = rows.withColumn(
        FEATURES[0], F.coalesce(F.get(edge_values, "loan_id"), FEATURES[0])
    )
    scored_df = model.score(input_df)
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    comparison_df = model.trees.transform(
        scored_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    score_pairs = comparison_df.select(
        "default_prob", vector_to_array("probability")[1]
    ).collect()
    assert len(score_pairs) == NUM_ROWS and all(
        actual == expected for actual, expected in score_pairs
    )


def test_input_stays_cached_when_identical_training_run_finishes(rows, monkeypatch):
    original_one_pass = tree_growth._one_pass
    stump_settings = replace(SETTINGS, max_depth=1)
    storage_levels = []

    def one_pass_after_nested_run(binned_df, *args):
        monkeypatch.undo()
        grow_trees(rows, ["loan_id"], NUM_ROWS, stump_settings, seed=1)
        storage_levels.append(binned_df.storageLevel)
        return original_one_pass(binned_df, *args)

    monkeypatch.setattr(tree_growth, "_one_pass", one_pass_after_nested_run)
    grow_trees(rows, ["loan_id"], NUM_ROWS, stump_settings, seed=1)
    assert [level.useMemory for level in storage_levels] == [True]


@pytest.mark.parametrize("memory_mb", [1, 256])
def test_chunked_histograms_match_per_row_traversal(monkeypatch, memory_mb):
    monkeypatch.setattr(tree_growth, "_CHUNK_ROWS", 333)
    rng = np.random.default_rng(1)
    settings = ForestSettings(3, 11, 1, 200, memory_mb)
    row_seeds = rng.integers(2**63 - 1, size=800, dtype=np.uint64)
    labels = rng.integers(2, size=800, dtype=np.uint8)
    bins = rng.integers(
        [1, 2, 7, *[200] * 13], size=(800, len(FEATURES)), dtype=np.uint8
    )
    state = tree_growth.ForestState.of_roots(settings, 1, [])
    while open_tree_ids := [
        tree_id for tree_id, nodes in enumerate(state.trees) if nodes["is_open"].any()
    ]:
        for tree_id, counts in list(
            tree_growth._compute_label_histograms(
                state, open_tree_ids, row_seeds, labels, bins
            )
        ):
            nodes, (pending_node_ids, candidates) = state.trees[tree_id], state.due(
                tree_id
            )
            sample = np.repeat(
                *tree_growth._bootstrap_sample(row_seeds, state.salt(tree_id))
            )
            node_ids = np.zeros(len(sample), int)
            expected = np.zeros_like(counts)
            for _ in range(settings.max_depth):
                node_ids = nodes["left"][node_ids] + (
                    bins[sample, nodes["feature"][node_ids]] > nodes["cut"][node_ids]
                )
            for (node_idx, candidate_idx), feature in np.ndenumerate(candidates):
                indices = sample[node_ids == pending_node_ids[node_idx]]
                np.add.at(
                    expected[candidate_idx, node_idx],
                    (labels[indices], bins[indices, feature]),
                    1,
                )
            np.testing.assert_array_equal(counts, expected)
            state.split(
                tree_id, tree_growth._find_best_splits(counts, settings.min_leaf_rows)
            )
    assert max(nodes["path"].max() for nodes in state.trees) >= 2**settings.max_depth


def test_importances_match_mllib_without_building_mllib_model(
    spark, growth, monkeypatch
):
    expected = _as_mllib_model(spark, growth).featureImportances.toArray()
    monkeypatch.delattr(forest, "_as_mllib_model")
    actual = dict(
        ForestModel(growth).importances(spark)["feature", "importance"].collect()
    )
    np.testing.assert_allclose(
        [actual[name] for name in FEATURES], expected, atol=1e-14
    )


def test_deduplicating_oversampled_rows_yields_same_forest(rows, monkeypatch):
    copies = F.when(F.col("loan_id") == 0, 700).otherwise(
        1 + F.col(LABEL) * F.col("loan_id") % 9
    )
    oversampled_df = explode_copies(
        rows.drop("copy_no").withColumn("copies", copies), ["loan_id"]
    )
    row_count = oversampled_df.count()
    original_one_pass = tree_growth._one_pass
    shard_sizes = []
    low_memory_settings = replace(SETTINGS, task_memory_mb=1)
    monkeypatch.setattr(tree_growth, "_ROW_BYTES", 2**9)
    monkeypatch.setattr(tree_growth, "_CHUNK_ROWS", 97)
    reordered_df = oversampled_df.sortWithinPartitions(F.xxhash64("loan_id", "copy_no"))
    expected = grow_trees(
        reordered_df, ["loan_id", "copy_no"], row_count, low_memory_settings, seed=1
    )

    def one_pass_spy(binned_df, *args):
        size_aggs = F.sum(F.length("labels")), F.sum(F.length("tickets")) / 8
        shard_sizes[:] = (
            shard_sizes
            or binned_df.groupBy("shard").agg(*size_aggs).drop("shard").collect()
        )
        return original_one_pass(binned_df, *args)

    monkeypatch.setattr(tree_growth, "_one_pass", one_pass_spy)
    actual = ForestModel.fit(
        oversampled_df, ["loan_id"], row_count, low_memory_settings, seed=1
    ).source
    assert [tree.tolist() for tree in actual.trees] == [
        tree.tolist() for tree in expected.trees
    ]
    stored_count, seed_count = np.sum(shard_sizes, axis=0)
    assert (
        seed_count == row_count > 2 * NUM_ROWS
        and NUM_ROWS <= stored_count < 1.05 * NUM_ROWS
    )


def test_small_input_batches_are_compacted_into_few_blocks(rows, growth, monkeypatch):
    original_one_pass = tree_growth._one_pass
    block_counts = []
    low_memory_settings = replace(SETTINGS, task_memory_mb=1)

    def one_pass_spy(binned_df, *args):
        block_counts[:] = (
            block_counts or binned_df.groupBy("shard", "group").count().collect()
        )
        return original_one_pass(binned_df, *args)

    monkeypatch.setattr(tree_growth, "_one_pass", one_pass_spy)
    monkeypatch.setattr(tree_growth, "_ROW_BYTES", 2**11)
    monkeypatch.setattr(tree_growth, "_CHUNK_ROWS", 400)
    retrained = grow_trees(
        rows.repartition(20), ["loan_id"], NUM_ROWS, low_memory_settings, seed=1
    )
    assert [tree.tolist() for tree in retrained.trees] == [
        tree.tolist() for tree in growth.trees
    ]
    assert [count for *_, count in block_counts] == [2] * 6
