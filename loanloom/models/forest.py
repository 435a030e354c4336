"""Random forest trained by `tree_growth`, scored in batches, and persisted as an MLlib model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED
from loanloom.models.tree_growth import (
    MAX_COPIES,
    ForestSettings,
    ForestState,
    grow_trees,
)
from loanloom.models.tree_walk import BinnedRows, TreeTraversal, take_unchecked
from loanloom.schema import FEATURES
from loanloom.sinks.folders import create_text
from loanloom.sinks.outputs import OutputFolder
from loanloom.workspace import (
    new_staging_path,
    create_small_dataframe,
    temporary_workspace,
)


@dataclass(frozen=True)
class ForestModel:
    """Random forest classifier that uses unscaled features for both training and scoring.

    `source` is a trained `ForestState` or an MLlib model. For an MLlib model, `saved_nodes`
    optionally holds the preloaded node table.
    """

    source: ForestState | RandomForestClassificationModel
    saved_nodes: pa.Table | None = None

    @classmethod
    def fit(
        cls,
        balanced_df: DataFrame,
        keys: Sequence[str],
        size: int,
        settings: ForestSettings = ForestSettings(),
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Train Gini trees on bootstrap samples of `size` rows, keyed by `keys` and `copy_no`.

        Sampling is based on hashes of these columns, so a seed gives the same model on any cluster.
        """
        group_key = F.xxhash64(*keys, F.floor(F.col("copy_no") / MAX_COPIES))
        return cls(
            grow_trees(balanced_df, (*keys, "copy_no"), size, settings, seed, group_key)
        )

    def up_to(self, depth: int) -> Self:
        """Truncate a forest returned by `fit`, equivalent to refitting with `max_depth=depth`."""
        return type(self)(self.source.up_to(depth))

    @cached_property
    def trees(self) -> RandomForestClassificationModel:
        """The forest as an MLlib model, built lazily because the conversion is slow."""
        if isinstance(self.source, ForestState):
            return _as_mllib_model(SparkSession.active(), self.source)
        return self.source

    @cached_property
    def nodes(self) -> pa.Table:
        """The nodes of all trees, with MLlib column names, sorted by `treeID` and `id`."""
        if isinstance(self.source, ForestState):
            return _build_forest_nodes(self.source)
        if self.saved_nodes is not None:
            return self.saved_nodes
        spark = SparkSession.active()
        with temporary_workspace(spark):
            staging_path = new_staging_path(spark, "forest")
            self.source.save(staging_path)
            return _read_nodes(spark, staging_path)

    def score(self, features_df: DataFrame, into: str = "default_prob") -> DataFrame:
        """Add the default probability, computed as the mean leaf default rate across all trees."""
        return features_df.withColumn(into, _default_probability(self.nodes))

    def importances(self, spark: SparkSession, top: int = len(FEATURES)) -> DataFrame:
        """Return the `top` features by normalised impurity decrease, breaking ties by name."""
        totals = np.zeros(len(FEATURES))
        for tree in _split_nodes_by_tree(self.nodes):
            is_split = tree["leftChild"] >= 0
            decrease = tree["gain"] * (tree["paid"] + tree["defaulted"])
            gains = np.bincount(
                tree["featureIndex"][is_split], decrease[is_split], len(FEATURES)
            )
            totals += gains / (gains.sum() or 1)
        importances = zip(FEATURES, (totals / (totals.sum() or 1)).tolist())
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:top]
        rows = [(rank, *item) for rank, item in enumerate(ranked, 1)]
        return create_small_dataframe(
            spark, rows, "position int, feature string, importance double"
        )

    def save(self, spark: SparkSession, output: OutputFolder) -> None:
        """Save the model to the `forest` output in MLlib format."""
        self.trees.write().overwrite().save(output.claim(spark, "forest"))

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a model written by `save`."""
        path = folder.location("forest")
        mllib_model = RandomForestClassificationModel.load(path)
        return cls(mllib_model, _read_nodes(SparkSession.active(), path))


def _default_probability(nodes: pa.Table) -> Column:
    """Build the default probability column, summing votes as MLlib does to match it exactly."""
    splits = nodes.select(["featureIndex", "threshold"]).drop_null()
    feature, threshold = map(np.asarray, splits.columns)
    thresholds = [
        np.unique(threshold[feature == index]) for index in range(len(FEATURES))
    ]
    num_bins = max(map(len, thresholds)) + 1
    predictors = [
        _build_tree_predictor(tree, thresholds, num_bins)
        for tree in _split_nodes_by_tree(nodes)
    ]

    @F.arrow_udf("double")
    def predict_probability(*features: pa.Array) -> pa.Array:
        if any(values.null_count for values in features):
            raise ValueError("a forest scores only complete features")
        bins = np.column_stack(
            [*map(np.searchsorted, thresholds, map(np.asarray, features))]
        )
        rows = BinnedRows(bins.astype(np.min_scalar_type(num_bins - 1)))
        row_indices = np.arange(rows.size)
        votes = np.zeros((rows.size, 2))
        for traversal, class_probs in predictors:
            votes += take_unchecked(class_probs, traversal.ends(rows, row_indices))
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    return predict_probability(*(F.col(name).cast("double") for name in FEATURES))


def _build_tree_predictor(
    tree: dict[str, np.ndarray], thresholds: list[np.ndarray], num_bins: int
) -> tuple[TreeTraversal, np.ndarray]:
    """Return a tree's traversal and per-node class probabilities, renumbered breadth-first."""
    children = np.column_stack([tree["leftChild"], tree["rightChild"]])
    is_split = tree["leftChild"] >= 0
    levels = [np.zeros(1, int)]
    while len(parents := levels[-1][is_split[levels[-1]]]):
        levels.append(children[parents].ravel())
    order = np.concatenate(levels)
    left = np.argsort(order)[np.where(is_split, tree["leftChild"], tree["id"])]
    feature = tree["featureIndex"].clip(min=0)
    split_bin = np.full(len(order), num_bins)
    for index, feature_thresholds in enumerate(thresholds):
        uses_feature = is_split & (feature == index)
        split_bin[uses_feature] = feature_thresholds.searchsorted(
            tree["threshold"][uses_feature]
        )
    counts = np.column_stack([tree["paid"], tree["defaulted"]])[order]
    node_sizes = counts.sum(axis=1, keepdims=True)
    traversal = TreeTraversal(
        feature[order], split_bin[order], left[order], len(levels) - 1, num_bins
    )
    return traversal, counts / np.where(node_sizes, node_sizes, 1)


def _split_nodes_by_tree(nodes: pa.Table) -> list[dict[str, np.ndarray]]:
    tree_offsets = np.flatnonzero(np.diff(nodes["treeID"].to_numpy())) + 1
    columns = (np.split(column.to_numpy(), tree_offsets) for column in nodes.columns)
    return [dict(zip(nodes.column_names, tree)) for tree in zip(*columns)]


def _read_nodes(spark: SparkSession, folder: str) -> pa.Table:
    """Read the nodes of a saved MLlib model in the `ForestModel.nodes` format."""
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    flattened_df = nodes_df.select(
        *("treeID", "id", "gain", "leftChild", "rightChild", "split.featureIndex"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.get("impurityStats", 0).alias("paid"),
        F.get("impurityStats", 1).alias("defaulted"),
    )
    return flattened_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )


def _build_forest_nodes(growth: ForestState) -> pa.Table:
    return pa.concat_tables(
        _build_node_table(growth, tree) for tree in range(len(growth.trees))
    )


def _as_mllib_model(
    spark: SparkSession, growth: ForestState
) -> RandomForestClassificationModel:
    """Convert the trees to an MLlib model by staging them in its storage format and loading it."""
    settings = growth.settings
    tree_params = {
        "impurity": "gini",
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.bins,
        "seed": growth.seed,
    }
    forest_params = tree_params | {
        "numTrees": settings.trees,
        "featureSubsetStrategy": "sqrt",
        "rawPredictionCol": "",
        "predictionCol": "",
    }

    def build_metadata(model_type: str, params: dict) -> str:
        header = {"uid": model_type, "timestamp": 0, "sparkVersion": spark.version}
        sizes = {
            "numFeatures": len(FEATURES),
            "numClasses": 2,
            "numTrees": settings.trees,
        }
        model_class = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        return json.dumps(
            model_class | header | sizes | {"paramMap": params, "defaultParamMap": {}}
        )

    tree_rows = [
        (tree, build_metadata("DecisionTree", tree_params), 1.0)
        for tree in range(settings.trees)
    ]
    trees_df = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    thresholds = F.array_compact(F.array("threshold")).alias(
        "leftCategoriesOrThreshold"
    )
    split = F.struct(
        "featureIndex", thresholds, F.lit(-1).alias("numCategories")
    ).alias("split")
    count_cols = F.array("paid", "defaulted").alias("impurityStats"), "rawCount"
    child_cols = "leftChild", "rightChild"
    node = F.struct(
        "id", "prediction", "impurity", *count_cols, "gain", *child_cols, split
    )
    nodes_df = spark.createDataFrame(_build_forest_nodes(growth)).select(
        "treeID", node.alias("nodeData")
    )
    with temporary_workspace(spark):
        staging_path = new_staging_path(spark, "forest")
        nodes_df.coalesce(spark.sparkContext.defaultParallelism).write.parquet(
            f"{staging_path}/data"
        )
        trees_df.write.parquet(f"{staging_path}/treesMetadata")
        create_text(
            spark,
            f"{staging_path}/metadata/part-00000",
            build_metadata("RandomForest", forest_params),
        )
        return RandomForestClassificationModel.load(staging_path)


def _build_node_table(growth: ForestState, tree: int) -> pa.Table:
    """Build one tree's pruned node table with MLlib column names, parents before children."""
    nodes = growth.trees[tree]
    is_retained, is_leaf = _prune_nodes(nodes)
    paid = nodes["paid"].astype(float)
    defaulted = nodes["defaulted"].astype(float)
    size = np.maximum(paid + defaulted, 1)
    ids = np.cumsum(is_retained, dtype=np.int32) - 1
    left = nodes["left"]
    right = nodes["left"] + ~is_leaf
    weighted_gini = 2 * paid * defaulted / size
    feature_offsets = np.cumsum([0, *map(len, growth.thresholds)])
    threshold_index = np.where(
        is_leaf, -1, feature_offsets[nodes["feature"]] + nodes["cut"]
    )
    columns = {
        "treeID": np.full(len(nodes), tree, np.int32),
        "id": ids,
        "prediction": (defaulted > paid).astype(float),
        "impurity": weighted_gini / size,
        "paid": paid,
        "defaulted": defaulted,
        "rawCount": nodes["paid"] + nodes["defaulted"],
        "gain": np.where(
            is_leaf,
            -1,
            (weighted_gini - weighted_gini[left] - weighted_gini[right]).clip(min=0)
            / size,
        ),
        "leftChild": np.where(is_leaf, -1, ids[left]),
        "rightChild": np.where(is_leaf, -1, ids[right]),
        "featureIndex": np.where(is_leaf, -1, nodes["feature"]).astype(np.int32),
        "threshold": pa.array(
            np.concatenate([*growth.thresholds, [0.0]])[threshold_index], mask=is_leaf
        ),
    }
    return pa.table(columns).filter(is_retained)


def _prune_nodes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sibling leaves that predict the same class, as MLlib does.

    Returns boolean masks of the retained nodes and of the leaves.
    """
    is_retained = np.ones(len(nodes), bool)
    is_leaf = nodes["left"] == np.arange(len(nodes))
    prediction = nodes["defaulted"] > nodes["paid"]
    while True:
        parents = np.flatnonzero(~is_leaf)
        left = nodes["left"][parents]
        can_merge = (
            is_leaf[left]
            & is_leaf[left + 1]
            & (prediction[left] == prediction[left + 1])
        )
        if not can_merge.any():
            return is_retained, is_leaf
        is_leaf[parents[can_merge]] = True
        is_retained[left[can_merge]] = is_retained[left[can_merge] + 1] = False
