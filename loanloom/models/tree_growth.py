"""Level-wise random forest training from histograms that Spark aggregates over all rows.

Rows are binned once, to one byte per feature, and cached in shards. Each pass builds per-shard
label histograms by open node, candidate feature and bin. The histograms are shuffled by tree and
summed, and only each node's best split is collected to the driver.

A row's bootstrap weight for a tree is derived from a hash of its key (its "ticket"), and its node
is recomputed on every pass, so no state is stored per row and tree. All counts are integers, so a
given seed produces the same forest regardless of data layout or cluster.

Class balancing oversamples defaulted loans. Each copy gets its own bootstrap weight, but several
copies of a loan are stored, traversed and counted as a single row with the sum of their weights.
"""

import math
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, batched, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.draws import KeyedRandom
from loanloom.models.tree_walk import BinnedRows, TreeTraversal, take_unchecked
from loanloom.schema import FEATURES, LABEL, DataError

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_CANDIDATE_FEATURES = math.ceil(math.sqrt(len(FEATURES)))
# A row goes to node `left`, or to `left + 1` if its bin for `feature` is greater than `cut`.
# A leaf points to itself. `path` is a leading 1 followed by one bit per branch from the root.
NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("feature", "cut", "left", "path", "paid", "defaulted")
    ]
    + [("is_open", bool)]
)
# Maximum number of duplicate rows merged into one, so that their summed weight fits in a byte.
MAX_COPIES = 16

_NO_SPLIT = 2**31 - 1
_MIN_TASK_ROWS = 2_000
_MIN_SAMPLE_ROWS = 10_000
# Rows are counted, and bootstrap weights sampled, in chunks that fit in the CPU cache.
_CHUNK_ROWS, _CHUNK_TICKETS = 2**16, 2**15
# Task memory per binned row and per bin of an open node, including working copies.
_ROW_BYTES, _BIN_BYTES = 128, 96
# Inverse CDF sampling of Poisson(1): a 32-bit draw that reaches k of these thresholds maps to k.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(k) for k in range(12)]
).astype("u4")
_CODEC = "zstd"

_PACKED_COLUMNS = ("tickets", "labels", "bins", "copies")
_SHARDS_SCHEMA = "shard int, " + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
_SPLITS_SCHEMA = "tree int, splits binary"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Split candidates come from `bins` quantiles per feature.

    `task_memory_mb` limits how many rows, and how many nodes of a tree, a task processes. It only
    affects how the work is partitioned, never the result.
    """

    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 20
    bins: int = 128
    task_memory_mb: int = 256


@dataclass(frozen=True)
class ForestState:
    """Training state of a forest: one `NODE_DTYPE` array per tree, and the bin `thresholds`."""

    settings: ForestSettings
    seed: int
    thresholds: list[np.ndarray]
    trees: list[np.ndarray]

    @classmethod
    def of_roots(
        cls, settings: ForestSettings, seed: int, thresholds: list[np.ndarray]
    ) -> Self:
        """Initialize a forest in which each tree is a single open root node."""
        root = np.array([(0, _NO_SPLIT, 0, 1, 0, 0, True)], NODE_DTYPE)
        return cls(
            settings, seed, thresholds, [root.copy() for _ in range(settings.trees)]
        )

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.settings.bins - 1)

    @property
    def cell_type(self) -> np.dtype:
        """The smallest dtype that can index every (label, bin) histogram cell."""
        return np.min_scalar_type(2 * self.settings.bins - 1)

    def salt(self, tree: int) -> np.uint64:
        """Return the hash salt that gives a tree its own random stream."""
        return np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
            1, np.uint64
        )[0]

    def due(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the active nodes (open nodes to split next pass) and their candidate features."""
        node_bytes = NUM_CANDIDATE_FEATURES * self.settings.bins * _BIN_BYTES
        max_nodes = max(self.settings.task_memory_mb * 2**20 // node_bytes, 1)
        active = np.flatnonzero(self.trees[tree]["is_open"])[:max_nodes]
        pair_ids = self.trees[tree]["path"][active, None] * len(FEATURES) + np.arange(
            len(FEATURES)
        )
        draws = _random_bits(pair_ids.astype(np.uint64), self.salt(tree))
        return active, np.argsort(draws, kind="stable")[:, :NUM_CANDIDATE_FEATURES]

    def split(self, tree: int, splits: np.ndarray) -> None:
        """Close a tree's active nodes and add children where `_find_best_splits` found a split."""
        nodes, (active, candidates) = self.trees[tree], self.due(tree)
        feature = candidates[np.arange(len(active)), splits[:, 0]]
        cut = splits[:, 1]
        totals = splits[:, 2:4]
        left_counts = splits[:, 4:]
        nodes["is_open"][active] = False
        nodes["paid"][active], nodes["defaulted"][active] = totals.T
        is_split = (cut != _NO_SPLIT) & (
            nodes["path"][active] < 2**self.settings.max_depth
        )
        parents = active[is_split]

        children = np.zeros(2 * len(parents), NODE_DTYPE)
        counts = np.hstack([left_counts, totals - left_counts])[is_split].reshape(-1, 2)
        children["paid"], children["defaulted"] = counts.T
        children["cut"], children["left"] = _NO_SPLIT, len(nodes) + np.arange(
            len(children)
        )
        children["path"] = (2 * nodes["path"][parents, None] + [0, 1]).ravel()
        children["is_open"] = (
            counts.all(axis=1)
            & (counts.sum(axis=1) >= 2 * self.settings.min_leaf_rows)
            & (children["path"] < 2**self.settings.max_depth)
        )
        nodes["feature"][parents], nodes["cut"][parents] = (
            feature[is_split],
            cut[is_split],
        )
        nodes["left"][parents] = children["left"][::2]
        self.trees[tree] = np.concatenate([nodes, children])

    def up_to(self, depth: int) -> Self:
        """Return this forest truncated to `depth`.

        No random draw or split depends on deeper levels, so the result is identical to a forest
        trained with `max_depth=depth`.
        """
        if not 0 <= depth <= self.settings.max_depth:
            raise ValueError(
                f"the depth must lie between 0 and {self.settings.max_depth}"
            )
        trees = [nodes[nodes["path"] < 2 ** (depth + 1)] for nodes in self.trees]
        for nodes in trees:
            leaves = np.flatnonzero(nodes["path"] >= 2**depth)
            nodes["feature"][leaves], nodes["cut"][leaves], nodes["left"][leaves] = (
                0,
                _NO_SPLIT,
                leaves,
            )
        return replace(
            self, settings=replace(self.settings, max_depth=depth), trees=trees
        )


def grow_trees(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    settings: ForestSettings,
    seed: int,
    colocation_hash: Column | None = None,
) -> ForestState:
    """Train Gini trees on bootstrap samples of `df`: `size` labelled rows identified by `keys`.

    `colocation_hash` is shared by a few consecutive copies of a row, so that they land in the same
    shard and can be merged. It is only an optimization and does not affect the result.
    """
    if min(settings.trees, settings.min_leaf_rows, settings.bins - 1) < 1:
        raise ValueError("a forest needs a tree, a row in each leaf and two bins")
    if not 0 <= settings.max_depth <= 30:
        raise ValueError("the depth of a tree must lie between 0 and 30")
    spark = df.sparkSession
    rng = KeyedRandom(keys, seed)
    growth = ForestState.of_roots(
        settings, seed, _compute_bin_thresholds(df, rng, size, settings.bins)
    )
    tasks = forest_parallelism(spark, size)
    num_shards, groups = plan_task_grid(size, tasks, settings)
    row_hash = rng.integer("forest", below=2**63 - 1)
    shard = F.pmod(
        row_hash if colocation_hash is None else colocation_hash, F.lit(num_shards)
    ).cast("int")
    binned = (
        df.select(shard.alias("shard"), row_hash.alias("ticket"), LABEL, *FEATURES)
        .mapInArrow(
            partial(_bin_and_pack_batches, growth.thresholds, growth.bin_type),
            _SHARDS_SCHEMA,
        )
        .withColumn("group", F.explode(F.lit(list(range(groups)))))
        .repartitionById(num_shards * groups, F.col("shard") * groups + F.col("group"))
        .mapInArrow(_coalesce_batches, f"{_SHARDS_SCHEMA}, group int")
        # Identical plans share a cache entry, which the first forest to finish would unpersist.
        .withColumn("owner", F.lit(uuid.uuid4().hex))
        .persist()
    )
    try:
        while any(tree["is_open"].any() for tree in growth.trees):
            # Every shard emits a histogram per tree, so more shards need more reduce tasks.
            for tree, splits in _one_pass(
                binned, growth, groups, max(tasks, num_shards)
            ):
                growth.split(tree, np.frombuffer(splits, np.int64).reshape(-1, 6))
    finally:
        binned.unpersist()
    return growth


def forest_parallelism(spark: SparkSession, size: int) -> int:
    """Return the number of cores that training a forest on `size` rows can use."""
    return min(size // _MIN_TASK_ROWS + 1, spark.sparkContext.defaultParallelism)


def plan_task_grid(
    size: int, num_cores: int, settings: ForestSettings
) -> tuple[int, int]:
    """Return the number of row shards and tree groups. Each (shard, group) pair is one task.

    Every shard adds histograms to the shuffle, so spare cores are preferably used for tree groups.
    """
    rows_per_shard = max(settings.task_memory_mb, 1) * 2**20 // _ROW_BYTES
    num_shards = max(math.ceil(size / rows_per_shard), 1)
    if num_shards >= num_cores:
        return math.ceil(num_shards / num_cores) * num_cores, 1
    groups = min(num_cores // num_shards, settings.trees)
    return num_cores // groups, groups


def _compute_bin_thresholds(
    df: DataFrame, rng: KeyedRandom, size: int, bins: int
) -> list[np.ndarray]:
    """Return bin thresholds per feature: value midpoints at the quantiles of a bounded sample."""
    fraction = max(bins**2, _MIN_SAMPLE_ROWS) / max(size, 1)
    sample = df.filter(rng.uniform("bins") < fraction).select(*FEATURES).toArrow()
    if not sample.num_rows:
        raise DataError("there are no loans to train a forest on")
    thresholds = []
    for feature in sample.columns:
        values, counts = np.unique(np.asarray(feature, float), return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > bins:
            midranks = np.cumsum(counts) - counts / 2
            lower_idx = np.flatnonzero(np.diff(midranks * bins // sample.num_rows))
        thresholds.append(values[lower_idx] / 2 + values[lower_idx + 1] / 2)
    return thresholds


def _bin_and_pack_batches(
    thresholds: list[np.ndarray], bin_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features of each batch and pack its rows into one binary row per shard.

    Adjacent duplicates are run-length encoded with a `copies` count, but keep their own row hashes.
    """
    for batch in batches:
        batch = batch.sort_by("shard")
        shards = np.asarray(batch["shard"])
        tickets = np.asarray(batch["ticket"])
        labels = np.asarray(batch[LABEL], np.uint8)
        values = (np.asarray(batch[name], float) for name in FEATURES)
        bins = np.array([*map(np.searchsorted, thresholds, values)], bin_type)
        run_starts = _find_run_starts([shards, labels, *bins])
        copies = np.diff(run_starts, append=len(tickets)).astype(np.uint8)
        shard_ids, shard_starts = np.unique(shards[run_starts], return_index=True)
        merged = {
            "labels": labels[run_starts],
            "bins": bins.T[run_starts],
            "copies": copies,
        }
        parts = {"tickets": np.split(tickets, run_starts[shard_starts[1:]])}
        parts |= {
            name: np.split(column, shard_starts[1:]) for name, column in merged.items()
        }
        packed = {
            name: [part.tobytes() for part in arrays] for name, arrays in parts.items()
        }
        yield pa.record_batch({"shard": shard_ids} | packed)


def _find_run_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of up to `MAX_COPIES` rows equal in all `columns`."""
    is_new = np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    indices = np.arange(len(is_new))
    return np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_new)) % MAX_COPIES == 0
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate one shard's packed rows into blocks of about `_CHUNK_ROWS` row hashes.

    Each shard receives a fragment of every input batch, so the total number of fragments grows
    quadratically with the input. The number of blocks, which every pass reads, grows linearly.
    """
    block = {name: bytearray() for name in _PACKED_COLUMNS}
    for batch in batches:
        for fragment in batch.to_pylist():
            if len(block["tickets"]) >= _CHUNK_ROWS * np.dtype(np.uint64).itemsize:
                yield pa.RecordBatch.from_pylist([fragment | block], batch.schema)
                block = {name: bytearray() for name in _PACKED_COLUMNS}
            for name, column in block.items():
                column += fragment[name]
    if block["tickets"]:
        yield pa.RecordBatch.from_pylist([fragment | block], batch.schema)


def _one_pass(binned: DataFrame, growth: ForestState, groups: int, tasks: int) -> list:
    """Return the index and the active nodes' best splits for each tree that has open nodes."""
    settings = growth.settings
    num_active = [len(growth.due(tree)[0]) for tree in range(settings.trees)]
    shared = binned.sparkSession.sparkContext.broadcast(cloudpickle.dumps(growth))

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        counts = np.zeros(
            (NUM_CANDIDATE_FEATURES, num_active[tree], 2, settings.bins), np.int64
        )
        for batch in batches:
            for compressed in batch["counts"]:
                buffer = pa.decompress(compressed.as_buffer(), 4 * counts.size, _CODEC)
                counts += np.frombuffer(buffer, np.int32).reshape(counts.shape)
        splits = _find_best_splits(counts, settings.min_leaf_rows)
        yield pa.record_batch({"tree": np.int32([tree]), "splits": [splits.tobytes()]})

    histograms_df = binned.mapInArrow(
        partial(_compute_shard_histograms, shared, groups), "tree int, counts binary"
    )
    try:
        by_tree = histograms_df.repartition(tasks, "tree").groupBy("tree")
        return by_tree.applyInArrow(select_splits, _SPLITS_SCHEMA).collect()
    finally:
        shared.destroy()


def _compute_shard_histograms(
    shared: Broadcast, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's compressed label histogram for each growing tree in the task's group."""
    growth, trees = cloudpickle.loads(shared.value), ()
    packed = {name: bytearray() for name in _PACKED_COLUMNS}
    for batch in batches:
        trees = range(batch["group"][0].as_py(), len(growth.trees), groups)
        for name, column in packed.items():
            for part in batch[name]:
                column += part.as_buffer()
    shard_arrays = [
        *map(
            np.frombuffer,
            packed.values(),
            (np.uint64, np.uint8, growth.bin_type, np.uint8),
        )
    ]
    open_trees = [tree for tree in trees if growth.trees[tree]["is_open"].any()]
    for tree, counts in _compute_label_histograms(growth, open_trees, *shard_arrays):
        counts = pa.compress(counts.tobytes(), _CODEC, True)
        yield pa.record_batch({"tree": np.int32([tree]), "counts": [counts]})


def _compute_label_histograms(
    growth: ForestState,
    trees: Sequence[int],
    tickets: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
    copies: np.ndarray | int = 1,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's bootstrap sample counts by candidate feature, active node, label and bin.

    `tickets` holds one consecutive hash for each of a row's `copies`. Trees are batched to share
    the preprocessing of each chunk, with a batch's histograms sized to a quarter of task memory.
    """
    settings = growth.settings
    bins = bins.reshape(-1, len(FEATURES))
    chunks = list(_iter_chunks(tickets, np.broadcast_to(copies, len(labels))))
    max_nodes = max(
        (int(growth.trees[tree]["is_open"].sum()) for tree in trees), default=1
    )
    tree_bytes = (
        NUM_CANDIDATE_FEATURES
        * max_nodes
        * 2
        * settings.bins
        * np.dtype(np.int32).itemsize
    )
    for tree_batch in batched(
        trees, max(settings.task_memory_mb * 2**20 // 4 // tree_bytes, 1)
    ):
        histograms = {tree: _NodeHistogram(growth, tree) for tree in tree_batch}
        for row_indices, chunk_hashes, layer_ends in chunks:
            rows = BinnedRows(take_unchecked(bins, row_indices))
            label_offsets = settings.bins * labels[row_indices].astype(growth.cell_type)
            cells = (rows.bins.reshape(len(FEATURES), -1) + label_offsets).ravel()
            for histogram in histograms.values():
                histogram.add(
                    rows,
                    cells,
                    *_bootstrap_sample(chunk_hashes, histogram.salt, layer_ends),
                )
        for tree in tree_batch:
            counts = histograms.pop(tree).counts
            yield tree, counts.reshape(NUM_CANDIDATE_FEATURES, -1, 2, settings.bins)[
                :, :-1
            ]


def _iter_chunks(
    tickets: np.ndarray, copies: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Yield each chunk's row indices, with its hashes and `layer_ends` for `_bootstrap_sample`."""
    offsets = np.cumsum(copies, dtype=np.intp) - copies
    by_copies_desc = np.argsort(MAX_COPIES - copies, kind="stable")
    for start in range(0, len(copies), _CHUNK_ROWS):
        row_indices = by_copies_desc[start : start + _CHUNK_ROWS]
        chunk_offsets, chunk_copies = offsets[row_indices], copies[row_indices]
        layers = [
            tickets[chunk_offsets[chunk_copies > i] + i] for i in range(chunk_copies[0])
        ]
        yield row_indices, np.concatenate(layers), list(accumulate(map(len, layers)))


class _NodeHistogram:
    """Label histograms of a tree's active nodes. All other rows go to a trailing dummy slot."""

    def __init__(self, growth: ForestState, tree: int):
        nodes, (active, candidates) = growth.trees[tree], growth.due(tree)
        depth = int(nodes["path"][active].max()).bit_length() - 1
        num_bins = growth.settings.bins
        slots = np.full(len(nodes), len(active))
        size = (len(active) + 1) * 2 * num_bins
        slots[active] = np.arange(len(active))
        self.salt = growth.salt(tree)
        self._walk = TreeTraversal(
            nodes["feature"], nodes["cut"], nodes["left"], depth, num_bins
        )
        self._starts = (slots * 2 * num_bins).astype(np.min_scalar_type(size - 1))
        self._candidates = np.pad(candidates, ((0, 1), (0, 0)))[slots].T.copy()
        self.counts = np.zeros((NUM_CANDIDATE_FEATURES, size), np.int32)

    def add(
        self,
        rows: BinnedRows,
        cells: np.ndarray,
        row_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add the sampled rows. `cells` maps (feature, row) to an offset in a node's histogram."""
        node = self._walk.ends(rows, row_indices)
        node_offsets = take_unchecked(self._starts, node)
        for counts, feature_offsets in zip(self.counts, self._candidates * rows.size):
            flat_idx = take_unchecked(feature_offsets, node)
            flat_idx += row_indices
            flat_idx[:] = node_offsets + take_unchecked(cells, flat_idx)
            np.add.at(counts, flat_idx, weights)


def _find_best_splits(counts: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return each node's highest-gain candidate and cut, with its total and left label counts."""
    left_counts = (
        counts.cumsum(axis=3).transpose(2, 1, 0, 3).reshape(2, counts.shape[1], -1)
    )
    totals = left_counts[:, :, -1:]
    size = totals.sum(axis=0, dtype=float)
    left_size = left_counts.sum(axis=0, dtype=float)
    # For binary labels, Gini gain is proportional to this square over the product of child sizes.
    gain = np.square(left_counts[1] * size - totals[1] * left_size)
    gain /= np.maximum(left_size * (size - left_size), 1)
    gain *= (left_size >= min_leaf_rows) & (left_size <= size - min_leaf_rows)
    node = np.arange(len(gain))
    best = gain.argmax(axis=1)
    candidate, cut = np.divmod(best, counts.shape[3])
    cut[gain[node, best] == 0] = _NO_SPLIT
    return np.column_stack(
        [candidate, cut, *totals[:, :, 0], *left_counts[:, node, best]]
    )


def _bootstrap_sample(
    tickets: np.ndarray, salt: np.uint64, layer_ends: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the Poisson bootstrap sample for a tree's `salt`.

    `tickets` may be layered: the hashes of all first copies, then of all second copies, and so on,
    delimited by `layer_ends`. In that case, rows must be sorted by descending number of copies.
    """
    weights = np.empty(len(tickets), np.uint8)
    for start in range(0, len(tickets), _CHUNK_TICKETS):
        chunk = slice(start, start + _CHUNK_TICKETS)
        draws = _random_bits(tickets[chunk], salt)
        meets_threshold = (
            draws
            >= _POISSON_CDF_THRESHOLDS[_POISSON_CDF_THRESHOLDS <= draws.max(), None]
        )
        np.add.reduce(meets_threshold.view(np.uint8), out=weights[chunk])
    for start, end in pairwise(layer_ends):
        weights[: end - start] += weights[start:end]
    row_indices = np.flatnonzero(weights[: min(layer_ends, default=None)] > 0)
    return row_indices, take_unchecked(weights, row_indices).astype(np.int32)


def _random_bits(values: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hash each value to 32 pseudorandom bits using the SplitMix64 multipliers."""
    mixed = values ^ salt
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed >>= np.uint64(32)
    return mixed.astype(np.uint32)
