"""Bitset-based tree traversal for a task's binned rows, with 64 rows per machine word.

A tree has few nodes near the root, so evaluating every node's split on all rows with bitwise
operations is cheaper than looking up each row's split. Only deeper levels are traversed per row.
"""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's branch decisions for this many levels fit in one byte.
_BITSET_LEVELS = 8


class BinnedRows:
    """A chunk of rows with one bin index per feature.

    `bins` is flattened in column-major order. `above` holds one bitset per feature and cut, in
    which a row's bit is set if its bin is greater than the cut.
    """

    def __init__(self, bins: np.ndarray):
        (self.size, self.features), self.bins = bins.shape, bins.T.ravel()
        num_words = math.ceil(self.size / 64)
        columns = np.zeros((self.features, 64 * num_words), bins.dtype)
        columns[:, : self.size] = self.bins.reshape(self.features, self.size)
        bit_lengths = [
            int(max_bin).bit_length() for max_bin in columns.max(axis=1, initial=0)
        ]
        self._firsts = np.cumsum([0, *(2**num_bits for num_bits in bit_lengths)])
        self.above = np.empty((self._firsts[-1], num_words), np.uint64)
        for column, num_bits, bitsets in zip(
            columns, bit_lengths, np.split(self.above, self._firsts[1:])
        ):
            bitsets[0] = 0
            # Each additional bit of the bin index doubles the number of cuts covered.
            for bit in (2**shift for shift in range(num_bits)):
                has_bit = np.packbits(column & bit).view(np.uint64)
                np.bitwise_and(bitsets[:bit], has_bit, out=bitsets[bit : 2 * bit])
                bitsets[:bit] |= has_bit

    def lines(self, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Return indices into `above`, clamping each cut to its feature's last (empty) bitset."""
        return np.minimum(self._firsts[feature] + cut, self._firsts[1:][feature] - 1)


class TreeTraversal:
    """Routes rows through the first `depth` levels of a tree, for bin indices below `num_bins`.

    A row goes to node `left`, or to `left + 1` if its bin for `feature` is greater than `cut`.
    A leaf points to itself, and no bin exceeds its cut.
    """

    def __init__(
        self,
        feature: np.ndarray,
        cut: np.ndarray,
        left: np.ndarray,
        depth: int,
        num_bins: int,
    ):
        cut = np.minimum(cut, num_bins - 1).astype(np.min_scalar_type(num_bins - 1))
        self._feature = feature.astype(np.intp)
        self._cut = cut
        self._left = left.astype(np.intp)
        self._levels = min(depth, _BITSET_LEVELS)
        self._further = max(depth - _BITSET_LEVELS, 0)
        split_nodes = np.zeros(0, np.intp)
        self._nodes = np.zeros(1, np.intp)
        for _ in range(self._levels):
            split_nodes = np.concatenate([split_nodes, self._nodes])
            left_nodes = self._left[self._nodes]
            self._nodes = np.concatenate(
                [left_nodes, left_nodes + (left_nodes != self._nodes)]
            )
        self._questions = self._feature[split_nodes], cut[split_nodes].astype(np.intp)

    def ends(self, rows: BinnedRows, row_indices: np.ndarray) -> np.ndarray:
        """Return the node reached by each row in `row_indices`."""
        node = take_unchecked(
            self._nodes, take_unchecked(self._turns(rows), row_indices)
        )
        for _ in range(self._further):
            flat_idx = take_unchecked(self._feature * rows.size, node)
            flat_idx += row_indices
            goes_right = take_unchecked(rows.bins, flat_idx) > take_unchecked(
                self._cut, node
            )
            node = take_unchecked(self._left, node)
            node += goes_right
        return node

    def _turns(self, rows: BinnedRows) -> np.ndarray:
        """Encode each row's path as a byte, with bit i set if it branches right at level i."""
        node_masks = np.empty((len(self._nodes), rows.above.shape[1]), np.uint64)
        node_masks[0] = 2**64 - 1
        paths = np.zeros(rows.size, np.uint8)
        bitset_idx = rows.lines(*self._questions)
        for num_nodes in (2**level for level in range(self._levels)):
            left_masks = node_masks[:num_nodes]
            right_masks = node_masks[num_nodes : 2 * num_nodes]
            rows.above.take(
                bitset_idx[num_nodes - 1 : 2 * num_nodes - 1],
                axis=0,
                out=right_masks,
                mode="wrap",
            )
            right_masks &= left_masks
            if 2 * num_nodes < len(node_masks):
                left_masks ^= right_masks
            path_bit = np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8), count=rows.size
            )
            path_bit *= num_nodes
            paths |= path_bit
        return paths


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]`, as a fast path for indices known to be in bounds."""
    return values.take(indices, axis=0, mode="wrap")
