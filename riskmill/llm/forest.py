"""Tree ensembles stored as flat arrays for vectorized, level-by-level batch inference."""

from typing import NamedTuple

import numpy as np

ROWS_PER_BATCH = 2048


class Forest(NamedTuple):
    """Complete binary trees of equal depth, with one row per tree in each array.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes right if its feature value exceeds the threshold.
    A node without a split has an infinite threshold, so its samples end up in its leftmost leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> "Forest":
        """Create trees with no splits and zero-valued leaves, to be populated during training."""
        internal_shape = (num_trees, 2**depth - 1)
        return cls(
            np.zeros(internal_shape, np.int32),
            np.full(internal_shape, np.inf),
            np.zeros((num_trees, 2**depth)),
        )

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the predicted leaf values across all trees for each row of ``features``."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        totals = np.zeros(len(features))
        for start in range(0, len(features), ROWS_PER_BATCH):
            batch = features[start : start + ROWS_PER_BATCH]
            node_ids = np.zeros((len(batch), num_trees), np.int64)
            for _ in range(num_internal_nodes.bit_length()):
                feature_values = np.take_along_axis(
                    batch, self.feature[tree_ids, node_ids], axis=1
                )
                node_ids = (
                    2 * node_ids
                    + 1
                    + (feature_values > self.threshold[tree_ids, node_ids])
                )
            totals[start : start + len(batch)] = self.leaf[
                tree_ids, node_ids - num_internal_nodes
            ].sum(axis=1)
        return totals
