"""A forest of random-projection trees over unit vectors, small enough to serialize with every task."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

# A node's own median is fitted only if about 2**3 or more sample rows reach it.
_SAMPLE_BITS_PER_NODE = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees with one projection direction per level.

    Nodes are numbered from 1, and node ``n`` has children ``2n`` and ``2n + 1``. Upper nodes split at their own
    ``medians``. Deeper nodes with too few sample rows split at the median of their level, so depth can grow with
    the data while the model size stays bounded. A leaf id encodes its tree in the bits above the depth, and
    the leaves of a subtree have contiguous ids.
    """

    directions: np.ndarray
    medians: np.ndarray
    level_medians: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest to ``sample``. Directions are as orthogonal as possible, to decorrelate the trees' errors."""
        num_rows, num_dims = sample.shape
        rng = np.random.default_rng(seed)
        num_directions = trees * depth
        shape = (num_dims, min(num_directions, num_dims))
        bases = [
            np.linalg.qr(rng.normal(size=shape))[0].T
            for _ in range(math.ceil(num_directions / num_dims))
        ]
        directions = np.concatenate(bases)[:num_directions].reshape(
            trees, depth, num_dims
        )
        projections = directions @ sample.T

        fitted_depth = min(depth, max(num_rows.bit_length() - _SAMPLE_BITS_PER_NODE, 0))
        medians = np.zeros((trees, 1 << fitted_depth))
        for tree in range(trees):
            rows_by_node = {1: np.arange(num_rows)}
            for node in range(1, 1 << fitted_depth):
                rows = rows_by_node.pop(node)
                node_projections = projections[tree, node.bit_length() - 1, rows]
                medians[tree, node] = median = (
                    np.median(node_projections) if len(rows) else 0
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[node_projections <= median],
                    rows[node_projections > median],
                )
        return cls(directions, medians, np.median(projections, axis=2))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with its leaf id in each tree."""
        trees, depth, _ = self.directions.shape
        projections = self.directions @ vectors.T
        nodes = np.ones((trees, len(vectors)), np.int64)
        for level in range(depth):
            is_fitted = 1 << level < self.medians.shape[1]
            thresholds = (
                np.take_along_axis(self.medians, nodes, 1)
                if is_fitted
                else self.level_medians[:, level, None]
            )
            nodes = 2 * nodes + (projections[:, level] > thresholds)
        return nodes.T + (np.arange(trees) - 1 << depth)

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, using one shared priority queue.

        A subtree's cost is the sum of the squared margins of the splits that separate it from the vector.
        """
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ vector).tolist()
        fitted_node_limit = self.medians.shape[1]
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                threshold = (
                    self.medians.item(tree, node)
                    if node < fitted_node_limit
                    else self.level_medians.item(tree, level)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1 << depth)

    def leaves_until(
        self, vector: np.ndarray, target_leaves: list[list[int]], max_probes: int
    ) -> list[float]:
        """Count the leaves probed before hitting each list in ``target_leaves``, or infinity beyond ``max_probes``."""
        probe_counts = []
        for num_probed, leaf in enumerate(islice(self.search(vector), max_probes), 1):
            probe_counts += [
                num_probed for leaf_ids in target_leaves if leaf in leaf_ids
            ]
            if not (
                target_leaves := [
                    leaf_ids for leaf_ids in target_leaves if leaf not in leaf_ids
                ]
            ):
                break
        return probe_counts + [math.inf] * len(target_leaves)
