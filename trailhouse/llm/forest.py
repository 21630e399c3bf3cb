"""A forest of random-projection trees over unit vectors."""

import heapq
from collections.abc import Iterator

import numpy as np


class RandomProjectionForest:
    """Complete binary trees whose nodes split at the median projection onto a line through two of their points.

    The two points are chosen at random. Node ``n`` has children ``2n + 1`` and ``2n + 2``. Leaf ids are numbered
    consecutively across all trees.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.trees = trees
        self.depth = depth
        self.leaves_per_tree = 2**depth
        self._normals = np.zeros(
            (trees, self.leaves_per_tree - 1, sample.shape[1]), np.float32
        )
        self._offsets = np.zeros(self._normals.shape[:2], np.float32)
        for normals, offsets in zip(self._normals, self._offsets):
            members = [np.arange(len(sample))]
            for node in range(len(normals)):
                points = sample[members[node]]
                normals[node] = _sample_direction(points, rng)
                projections = points @ normals[node]
                offsets[node] = np.median(projections) if len(projections) else 0
                members += [
                    members[node][projections <= offsets[node]],
                    members[node][projections > offsets[node]],
                ]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        nodes = np.zeros((self.trees, len(vectors)), np.int32)
        for current, normals, offsets in zip(nodes, self._normals, self._offsets):
            for _ in range(self.depth):
                current += (
                    current
                    + 1
                    + (
                        np.einsum("ij,ij->i", vectors, normals[current])
                        > offsets[current]
                    )
                )
        return (
            nodes.T
            + 1
            + self.leaves_per_tree * np.arange(-1, self.trees - 1, dtype=np.int32)
        )

    def best_first(self, vector: np.ndarray) -> Iterator[int]:
        """Yield leaf ids, nearest first, using one priority queue shared by all trees.

        A node's distance is the sum of squared distances to the splitting hyperplanes between it and ``vector``.
        """
        margins = (self._normals @ vector.astype(np.float32) - self._offsets).tolist()
        num_internal_nodes = self.leaves_per_tree - 1
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < num_internal_nodes:
                margin = margins[tree][node]
                node, far_child = (
                    (2 * node + 2, 2 * node + 1)
                    if margin > 0
                    else (2 * node + 1, 2 * node + 2)
                )
                heapq.heappush(queue, (distance + margin * margin, tree, far_child))
            yield tree * self.leaves_per_tree + node - num_internal_nodes


def _sample_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    direction = (
        np.subtract(*rng.choice(points, 2, replace=False)) if len(points) > 1 else 0
    )
    if np.linalg.norm(direction) < 1e-6:
        direction = rng.normal(size=points.shape[1])
    return direction / np.linalg.norm(direction)
