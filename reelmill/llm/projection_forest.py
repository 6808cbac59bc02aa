"""Build a random-projection forest from a sample and search it for nearest neighbours."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_REFINEMENT_ITERATIONS = 2


class Forest(NamedTuple):
    """Complete binary trees in heap order: node ``i`` has children ``2i`` and ``2i + 1``.

    ``planes[tree, node]`` is a unit normal followed by an offset; a vector whose projection
    exceeds the offset goes right. Leaf ids are unique across the forest.
    """

    planes: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Bisect the sample along random directions, stopping before leaves fall below ``leaf_size``."""
        n_leaves = 1 << max((len(sample) // leaf_size).bit_length() - 1, 0)
        planes = np.zeros(
            (n_trees if n_leaves > 1 else 1, n_leaves, sample.shape[1] + 1)
        )
        rng = np.random.default_rng(seed)
        for tree in planes:
            node_vectors = {1: sample}
            for node in range(1, n_leaves):
                tree[node], node_vectors[2 * node], node_vectors[2 * node + 1] = (
                    _split_at_median(node_vectors.pop(node), rng)
                )
        return cls(planes)

    @property
    def leaves_per_tree(self) -> int:
        return self.planes.shape[1]

    def height_holding(self, fraction: float) -> int:
        """Return the height of the tallest subtree with at most ``fraction`` of the vectors, or 0."""
        return max(int(min(fraction, 1) * self.leaves_per_tree).bit_length() - 1, 0)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        leaves = []
        for tree, planes in enumerate(self.planes):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                split_planes = planes[nodes]
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", split_planes[:, :-1], vectors)
                    > split_planes[:, -1]
                )
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances to the planes the query must cross to
        reach it.
        """
        n_leaves = self.leaves_per_tree
        margins = self.planes @ np.append(query, -1)
        queue = [(0.0, tree, 1) for tree in range(len(self.planes))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * n_leaves

    def probes_for_recall(
        self, queries: np.ndarray, sample: np.ndarray, k: int, target_recall: float
    ) -> int:
        """Return how many leaves to probe for ``queries`` to reach the target recall at ``k``."""
        sample_leaves = self.leaves_of(sample)
        squared_norms = np.einsum("ij,ij->i", sample, sample)
        probe_counts = []
        for query in queries:
            nearest = np.argsort(squared_norms - 2 * (sample @ query))[:k]
            remaining = [set(leaves) for leaves in sample_leaves[nearest].tolist()]
            for n_probes, leaf in enumerate(self.search(query), 1):
                probe_counts += [n_probes for leaves in remaining if leaf in leaves]
                if not (
                    remaining := [leaves for leaves in remaining if leaf not in leaves]
                ):
                    break
        return int(np.quantile(probe_counts or [1], target_recall, method="higher"))


def _split_at_median(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Split the vectors at their median projection and return the plane and both halves.

    The normal is initialized randomly, then refined towards the line between the halves'
    centroids so that the split separates fewer close pairs.
    """
    normal = rng.normal(size=vectors.shape[1])
    for _ in range(_REFINEMENT_ITERATIONS):
        projections = vectors @ normal
        signs = np.sign(projections - np.median(projections))
        refined_normal = (signs - signs.mean()) @ vectors
        normal = refined_normal if refined_normal.any() else normal
    normal /= np.linalg.norm(normal)
    projections = vectors @ normal
    left, right = np.array_split(np.argsort(projections), 2)
    return (
        np.append(normal, projections[[left[-1], right[0]]].mean()),
        vectors[left],
        vectors[right],
    )
