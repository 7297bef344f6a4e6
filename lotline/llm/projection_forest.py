"""A random projection forest over the vectors of one shard."""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np

from lotline.llm.arrays import lengths_to_offsets, parent_indices, expand_ranges

_CALIBRATION_QUERIES = 64


class RandomProjectionForest:
    """Balanced trees over deduplicated vectors, so duplicates share a single leaf entry.

    Each node projects its vectors onto the line through two of them and splits at the median. Nodes use 1-based
    binary heap indexing.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        seed: int = 0,
    ):
        order = np.argsort(ids, kind="stable")
        row_bytes = (
            np.ascontiguousarray(vectors[order])
            .view(f"V{vectors.shape[1] * vectors.itemsize}")
            .ravel()
        )
        _, unique_indices, inverse, counts = np.unique(
            row_bytes, return_index=True, return_inverse=True, return_counts=True
        )
        self.vectors = vectors[order[unique_indices]]
        self.ids = ids[order][np.argsort(inverse, kind="stable")]
        self.id_offsets = lengths_to_offsets(counts)
        self.random = np.random.default_rng(seed)
        self.leaves = 1 << ((len(unique_indices) - 1) // leaf_size).bit_length()
        self.normals, self.medians, self.members = zip(
            *(self._grow() for _ in range(num_trees))
        )

    def leaves_needed(self, k: int, recall: float) -> int:
        """Estimate how many leaves to visit to reach ``recall``, using brute-force search on sampled vectors."""
        visit_counts = []
        for row in self.random.choice(
            len(self.vectors),
            min(len(self.vectors), _CALIBRATION_QUERIES),
            replace=False,
        ):
            true_neighbours = np.argsort(_distances(self.vectors, self.vectors[row]))[
                1 : k + 1
            ]
            is_missing = np.zeros(len(self.vectors), bool)
            target_length = len(visit_counts) + len(true_neighbours)
            is_missing[true_neighbours] = True
            for num_visited, members in enumerate(
                self._leaves_by_promise(self.vectors[row]), 1
            ):
                visit_counts += [num_visited] * np.count_nonzero(is_missing[members])
                is_missing[members] = False
                if len(visit_counts) == target_length:
                    break
        return max(
            len(self.members),
            int(np.quantile(visit_counts or [0], recall, method="higher")),
        )

    def nearest(
        self, query: np.ndarray, k: int, max_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search ``max_leaves`` leaves and return the ``k`` nearest ids and exact distances, breaking ties by lowest id."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            np.concatenate(list(islice(self._leaves_by_promise(query), max_leaves)))
        ] = True
        rows = np.flatnonzero(is_candidate)
        distances = _distances(self.vectors[rows], query)
        is_top_k = distances <= np.sort(distances)[:k][-1]
        rows = rows[is_top_k]
        distances = distances[is_top_k]
        id_counts = np.minimum(self.id_offsets[rows + 1] - self.id_offsets[rows], k)
        ids = self.ids[expand_ranges(self.id_offsets[rows], id_counts)]
        distances = np.repeat(distances, id_counts)
        top_k = np.lexsort((ids, distances))[:k]
        return ids[top_k], distances[top_k]

    def _grow(self) -> tuple[np.ndarray, list[float], list[np.ndarray]]:
        """Build one tree level by level, returning each node's unit normal and median, and each leaf's row indices."""
        size, num_nodes = len(self.vectors), 1
        order, normals, medians = np.arange(size), [self.vectors[:1]], [0.0]
        while num_nodes < self.leaves:
            child_offsets = np.arange(2 * num_nodes + 1) * size // (2 * num_nodes)
            start, middle, end = (
                child_offsets[:-1:2],
                child_offsets[1::2],
                child_offsets[2::2],
            )
            left_pivots = order[self.random.integers(start, middle)]
            right_pivots = order[self.random.integers(middle, end)]
            directions = self.vectors[left_pivots] - self.vectors[right_pivots]
            directions /= np.maximum(
                np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
            )
            projections = np.concatenate(
                [
                    self.vectors[order[a:b]] @ direction
                    for a, b, direction in zip(start, end, directions)
                ]
            )
            sort_indices = np.lexsort((projections, parent_indices(end - start)))
            order, projections, num_nodes = (
                order[sort_indices],
                projections[sort_indices],
                2 * num_nodes,
            )
            normals.append(directions)
            medians += ((projections[middle - 1] + projections[middle]) / 2).tolist()
        return (
            np.concatenate(normals),
            medians,
            np.split(order, np.arange(1, num_nodes) * size // num_nodes),
        )

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees best-first, by the sum of squared distances to the hyperplanes crossed."""
        queue = [(0.0, tree, 1) for tree in range(len(self.members))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self.leaves:
                margin = (
                    float(self.normals[tree][node].dot(query))
                    - self.medians[tree][node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self.members[tree][node - self.leaves]


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
