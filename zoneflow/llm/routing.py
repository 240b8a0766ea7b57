"""Learn a partition of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict, from a vector alone, which partitions hold its neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

from zoneflow.llm.texts import lengths_to_offsets
from zoneflow.llm.training import minimize

# Maximum relative deviation of a partition's size from the mean.
MAX_IMBALANCE = 0.1

_MAX_REFINEMENTS = 8
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier over partitions; the last row of ``weights`` is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_parts: int, n_neighbours: int) -> "Router":
        """Learn at most ``n_parts`` partitions from the sample's k-NN graph."""
        points = np.unique(normalize_vectors(sample), axis=0)
        n_parts = min(n_parts, len(points))
        if n_parts < 2:
            return cls(np.zeros((sample.shape[1] + 1, 1)))
        neighbours = build_knn_graph(points, n_neighbours)
        part_ids = partition_graph(points, neighbours, n_parts)

        labels = np.column_stack([part_ids, part_ids[neighbours]])
        targets = np.zeros((len(points), n_parts))
        np.add.at(
            targets, (np.arange(len(points))[:, None], labels), 1 / labels.shape[1]
        )
        mean = points.mean(axis=0)
        std = (points - mean).std()
        features = np.column_stack([(points - mean) / std, np.ones(len(points))])

        def gradient(weights: np.ndarray) -> np.ndarray:
            logits = features @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            return features.T @ errors / len(points) + 1e-4 * weights

        fitted = minimize(
            gradient, np.zeros((features.shape[1], n_parts)), steps=80, rate=0.05
        )
        coefficients = fitted[:-1] / std
        return cls(np.vstack([coefficients, fitted[-1] - mean @ coefficients]))

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    def likeliest(
        self, vectors: np.ndarray, n_parts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's top ``n_parts`` partitions, ranked, and their log probabilities."""
        n_dims = min(vectors.shape[1], len(self.weights) - 1)
        logits = (
            normalize_vectors(vectors)[:, :n_dims] @ self.weights[:n_dims]
            + self.weights[-1]
        )
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        part_ids = np.argsort(-logits, axis=1, kind="stable")[:, :n_parts]
        return part_ids, np.take_along_axis(logits, part_ids, axis=1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two, preserving cosines, so squares do not over- or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, given two or more unit vectors."""
    n_neighbours = min(n_neighbours, len(points) - 1)
    batches = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distances = -points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        batches.append(
            np.argpartition(distances, n_neighbours - 1, axis=1)[
                :, :n_neighbours
            ].copy()
        )
    return np.vstack(batches)


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, n_parts: int
) -> np.ndarray:
    """Partition a graph by size-constrained label propagation, seeded by recursive bisection.

    A node moves to the partition it shares the most edges with, provided both partitions stay
    within :data:`MAX_IMBALANCE` of the mean size. Every move reduces the edge cut.
    """
    part_ids = np.empty(len(points), np.int64)
    for part_id, nodes in enumerate(
        _bisect_recursively(points, np.arange(len(points)), n_parts)
    ):
        part_ids[nodes] = part_id
    sizes = np.bincount(part_ids)
    mean = len(points) / n_parts
    min_size = max(1, int(mean * (1 - MAX_IMBALANCE)))
    max_size = math.ceil(mean * (1 + MAX_IMBALANCE))

    src = np.repeat(np.arange(len(points)), neighbours.shape[1])
    dst = neighbours.ravel()
    endpoints = np.concatenate([src, dst])
    flat_adjacency = np.concatenate([dst, src])[np.argsort(endpoints, kind="stable")]
    adjacency = np.split(
        flat_adjacency, lengths_to_offsets(np.bincount(endpoints))[1:-1]
    )
    for _ in range(_MAX_REFINEMENTS):
        previous_part_ids = part_ids.copy()
        for node, adjacent in enumerate(adjacency):
            current = part_ids[node]
            edge_counts = np.bincount(part_ids[adjacent], minlength=n_parts)
            eligible_counts = np.where(sizes < max_size, edge_counts, 0)
            best = eligible_counts.argmax()
            if (
                eligible_counts[best] > edge_counts[current]
                and sizes[current] > min_size
            ):
                part_ids[node] = best
                sizes[current] -= 1
                sizes[best] += 1
        if np.array_equal(part_ids, previous_part_ids):
            break
    return part_ids


def _bisect_recursively(
    points: np.ndarray, nodes: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    """Split nodes into equal-sized groups by recursive bisection along the principal axis."""
    if n_parts == 1:
        return [nodes]
    centred = points[nodes] - points[nodes].mean(axis=0)
    axis = centred[0]
    for _ in range(10):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    sorted_nodes = nodes[np.argsort(centred @ axis, kind="stable")]
    n_left = n_parts // 2
    left, right = np.split(sorted_nodes, [len(nodes) * n_left // n_parts])
    return _bisect_recursively(points, left, n_left) + _bisect_recursively(
        points, right, n_parts - n_left
    )
