"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-NN graph is split into equal-sized partitions, and a small classifier is trained to
predict which partitions contain a vector's neighbours (Dong, Indyk, Razenshteyn and Wagner,
"Learning space partitions for nearest neighbor search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from barledger.llm.arrays import offsets

_GRAPH_NEIGHBOURS = 10
_GRAPH_BATCH_SIZE = 256
_SMOOTHING_STEPS = 60
_TRAINING_STEPS = 80
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.weights)

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -(l2_normalise(vectors) @ self.weights + self.biases), 1, kind="stable"
        )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, prescaling by a power of two to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_router(sample: np.ndarray, levels: int, seed: int = 0) -> Router:
    """Fit a router with `2 ** levels` partitions. The sample needs at least that many rows."""
    if levels == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = l2_normalise(sample).astype(np.float32)
    neighbours = neighbour_graph(points)
    labels = partition_graph(neighbours, levels, seed)
    knn_labels = np.column_stack([labels, labels[neighbours]])
    targets = np.zeros((len(points), 2**levels), np.float32)
    np.add.at(
        targets, (np.arange(len(points))[:, None], knn_labels), 1 / knn_labels.shape[1]
    )
    return _fit_softmax(points, targets)


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(_GRAPH_NEIGHBOURS, len(points) - 1)
    nearest = []
    for start in range(0, len(points), _GRAPH_BATCH_SIZE):
        distances = -points[start : start + _GRAPH_BATCH_SIZE] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        nearest.append(np.argpartition(distances, k - 1)[:, :k].copy())
    return np.concatenate(nearest)


def partition_graph(neighbours: np.ndarray, levels: int, seed: int) -> np.ndarray:
    """Partition a graph with `levels` rounds of spectral bisection, keeping the edge cut small.

    Repeatedly averaging random values over neighbours approximates each partition's Fiedler
    vector. The partition is then split at that vector's median.
    """
    num_nodes = len(neighbours)
    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    rng = np.random.default_rng(seed)
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.bincount(src, minlength=num_nodes)
        sizes = np.bincount(labels)
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values += np.bincount(src, values[dst], num_nodes) / (degrees + 1)
            values -= (np.bincount(labels, values) / sizes)[labels]
            values /= np.sqrt(np.bincount(labels, values**2))[labels] + 1e-300
        ranks = np.argsort(np.lexsort((values, labels))) - offsets(sizes)[labels]
        labels = 2 * labels + (2 * ranks >= sizes[labels])
    return labels


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy using gradient descent with momentum in whitened coordinates."""
    design = np.column_stack([points, np.ones(len(points), np.float32)])
    gram = (
        design.T @ design / len(design)
        + np.eye(design.shape[1]) * 1e-3 / points.shape[1]
    )
    pseudoinverse = (np.linalg.solve(gram, design.T) / len(design)).astype(np.float32)
    weights = np.zeros((design.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_TRAINING_STEPS):
        logits = design @ weights
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        velocity = _MOMENTUM * velocity + 2 * pseudoinverse @ (targets - probabilities)
        weights += velocity
    return Router(weights[:-1].astype(float), weights[-1].astype(float))
