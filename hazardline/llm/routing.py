"""Learned space partitioning: split a bounded sample's neighbour graph evenly, then train a small network on it."""

from dataclasses import dataclass

import numpy as np

SMOOTHING_STEPS = 40
SWAP_STEPS = 10

HIDDEN_UNITS = 128
TRAINING_STEPS = 400
BATCH_ROWS = 512
LEARNING_RATE = 0.01


def partition_graph(
    neighbours: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect a graph ``levels`` times with a small edge cut, and return each node's partition.

    Row i of ``neighbours`` is the adjacency list of node i. Repeatedly averaging random values over neighbours
    approximates each partition's Fiedler vector, which is split at its median. The cut is then refined by moving nodes
    towards the side that holds most of their neighbours. Partition sizes differ by at most one node.
    """
    n_nodes = len(neighbours)
    node_ids = np.repeat(np.arange(n_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        is_internal_edge = partition_ids[src] == partition_ids[dst]
        src = src[is_internal_edge]
        dst = dst[is_internal_edge]
        degrees = np.bincount(src, minlength=n_nodes)
        sizes = np.bincount(partition_ids)[partition_ids]
        values = rng.standard_normal(n_nodes)
        for _ in range(SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], n_nodes)) / (degrees + 1)
            values -= np.bincount(partition_ids, values)[partition_ids] / sizes
            values /= (
                np.sqrt(np.bincount(partition_ids, values**2)[partition_ids] / sizes)
                + 1e-12
            )
        sides = _mark_upper_half(values, partition_ids)
        for _ in range(SWAP_STEPS):
            values = values / 2 + np.bincount(src, sides[dst] - 0.5, n_nodes) / np.sqrt(
                degrees + 1
            )
            sides = _mark_upper_half(values, partition_ids)
        partition_ids = 2 * partition_ids + sides
    return partition_ids


@dataclass(frozen=True, eq=False)
class Router:
    """A neural network with one hidden layer that scores each partition for an input vector."""

    centre: np.ndarray
    spread: float
    layers: list[np.ndarray]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> "Router":
        """Train a router with Adam. Each row of ``labels`` holds the partition ids of a vector and its neighbours."""
        centre = np.median(vectors, axis=0)
        n_partitions = labels.max() + 1
        input_weights = rng.standard_normal((len(centre), HIDDEN_UNITS)) / np.sqrt(
            len(centre)
        )
        layers = [
            input_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros((HIDDEN_UNITS, n_partitions)),
            np.zeros(n_partitions),
        ]
        router = cls(
            centre,
            float(np.median(np.sqrt(((vectors - centre) ** 2).mean(axis=1)))) or 1.0,
            layers,
        )
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(vectors), size=min(BATCH_ROWS, len(vectors)))
            step_size = (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = router._gradients(vectors[batch], labels[batch])
            for layer, first_moment, second_moment, gradient in zip(
                layers, first_moments, second_moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return router

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    @property
    def partitions(self) -> int:
        return len(self.layers[-1])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._forward(vectors)[-1].argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._forward(vectors)[-1], axis=1, kind="stable")

    def _forward(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        input_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (vectors - self.centre) / self.spread
        hidden = np.maximum(inputs @ input_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(self, vectors: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the softmax cross-entropy loss against each row's label distribution."""
        inputs, hidden, logits = self._forward(vectors)
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors, (np.arange(len(labels))[:, None], labels), 1 / labels.shape[1]
        )
        hidden_errors = errors @ self.layers[2].T * (hidden > 0)
        return [
            inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(axis=0),
        ]


def _mark_upper_half(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    """Return 1 for values in the upper half of their partition and 0 otherwise."""
    order = np.lexsort((values, partition_ids))
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[order] = np.arange(len(partition_ids))
    return (
        2 * (np.cumsum(sizes)[partition_ids] - ranks) <= sizes[partition_ids]
    ).astype(np.int64)
