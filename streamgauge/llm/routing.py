"""Learn a partitioning of a vector space from a sample (Dong et al., Learning Space Partitions, 2020).

The sample's k-NN graph is split into balanced partitions with few cut edges, and a small neural network
is trained to predict which partitions contain a vector's neighbours. Held-out vectors then calibrate how far
the logit of a neighbour's partition can fall below the top logit, as a function of that neighbour's distance.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 10
_MIN_PART_SIZE = 24
_MAX_IMBALANCE = 1.05
_DIFFUSION_STEPS, _REFINEMENTS = 60, 8
_HIDDEN_UNITS = 128
_STEPS = 800
_BATCH_ROWS = 256
_STEP_SIZE = 0.04
_WEIGHT_DECAY = 1e-5
# Unit vectors whose spread is below this threshold are treated as having the same direction.
_MIN_SPREAD = 1e-6
_RANKS_MEASURED, _PAIRS_PER_MARGIN = 32, 256


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_neighbours_at_ranks(
    points: np.ndarray, n_queries: int, ranks: np.ndarray
) -> np.ndarray:
    """For each of the first `n_queries` points, return the indices of its neighbours at the zero-based `ranks`, excluding itself."""
    points_f32 = points.astype(np.float32)
    neighbours = np.empty((n_queries, len(ranks)), np.int64)
    half_squared_norms = (points_f32**2).sum(axis=1) / 2
    for start in range(0, n_queries, 256):
        distance_scores = (
            half_squared_norms
            - points_f32[start : min(start + 256, n_queries)] @ points_f32.T
        )
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        nearest = np.argpartition(distance_scores, ranks[-1], axis=1)[
            :, : ranks[-1] + 1
        ]
        order = np.argsort(np.take_along_axis(distance_scores, nearest, axis=1), axis=1)
        neighbours[start : start + 256] = np.take_along_axis(
            nearest, order[:, ranks], axis=1
        )
    return neighbours


def find_nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's `k` nearest neighbours, excluding itself."""
    return _find_neighbours_at_ranks(points, len(points), np.arange(k))


def partition_graph(
    neighbours: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
    points: np.ndarray | None = None,
) -> np.ndarray:
    """Assign each node of a k-NN graph to a partition, with no partition more than 5% above the average size.

    After recursive spectral bisection, nodes move to the partition that most of their edges lead to,
    as long as it has capacity. The graph alone does not determine where disconnected components belong;
    passing the nodes' `points` keeps nearby components together, which gives a router a learnable layout.
    """
    n_nodes = len(neighbours)
    src = np.repeat(np.arange(n_nodes), neighbours.shape[1])
    src, dst = np.concatenate([src, neighbours.ravel()]), np.concatenate(
        [neighbours.ravel(), src]
    )
    partition_ids, split_counts = np.zeros(n_nodes, np.int64), {0: n_partitions}
    while max(split_counts.values()) > 1:
        initial_signal = (
            rng.normal(size=n_nodes)
            if points is None
            else points @ rng.normal(size=points.shape[1])
        )
        fiedler_vector = _approximate_fiedler_vector(
            src, dst, partition_ids, initial_signal
        )
        for first_id, count in [
            (first_id, count) for first_id, count in split_counts.items() if count > 1
        ]:
            members = np.flatnonzero(partition_ids == first_id)
            partition_ids[
                members[
                    np.argsort(fiedler_vector[members])[
                        len(members) * (count // 2) // count :
                    ]
                ]
            ] = (first_id + count // 2)
            split_counts |= {
                first_id: count // 2,
                first_id + count // 2: count - count // 2,
            }

    sizes = np.bincount(partition_ids, minlength=n_partitions)
    capacity = np.ceil(n_nodes / n_partitions * _MAX_IMBALANCE)
    for _ in range(_REFINEMENTS):
        edge_counts = np.bincount(
            src * n_partitions + partition_ids[dst], minlength=n_nodes * n_partitions
        ).reshape(n_nodes, n_partitions)
        gains = edge_counts.max(axis=1) - edge_counts[np.arange(n_nodes), partition_ids]
        # Only a random half of the nodes may move per round; otherwise neighbours would swap partitions indefinitely.
        candidates = np.flatnonzero((gains > 0) & (rng.random(n_nodes) < 0.5))
        for node in candidates[np.argsort(-gains[candidates], kind="stable")]:
            if sizes[target := edge_counts[node].argmax()] < capacity:
                sizes[partition_ids[node]] -= 1
                sizes[target] += 1
                partition_ids[node] = target
    return partition_ids


def _approximate_fiedler_vector(
    src: np.ndarray, dst: np.ndarray, partition_ids: np.ndarray, signal: np.ndarray
) -> np.ndarray:
    """Approximate each partition's Fiedler vector by diffusing `signal` along the partition's internal edges."""
    is_internal = partition_ids[src] == partition_ids[dst]
    src, dst = src[is_internal], dst[is_internal]
    degrees = np.bincount(src, minlength=len(partition_ids)) + 1
    sizes = np.maximum(np.bincount(partition_ids), 1)
    for _ in range(_DIFFUSION_STEPS):
        signal = (signal + np.bincount(src, signal[dst], len(partition_ids))) / degrees
        signal -= (np.bincount(partition_ids, signal) / sizes)[partition_ids]
        signal /= (
            np.sqrt(np.bincount(partition_ids, signal**2) / sizes)[partition_ids]
            + 1e-30
        )
    return signal


def _forward_pass(
    layers: Sequence[np.ndarray], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logits of the network whose weights and biases are `layers`."""
    hidden = np.tanh(points @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer, plus the logit `margins` needed to find vectors at the calibrated `distances`.

    `spacing` is the typical distance between neighbours in the training sample.
    """

    layers: Sequence[np.ndarray]
    distances: np.ndarray
    margins: np.ndarray
    spacing: float

    @property
    def parts(self) -> int:
        return len(self.layers[3])

    def gaps(self, unit_vectors: np.ndarray) -> np.ndarray:
        """For each unit vector, return how far each partition's logit is below the highest logit."""
        logits = _forward_pass(self.layers, unit_vectors)[1]
        return logits.max(axis=1, keepdims=True) - logits

    def within(self, gaps: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the partitions each query should probe for vectors within its radius, always including the most probable.

        The margin is scaled down from the next larger calibrated distance. Beyond the largest, all partitions are probed.
        """
        slopes = np.append(self.margins / self.distances, np.inf)[
            np.searchsorted(self.distances, radii)
        ]
        probe_mask = gaps < (np.where(radii > 0, slopes, 0) * radii)[:, None]
        probe_mask[np.arange(len(gaps)), gaps.argmin(axis=1)] = True
        return probe_mask

    def dumps(self) -> bytes:
        np.savez(
            buffer := io.BytesIO(),
            *self.layers,
            self.distances,
            self.margins,
            self.spacing,
        )
        return buffer.getvalue()

    @classmethod
    def loads(cls, serialized: bytes) -> "Router":
        *layers, distances, margins, spacing = np.load(io.BytesIO(serialized)).values()
        return cls(layers, distances, margins, float(spacing))


def _train_network(
    points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Train the network with Adam, minimizing cross-entropy against `targets`, each point's distribution over partitions."""
    n_partitions = targets.shape[1]
    hidden_weights = rng.normal(size=(points.shape[1], _HIDDEN_UNITS)) / 2
    output_weights = np.zeros((_HIDDEN_UNITS, n_partitions))
    layers = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        output_weights,
        np.zeros(n_partitions),
    ]
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(points), size=_BATCH_ROWS)
        hidden, logits = _forward_pass(layers, points[batch_idx])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logits_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch_idx]
        ) / _BATCH_ROWS
        hidden_grad = logits_grad @ output_weights.T * (1 - hidden**2)
        output_weights_grad = hidden.T @ logits_grad + _WEIGHT_DECAY * output_weights
        gradients = (
            points[batch_idx].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_weights_grad,
            logits_grad.sum(axis=0),
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            layer -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * update
    return layers


def _calibrate_margins(
    router: Router,
    unit_vectors: np.ndarray,
    points: np.ndarray,
    n_held_out: int,
    recall: float,
) -> Router:
    """Pair the first `n_held_out` vectors with near and far neighbours, and find the logit margin that achieves `recall` per distance bin."""
    ranks = (
        np.unique(np.geomspace(1, len(unit_vectors) - 1, _RANKS_MEASURED).astype(int))
        - 1
    )
    query_idx = np.arange(n_held_out).repeat(len(ranks))
    neighbour_idx = _find_neighbours_at_ranks(points, n_held_out, ranks).ravel()
    cosines = [
        (unit_vectors[:n_held_out] * unit_vectors[indices]).sum(axis=1)
        for indices in neighbour_idx.reshape(n_held_out, -1).T
    ]
    distances = np.sqrt(np.maximum(2 - 2 * np.column_stack(cosines).ravel(), 1e-30))
    gaps = router.gaps(unit_vectors)
    required_margins = gaps[query_idx, gaps.argmin(axis=1)[neighbour_idx]]
    distance_bins = np.array_split(
        np.argsort(distances), max(len(distances) // _PAIRS_PER_MARGIN, 1)
    )
    margins = np.maximum.accumulate(
        [np.quantile(required_margins[pair_idx], recall) for pair_idx in distance_bins]
    )
    return Router(
        router.layers,
        np.array([distances[pair_idx[0]] for pair_idx in distance_bins]),
        margins,
        router.spacing,
    )


def train_router(
    sample: np.ndarray, n_partitions: int, recall: float, seed: int
) -> Router:
    """Train a router over at most `n_partitions` partitions that achieves approximately `recall` for vectors at a query's radius.

    Recall is calibrated on a held-out 20% of the sample. If the sample is too small or all its vectors
    have the same direction, the router has a single partition.
    """
    unit_vectors = l2_normalize(sample)
    rng = np.random.default_rng(seed)
    n_held_out = len(sample) // 5
    centroid = unit_vectors.mean(axis=0)
    spread = np.sqrt(unit_vectors.var(axis=0).sum())
    n_partitions, empty_calibration = min(
        n_partitions, (len(unit_vectors) - n_held_out) // _MIN_PART_SIZE
    ), (np.zeros(0), np.zeros(0))
    if n_partitions < 2 or spread < _MIN_SPREAD:
        return Router(
            [
                np.zeros((sample.shape[1], 1)),
                np.zeros(1),
                np.zeros((1, 1)),
                np.zeros(1),
            ],
            *empty_calibration,
            np.inf,
        )

    # A node deep in the tree may cover a tiny region of the unit sphere, so centre and rescale the network's inputs.
    points = (unit_vectors - centroid) / spread
    neighbours = find_nearest_neighbours(points[n_held_out:], _GRAPH_NEIGHBOURS)
    partition_ids = partition_graph(neighbours, n_partitions, rng, points[n_held_out:])
    neighbourhood_partitions = partition_ids[
        np.column_stack([np.arange(len(partition_ids)), neighbours])
    ]
    targets = (
        np.stack(
            [
                np.bincount(row, minlength=n_partitions)
                for row in neighbourhood_partitions
            ]
        )
        / neighbourhood_partitions.shape[1]
    )
    weights, bias, *output_layer = _train_network(points[n_held_out:], targets, rng)
    edge_lengths = [
        np.linalg.norm(
            unit_vectors[n_held_out:] - unit_vectors[n_held_out + neighbour_idx], axis=1
        )
        for neighbour_idx in neighbours.T
    ]
    router = Router(
        [weights / spread, bias - centroid @ weights / spread, *output_layer],
        *empty_calibration,
        np.median(edge_lengths),
    )
    return _calibrate_margins(router, unit_vectors, points, n_held_out, recall)
