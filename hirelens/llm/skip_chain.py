"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorized over a batch of documents.

Chain edges connect adjacent tokens, and skip edges connect similar distant tokens. Together they form cycles,
so label marginals are estimated with loopy belief propagation. Arrays have one row per label.

Beliefs and messages are stored as odds relative to label 0, which therefore needs no row. Each sweep then only
multiplies and divides, with no logarithms or exponentials.

Mentions of a word are not independent: if summed, many uninformative mentions could outweigh an informative one,
or be mistaken for one. Pooled edges therefore max-pool the messages for each label and ignore negative evidence.
"""

from dataclasses import dataclass

import numpy as np

# Use a fixed iteration count so that a document's result does not depend on the others in its batch.
SWEEPS = 5
TRAINING_STEPS = 60
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.1
# Relative tolerance within which messages count as the same evidence, to absorb rounding error.
TIE = 1e-9


@dataclass(frozen=True)
class TokenGraph:
    """Feature indices (``features``, one column per token) and the edge endpoints for each edge type.

    Edges of the first type connect each token to the next. Edges of the ``pooled`` types form star graphs, with
    the hub as their first endpoint.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]
    pooled: tuple[int, ...] = ()


@dataclass(frozen=True)
class Field:
    """CRF weights: log-potentials for each label and feature, and for each label pair on each edge type."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, graph: TokenGraph, labels: np.ndarray, label_count: int, feature_count: int
    ) -> "Field":
        """Maximize the likelihood of ``labels`` with Adam, using expected counts from belief propagation."""
        one_hot = np.eye(label_count)[:, labels]
        observed_pairs = np.array(
            [one_hot[:, a] @ one_hot[:, b].T for a, b in graph.edges]
        )
        model = cls(
            np.zeros((label_count, feature_count)), np.zeros_like(observed_pairs)
        )
        weights = (model.feature_weights, model.edge_weights)
        moments = [np.zeros((2, *param.shape)) for param in weights]
        for step in range(1, TRAINING_STEPS + 1):
            beliefs, expected_pairs = model.propagate(graph)
            errors = one_hot - beliefs
            feature_grad = sum(
                _scatter_add(feature_ids, errors, feature_count)
                for feature_ids in graph.features
            )
            for param, grad, (mean, mean_sq) in zip(
                weights, (feature_grad, observed_pairs - expected_pairs), moments
            ):
                grad = grad - WEIGHT_DECAY * param
                mean += 0.2 * (grad - mean)
                mean_sq += 0.1 * (grad**2 - mean_sq)
                learning_rate = LEARNING_RATE * min(
                    1, 2 - 2 * step / (TRAINING_STEPS + 1)
                )
                param += (
                    learning_rate
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_sq / (1 - 0.9**step)) + 1e-8)
                )
        return model

    def propagate(
        self, graph: TokenGraph, count_pairs: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's label probabilities and the expected count of each label pair per edge type.

        The counts are only needed for training, and stay 0 when ``count_pairs`` is false.
        """
        odds = self._own_odds(graph)
        tables = np.exp(self.edge_weights)
        edge_classes = [
            _ChainEdges,
            *(
                _PooledEdges if edge_type in graph.pooled else _Edges
                for edge_type in range(1, len(tables))
            ),
        ]
        edge_sets = [
            edge_cls(endpoints, table, odds.shape[1])
            for edge_cls, endpoints, table in zip(edge_classes, graph.edges, tables)
        ]
        pair_counts = np.zeros_like(tables)
        for sweep in range(1, SWEEPS + 1):
            for edge_type, edges in enumerate(edge_sets):
                if count_pairs and sweep == SWEEPS:
                    probs_a, probs_b = map(_odds_to_probabilities, edges.at_ends(odds))
                    pair_counts[edge_type] = edges.table * (
                        probs_a
                        / (probs_a * (edges.table @ probs_b)).sum(axis=0)
                        @ probs_b.T
                    )
                edges.send(odds)
        return _odds_to_probabilities(odds), pair_counts

    def _own_odds(self, graph: TokenGraph) -> np.ndarray:
        """Return each token's odds from its features alone. One lookup fetches a feature's weights for all labels."""
        weights_by_feature = self.feature_weights.T.copy()
        scores = sum(
            weights_by_feature.take(feature_ids, axis=0)
            for feature_ids in graph.features
        ).T.copy()
        return np.exp(scores[1:] - scores[0])


class _Edges:
    """Edges between arbitrary tokens ``a`` and ``b``, storing the latest message to each endpoint."""

    def __init__(self, endpoints: np.ndarray, table: np.ndarray, tokens: int):
        (self.a, self.b), self.table = endpoints, table
        self.to_a, self.to_b = np.ones((2, len(table) - 1, len(self.a)))

    def at_ends(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each edge, excluding the message received over that edge."""
        return (
            odds.take(self.a, axis=1) / self.to_a,
            odds.take(self.b, axis=1) / self.to_b,
        )

    def send(self, odds: np.ndarray) -> None:
        """Recompute the messages and update ``odds`` in place."""
        odds_a, odds_b = self.at_ends(odds)
        to_a = _compute_messages(self.table, odds_b)
        to_b = _compute_messages(self.table.T, odds_a)
        np.multiply.at(odds.T, self.a, (to_a / self.to_a).T)
        np.multiply.at(odds.T, self.b, (to_b / self.to_b).T)
        self.to_a, self.to_b = to_a, to_b


class _ChainEdges:
    """Like :class:`_Edges`, for adjacent tokens. Unconnected pairs send a neutral 1, so endpoints can be slices."""

    def __init__(self, endpoints: np.ndarray, table: np.ndarray, tokens: int):
        self.a, self.table = endpoints[0], table
        self.joined = np.bincount(self.a, minlength=tokens)[:-1].astype(float)
        self.to_a = self.to_b = 1.0

    def at_ends(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (odds[:, :-1] / self.to_a).take(self.a, axis=1), (
            odds[:, 1:] / self.to_b
        ).take(self.a, axis=1)

    def send(self, odds: np.ndarray) -> None:
        odds_a = odds[:, :-1] / self.to_a
        odds_b = odds[:, 1:] / self.to_b
        to_a = _compute_messages(self.table, odds_b, self.joined)
        to_b = _compute_messages(self.table.T, odds_a, self.joined)
        np.multiply(odds_a, to_a, out=odds[:, :-1])
        odds[:, 1:] *= to_b / self.to_b
        self.to_a, self.to_b = to_a, to_b


class _PooledEdges(_Edges):
    """Max-pooled edges. Most link ordinary words and send exactly 1, so each is skipped until it could send more."""

    def __init__(self, endpoints: np.ndarray, table: np.ndarray, tokens: int):
        super().__init__(endpoints, table, tokens)
        self.to_hubs, self.awake = np.ones((len(table) - 1, tokens)), np.zeros(
            len(self.a), bool
        )

    def send(self, odds: np.ndarray) -> None:
        self.awake |= (
            _can_increase_odds(self.table.T, odds)[self.a]
            | _can_increase_odds(self.table, odds)[self.b]
        )
        active = np.flatnonzero(self.awake)
        a, b = self.a[active], self.b[active]
        odds_a = odds[:, a] / self.to_a[:, active]
        odds_b = odds[:, b] / self.to_b[:, active]
        hubs, hub_idx = np.unique(a, return_inverse=True)
        to_hubs, to_a = _strongest(
            _compute_messages(self.table, odds_b), hub_idx, len(hubs)
        )
        to_b = np.maximum(_compute_messages(self.table.T, odds_a), 1)
        odds[:, b] = odds_b * to_b
        odds[:, hubs] *= to_hubs / self.to_hubs[:, hubs]
        self.to_hubs[:, hubs], self.to_a[:, active], self.to_b[:, active] = (
            to_hubs,
            to_a,
            to_b,
        )


def _compute_messages(
    table: np.ndarray, odds: np.ndarray, edge_mask: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the message each edge sends, given the ``odds`` at its source; 1 where ``edge_mask`` is 0."""
    sums = table[:, 1:] @ odds
    sums += table[:, :1]
    factors = sums[1:]
    factors *= edge_mask / sums[0]
    factors += 1 - edge_mask
    return factors


def _can_increase_odds(table: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Return whether a token with at most these ``odds`` can send a message above 1 for any label."""
    gains = table[1:] - table[0]
    return (np.maximum(gains[:, 1:], 0) @ odds > -gains[:, :1]).any(axis=0)


def _strongest(
    messages: np.ndarray, hub: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hub's maximum message per label (at least 1), and the factor each message contributes to it."""
    maxima = np.ones((len(messages), size))
    contributions = np.ones_like(messages)
    for label_messages, label_max, contribution in zip(messages, maxima, contributions):
        supporting = np.flatnonzero(label_messages > 1)
        second_max = np.ones(size)
        label_messages = label_messages[supporting]
        hub_idx = hub[supporting]
        np.maximum.at(label_max, hub_idx, label_messages)
        is_max = label_messages > label_max[hub_idx] * (1 - TIE)
        np.maximum.at(second_max, hub_idx, label_messages * ~is_max)
        contribution[supporting] = np.where(
            is_max, label_max[hub_idx] / second_max[hub_idx], 1
        )
    return maxima, contributions


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values])


def _odds_to_probabilities(odds: np.ndarray) -> np.ndarray:
    """Convert odds to probabilities for all labels, including label 0."""
    base_prob = 1 / (1 + odds.sum(axis=0))
    return np.vstack([base_prob, odds * base_prob])
