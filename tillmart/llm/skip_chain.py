"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain, skip edges connect similar tokens anywhere in a document, so one
mention's context informs the others. These edges create cycles, so marginals are estimated with
loopy belief propagation. Messages are updated in parallel on all edges of a batch of documents.

The mentions of a word share a node, which in every iteration connects each of them to the other
mention least likely to have label 0. Strong evidence therefore reaches all mentions in one step.
It would decay along a chain, and in a product enough uninformative mentions would outweigh it.

Arrays have one row per label and one column per token or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillmart.llm import arrays

# Each iteration propagates evidence to adjacent tokens and to all mentions of the same word.
SWEEPS = 8
# Larger disagreement penalties would prevent messages from converging around cycles.
MAX_DISAGREEMENT = 5.0

Edges = tuple[np.ndarray | slice, np.ndarray | slice]
"""Token indices of each edge's source (earlier token) and destination (later token)."""


@dataclass(frozen=True)
class Graph:
    """Token graph for a batch of documents. Each ends with a sentinel token fixed to label 0."""

    features: Sequence[np.ndarray]
    """One array of per-token feature ids for each feature template."""
    n_features: int
    closing: np.ndarray
    skips: Edges
    """Edges between consecutive mentions of a word, grouped by word and ordered by position."""

    def mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token indices of the repeated words, and each word's bounds."""
        src, dst = self.skips
        group_starts = np.flatnonzero(src != np.roll(dst, 1))
        tokens = np.insert(dst, group_starts, src[group_starts])
        return tokens, np.append(
            group_starts + np.arange(len(group_starts)), len(tokens)
        )


@dataclass(frozen=True)
class Potentials:
    """Log potentials: unary (label by feature) and pairwise (label by label) for each edge type."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def marginals(
    graph: Graph, potentials: Potentials, n_iterations: int = SWEEPS
) -> np.ndarray:
    """Return the marginal probability of each label for each token."""
    return _propagate_beliefs(graph, potentials, n_iterations)[0]


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 80,
    learning_rate: float = 0.5,
    prior_variance: float = 10.0,
) -> Potentials:
    """Maximize the log-likelihood with Adam. Its gradient is observed minus expected counts."""
    shapes = (n_labels, graph.n_features), (n_labels, n_labels), (n_labels, n_labels)
    weights, momenta, second_moments = zip(
        *[np.zeros((3, *shape), np.float32) for shape in shapes]
    )
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    for step in range(1, steps + 1):
        beliefs, edges = _propagate_beliefs(graph, Potentials(*weights), SWEEPS)
        gradients = [_feature_sums(graph, one_hot - beliefs)]
        for ((src, dst), cavities), weight in zip(edges, weights[1:]):
            gradients.append(
                one_hot[:, src] @ one_hot[:, dst].T
                - _expected_pair_counts(*cavities, weight)
            )
        for weight, gradient, momentum, second_moment in zip(
            weights, gradients, momenta, second_moments
        ):
            gradient = gradient - weight / prior_variance
            momentum += 0.2 * (gradient - momentum)
            second_moment += 0.2 * (gradient**2 - second_moment)
            weight += (
                learning_rate
                * (1 - step / (steps + 1))
                * momentum
                / (np.sqrt(second_moment) + 0.1)
            )
        # Constrain edges to only penalize disagreement. Rewarding agreement on a label would let
        # a word get that label through repetition alone.
        for weight in weights[1:]:
            np.clip(weight, -MAX_DISAGREEMENT, 0, out=weight)
            np.fill_diagonal(weight, 0)
    return Potentials(*weights)


def _propagate_beliefs(
    graph: Graph, potentials: Potentials, n_iterations: int
) -> tuple[np.ndarray, list[tuple[Edges, tuple[np.ndarray, np.ndarray]]]]:
    """Return token beliefs, plus the chain and skip edges with their endpoints' cavity beliefs.

    A cavity belief is an endpoint's belief excluding the message received over that edge.
    """
    scores = sum(potentials.unary.take(features, axis=1) for features in graph.features)
    scores[1:, graph.closing] = -np.inf
    evidence = np.exp(scores - scores.max(axis=0))
    chain = np.exp(potentials.chain)
    skip = np.exp(potentials.skip)
    mentions, bounds = graph.mentions()
    indices = np.arange(len(mentions))
    beliefs = evidence
    forward_msgs = 1.0
    backward_msgs = 1.0
    skip_msgs = 1.0
    for _ in range(n_iterations):
        src_cavity = beliefs[:, :-1] / backward_msgs
        dst_cavity = beliefs[:, 1:] / forward_msgs
        forward_msgs = _normalize(chain.T @ src_cavity)
        backward_msgs = _normalize(chain @ dst_cavity)
        mention_cavity = _normalize(beliefs[:, mentions] / skip_msgs)
        senders = _leave_one_out_argmin(mention_cavity[0], bounds)
        sender_cavity = mention_cavity[:, senders]
        skip_msgs = _normalize(
            np.where(senders < indices, skip.T @ sender_cavity, skip @ sender_cavity)
        )
        beliefs = evidence.copy()
        beliefs[:, 1:] *= forward_msgs
        beliefs[:, :-1] *= backward_msgs
        beliefs[:, mentions] *= skip_msgs
        beliefs = _normalize(beliefs)
    # Deduplicate the edge when two mentions select each other as sender.
    is_edge = (senders < indices) | (senders[senders] != indices)
    src, dst = np.sort([indices[is_edge], senders[is_edge]], axis=0)
    return beliefs, [
        ((slice(None, -1), slice(1, None)), (src_cavity, dst_cavity)),
        (
            (mentions[src], mentions[dst]),
            (mention_cavity[:, src], mention_cavity[:, dst]),
        ),
    ]


def _leave_one_out_argmin(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each element, return the index of the smallest other element in its segment.

    Every segment must have at least two elements.
    """
    segment_ids = arrays.parent_indices(bounds)

    def segment_argmin(array: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            array == np.minimum.reduceat(array, bounds[:-1])[segment_ids]
        )
        return indices[indices.searchsorted(bounds[:-1])]

    min_indices = segment_argmin(values)
    masked = values.copy()
    masked[min_indices] = np.inf
    result = min_indices[segment_ids]
    result[min_indices] = segment_argmin(masked)
    return result


def _normalize(weights: np.ndarray) -> np.ndarray:
    weights /= weights.sum(axis=0)
    return weights


def _feature_sums(graph: Graph, values: np.ndarray) -> np.ndarray:
    return sum(
        np.stack([np.bincount(features, row, graph.n_features) for row in values])
        for features in graph.features
    )


def _expected_pair_counts(
    src_cavity: np.ndarray, dst_cavity: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each label pair from the endpoints' cavity beliefs."""
    factor = np.exp(weight)
    return factor * (
        (src_cavity / (src_cavity * (factor @ dst_cavity)).sum(axis=0)) @ dst_cavity.T
    )
