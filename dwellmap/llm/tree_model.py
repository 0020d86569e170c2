"""Tree-structured conditional random field (CRF) with exact sum-product inference.

Each node has a state. A node's log potential is a sum of feature weights; an edge's depends on the
parent state, child state and child kind. Messages are passed up and down one level at a time,
vectorized across all trees in a batch.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """A batch of trees: node parents, depth levels, kinds and feature IDs (one row per feature)."""

    parents: np.ndarray
    roots: np.ndarray
    levels: list[np.ndarray]
    kinds: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Marginals:
    """Node and parent-edge marginals, with the log partition function summed over all trees."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Node weights by (feature, state); edge weights by (child kind, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, trees: Trees) -> Marginals:
        """Compute exact marginals by belief propagation."""
        subtree_scores = sum(
            self.node_weights.take(ids, axis=0) for ids in trees.features
        )
        edges = np.zeros((len(subtree_scores), *self.edge_weights.shape[1:]))
        for level in reversed(trees.levels):
            joint_scores = (
                self.edge_weights[trees.kinds[level]] + subtree_scores[level, None, :]
            )
            edges[level], message = _softmax_and_logsumexp(joint_scores)
            np.add.at(subtree_scores, trees.parents[level], message)
        nodes = np.zeros_like(subtree_scores)
        nodes[trees.roots], log_partitions = _softmax_and_logsumexp(
            subtree_scores[trees.roots]
        )
        for level in trees.levels:
            edges[level] *= nodes[trees.parents[level], :, None]
            nodes[level] = np.einsum("npc->nc", edges[level])
        return Marginals(nodes, edges, float(log_partitions.sum()))

    def fitted(
        self, trees: Trees, states: np.ndarray, penalty: float, max_iter: int
    ) -> "TreeModel":
        """Fit a new model of the same shape to ``states`` by L2-regularised maximum likelihood."""
        node_one_hot = np.eye(self.node_weights.shape[1])[states]
        edge_one_hot = node_one_hot[trees.parents, :, None] * node_one_hot[:, None, :]
        edge_one_hot[trees.roots] = 0
        observed = self._counts(trees, node_one_hot, edge_one_hot)
        # Preconditioning: smaller steps for frequent features even out the curvature.
        scale = 1 / np.sqrt(
            10 + self._counts(trees, node_one_hot * 0 + 0.01, edge_one_hot * 0 + 0.01)
        )

        def unpack(weights: np.ndarray) -> TreeModel:
            nodes, edges = np.split(weights, [self.node_weights.size])
            return TreeModel(
                nodes.reshape(self.node_weights.shape),
                edges.reshape(self.edge_weights.shape),
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params * scale
            marginals = unpack(weights).infer(trees)
            loss = marginals.log_partition + weights @ (
                penalty / 2 * weights - observed
            )
            expected = self._counts(trees, marginals.nodes, marginals.edges)
            return loss, (expected - observed + penalty * weights) * scale

        return unpack(
            _minimise_lbfgs(loss_and_gradient, np.zeros_like(observed), max_iter)
            * scale
        )

    def _counts(self, trees: Trees, nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the expected feature count for each weight under the given marginals."""
        node_counts = [
            sum(
                np.bincount(ids, state_probs, len(self.node_weights))
                for ids in trees.features
            )
            for state_probs in np.ascontiguousarray(nodes.T)
        ]
        pair_probs = edges.reshape(len(edges), -1).T
        edge_counts = [
            np.bincount(trees.kinds, p, len(self.edge_weights)) for p in pair_probs
        ]
        return np.concatenate([np.ravel(node_counts, "F"), np.ravel(edge_counts, "F")])


def _softmax_and_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute softmax and log-sum-exp along the last axis."""
    max_logits = np.maximum.reduce(list(np.moveaxis(logits, -1, 0)))
    exp_logits = np.exp(logits - max_logits[..., None])
    totals = np.einsum("...c->...", exp_logits)
    return exp_logits / totals[..., None], max_logits + np.log(totals)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history: deque = deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
